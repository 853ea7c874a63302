"""CSV import and export of the token dimension for manual editing."""

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.schemas import TOKEN

# Escape quotes by doubling them, as spreadsheets do, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_token_csv(tokens_df: DataFrame, path: str) -> None:
    """Export tokens to a new directory of CSV files."""
    tokens_df.selectExpr(*TOKEN.names).write.options(**_CSV_OPTIONS).csv(path)


def read_token_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read tokens from CSV, with empty strings as null. Fail on a bad header or malformed row."""
    reader = spark.read.schema(TOKEN).options(**_CSV_OPTIONS)
    return reader.csv(str(path), multiLine=True, enforceSchema=False, mode="FAILFAST")
