"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bridgeflow.sql_models import render_query_sql

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns and lambda variables.
CONFLICTING_COLUMNS = (
    "key",
    "_work0",
    "_key_hash",
    "line",
    "value",
    "found",
    "size",
    "row",
    "token",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "rö", "vé", "bi", "do")


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random words, some capitalised or followed by punctuation or a line break."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        rng.choice([word, word, word.title()]) + rng.choice([" "] * 7 + [", ", ".\n"])
        for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, duplicate rows and IDs."""
    return [
        (1000, None, "a"),
        (1001, "", None),
        (1002, " \t\n", "a"),
        (None, generate_text(1003), "b"),
        (None, None, None),
        (1004, generate_text(1004, 40_000), "b"),
        *[(1005, generate_text(1005), "a")] * 3,
        (1006, generate_text(1006), "a"),
        (1006, generate_text(1007), None),
        (-1, "ÉCOLE\u00a0\U0001f600 \x00 İstanbul\x0b\x0c\r\n中文", "b"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)))


def items(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a benchmark DataFrame from (item_id, text) rows."""
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def collect_ordered_by_doc_id(df: DataFrame, expression: str) -> list:
    """Collect the value of a SQL expression for each row, ordered by ascending doc_id."""
    rows = df.selectExpr("doc_id", expression).collect()
    return [result for _, result in sorted(rows, key=lambda row: row[0])]


def assert_preserves_extra_columns(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def run_reference_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    """Run the named query's reference SQL over `tables` in DuckDB."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(render_query_sql(query_name)))
