"""Helpers for adding result columns to, and filtering, DataFrames with arbitrary extra columns.

IDs may be null or duplicated, so rows are keyed by their ID plus a hash of their text.
Result columns overwrite input columns with the same names; all other columns are preserved.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    to_json,
    xxhash64,
)

from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.session import apply_default_settings

# Arrow batches default to 10,000 rows, and both the JVM and Python keep buffers of that size.
_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def use_small_batches(df: DataFrame) -> None:
    """Configure the session of `df` to limit Arrow batches to a few megabytes."""
    apply_default_settings(df.sparkSession, _SMALL_BATCH_CONFIG)


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def row_key(*extra_cols: str) -> Column:
    """Build a fixed-width, non-null struct of `doc_id` and hashes of `text` and `extra_cols`."""
    hashes = [xxhash64(name).alias(f"{name}_hash") for name in ("text", *extra_cols)]
    return F.struct(col("doc_id").cast("long").alias("doc_id"), *hashes)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_cols = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_cols)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of `struct_expr` as top-level columns.

    Wrapping it in a generator stops Spark from re-evaluating it per field or in downstream filters.
    """
    tmp_col = unused_column_name(df)
    df = df.withColumn(tmp_col, explode(array(struct_expr)))
    return _flatten_struct(df, tmp_col, df.schema[tmp_col].dataType.names)


def attach(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `key` to the first column of `results_df` (null-safe) and add its remaining columns.

    The two sides have similar row counts, so both are shuffled and Spark handles skewed keys.
    """
    key_col, *cols = results_df.columns
    tmp_col = unused_column_name(df)
    struct_df = results_df.select(F.struct(*results_df.columns).alias(tmp_col)).hint(
        "merge"
    )
    return _flatten_struct(
        df.join(struct_df, key.eqNullSafe(col(tmp_col)[key_col]), how), tmp_col, cols
    )


def filter_by_row_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose `row_key` is in `keys_df`, a materialized single-column table."""
    tmp_col = unused_column_name(df)
    return df.join(
        broadcast_if_small(keys_df).toDF(tmp_col), row_key() == col(tmp_col), how
    )


def exclude_row_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose `row_key` is in `keys_df`, a materialized single-column table."""
    return filter_by_row_keys(df, keys_df, "left_anti")


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Keep one row per `key`, chosen deterministically by row hash.

    Each task deduplicates locally before the shuffle, so heavily skewed keys are safe.
    """
    rn_col = unused_column_name(df)
    window = Window.partitionBy(key).orderBy(xxhash64(to_json(F.struct("*"))))
    return (
        df.withColumn(rn_col, row_number().over(window))
        .filter(f"{rn_col} = 1")
        .drop(rn_col)
    )


def _flatten_struct(df: DataFrame, struct: str, fields: list[str]) -> DataFrame:
    return (
        df.drop(*fields)
        .select("*", *(f"{struct}.{name}" for name in fields))
        .drop(struct)
    )
