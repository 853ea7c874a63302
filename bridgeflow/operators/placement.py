"""Rebalance rows before a partitioned write to avoid small files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bridgeflow.functions.packing import (
    convert_columns,
    to_bytes,
    to_text,
    get_packable_columns,
)
from bridgeflow.operators.frames import aggregate

ALL_ROWS = "true"
NO_ROWS = "false"
# Sentinel used instead of a predicate when the caller knows the rows are already colocated.
IN_PLACE = ""

# The shuffle can be skipped if the average file count is this low or the average file this large.
FILES_PER_PARTITION = 4
ROWS_PER_FILE = 20_000
# Below this row count, a shuffle is cheaper than writing extra files.
ROWS_WORTH_LEAVING = 100_000


def rebalance_for_write(
    rows: DataFrame, partition_cols: Sequence[str], scattered: str = ALL_ROWS
) -> DataFrame:
    """Rebalance `rows` so that each value of `partition_cols` is written by few tasks.

    Rows matching the SQL predicate `scattered` are rebalanced, which still splits a skewed
    partition across many tasks. The rest are evaluated once to check their distribution, so they
    should be cheap to read, and are shuffled only if they would produce many small files.
    """
    if scattered == IN_PLACE:
        return rows
    if scattered != ALL_ROWS:
        remaining = rows.filter(f"({scattered}) IS NOT TRUE")
        if _is_colocated(remaining, partition_cols):
            return remaining.unionByName(
                rebalance_for_write(rows.filter(scattered), partition_cols)
            )
    packable_cols = get_packable_columns(rows)
    rebalanced = convert_columns(rows, packable_cols, to_bytes).hint(
        "rebalance", *partition_cols
    )
    return convert_columns(rebalanced, packable_cols, to_text)


def _is_colocated(rows: DataFrame, partition_cols: Sequence[str]) -> bool:
    tasks = rows.selectExpr(*partition_cols, "spark_partition_id() AS _task")
    stats_df = aggregate(
        tasks, partition_cols, _rows="count(*)", _files="size(collect_set(_task))"
    )
    stats = stats_df.select("_rows", "_files").collect()
    row_count, file_count = (
        sum(row[name] for row in stats) for name in ("_rows", "_files")
    )
    max_files = max(FILES_PER_PARTITION * len(stats), row_count / ROWS_PER_FILE)
    return row_count >= ROWS_WORTH_LEAVING and file_count <= max_files
