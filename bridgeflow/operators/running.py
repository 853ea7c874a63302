"""Running aggregates over groups that may be too large for one task.

A plain window processes a whole group in one task. Here each group is split into buckets along its
sort order. One window runs within each bucket, a second over the bucket totals, and the results are
combined. Callers pre-aggregate to one row per sort position, which bounds the bucket size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame

from bridgeflow.functions.times import time_bucket
from bridgeflow.operators.frames import aggregate
from bridgeflow.sources.scratch import materialize

TIME_BUCKET = timedelta(hours=1)
INTEGER_BUCKET = 4096


@dataclass(frozen=True)
class BucketedOrder:
    """Sort `columns` and a SQL `bucket` expression that is non-decreasing in those columns.

    Without `bucket`, Spark samples the rows and range-partitions them evenly. This works for any
    distribution but costs an extra pass.
    """

    columns: Sequence[str]
    bucket: str | None = None
    descending: bool = False

    @classmethod
    def by_time(
        cls, timestamp: str, *tiebreakers: str, descending: bool = False
    ) -> Self:
        return cls(
            [timestamp, *tiebreakers], time_bucket(timestamp, TIME_BUCKET), descending
        )

    @classmethod
    def by_integer(cls, column: str) -> Self:
        return cls([column], f"{column} DIV {INTEGER_BUCKET}")


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], order: BucketedOrder, value: str
) -> DataFrame:
    """Add the sum of `value` over a group's preceding rows (`before`) and all rows (`total`)."""
    total = f"sum(before) OVER (PARTITION BY {', '.join(keys)}) AS total"
    partials = _partial_prefix_aggregates(
        df, keys, order, "sum", {"before": value}, total
    )
    combined = "coalesce(_near_before, 0) + coalesce(_far_before, 0) AS before"
    return partials.selectExpr(*df.columns, combined, "total")


def with_preceding_min(
    df: DataFrame, keys: Sequence[str], order: BucketedOrder, **values: str
) -> DataFrame:
    """Add each named SQL expression's minimum over a group's preceding rows, or null if none."""
    partials = _partial_prefix_aggregates(df, keys, order, "min", values)
    combined = [f"least(_near_{name}, _far_{name}) AS {name}" for name in values]
    return partials.selectExpr(*df.columns, *combined)


def _partial_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: BucketedOrder,
    agg_func: str,
    values: Mapping[str, str],
    *per_bucket_exprs: str,
) -> DataFrame:
    """Aggregate preceding rows in the same bucket (`_near_`) and preceding buckets (`_far_`)."""
    if order.bucket:
        df = df.selectExpr("*", f"{order.bucket} AS _bucket")
    else:
        partitioned = df.repartitionByRange(*keys, *order.columns)
        df = materialize(partitioned.selectExpr("*", "spark_partition_id() AS _bucket"))
    bucket_keys = [*keys, "_bucket"]

    def build_window(partition_cols: Sequence[str], sort_cols: Sequence[str]) -> str:
        sort = ", ".join(
            f"{name} {'DESC' if order.descending else 'ASC'}" for name in sort_cols
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {sort} {frame})"
        )

    row_window = build_window(bucket_keys, order.columns)
    bucket_window = build_window(keys, ["_bucket"])
    agg_exprs = {name: f"{agg_func}({value})" for name, value in values.items()}
    within_bucket = df.selectExpr(
        "*", *(f"{sql} {row_window} AS _near_{n}" for n, sql in agg_exprs.items())
    )
    across_buckets = aggregate(df, bucket_keys, **agg_exprs).selectExpr(
        *bucket_keys,
        *(f"{agg_func}({name}) {bucket_window} AS _far_{name}" for name in values),
        *per_bucket_exprs,
    )
    return within_bucket.join(across_buckets, bucket_keys)


def fill_missing_days(daily: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Fill the gaps in each group's daily series with rows whose other columns are 0."""
    next_day = (
        f"lead({day_col}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {day_col})"
    )
    spans = daily.selectExpr(
        "*", f"coalesce(datediff({next_day}, {day_col}), 1) AS _span"
    )
    measures = [name for name in daily.columns if name not in (*keys, day_col)]
    return spans.selectExpr(
        "*", "explode(sequence(0, _span - 1)) AS _offset"
    ).selectExpr(
        *keys,
        f"date_add({day_col}, _offset) AS {day_col}",
        *(f"if(_offset = 0, {name}, 0) AS {name}" for name in measures),
    )
