"""Exact quantiles that, unlike `percentile`, do not collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.running import BucketedOrder, with_preceding_sum


def ranked_values(
    df: DataFrame, keys: Sequence[str], column: str, **agg_exprs: str
) -> DataFrame:
    """Return one row per group and distinct non-null `value` of `column`, plus any `agg_exprs`.

    `copies` is the value's frequency, `before` counts the group's rows with a smaller value, and
    `total` is the group's row count. Aggregate the result by `keys` with `value_at` or `quantile`.
    """
    values = df.filter(f"{column} IS NOT NULL")
    counts = aggregate(
        values, [*keys, f"{column} AS value"], copies="count(*)", **agg_exprs
    )
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    order = (
        BucketedOrder.by_integer("value") if is_integer else BucketedOrder(["value"])
    )
    return with_preceding_sum(counts, keys, order, "copies")


def value_at(position: str) -> str:
    """Return a SQL aggregate for the value at zero-based `position` in the sorted group."""
    return f"max(value) FILTER (WHERE before <= {position})"


def quantile(percent: int) -> str:
    """Return a SQL aggregate for a quantile, interpolating linearly between adjacent values."""
    scaled_rank = f"({percent} * (total - 1))"
    lower = f"cast({value_at(f'{scaled_rank} DIV 100')} AS double)"
    upper = f"cast({value_at(f'{scaled_rank} DIV 100 + 1')} AS double)"
    return f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % 100) / 100)"
