"""DataFrame helpers for named aggregates, top-N per group, comparisons and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bridgeflow.functions.literals import alias_expressions


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the SQL expressions `keys`, with one column for each named SQL aggregate."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, alias_expressions(measures)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per group by the SQL sort order `order_by`, numbered in `rank_col`.

    Spark plans this as a window group limit on both sides of the shuffle, so a hot key shuffles
    only `n` rows per map task.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, with the same map-side limit as `top_n_per_group`."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def compare_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on `keys`, returning `old` and `new` row structs and a `differs` flag."""
    row_struct = f"struct({', '.join(new.columns)})"
    joined = old.selectExpr(*keys, f"{row_struct} AS old").join(
        new.selectExpr(*keys, f"{row_struct} AS new"), list(keys), "full"
    )
    return joined.selectExpr("*", "old IS DISTINCT FROM new AS differs")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, counting duplicates and ignoring order."""
    combined = left.selectExpr("*", "1 AS _sign").unionByName(
        right.selectExpr("*", "-1 AS _sign")
    )
    return (
        aggregate(combined, left.columns, _sign="sum(_sign)")
        .filter("_sign != 0")
        .isEmpty()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
