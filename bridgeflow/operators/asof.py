"""As-of joins that avoid fan-out by joining each row to at most one candidate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import lookup_join
from bridgeflow.operators.running import BucketedOrder, with_preceding_min


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    forward: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Add to each `left` row the minimum `offer` among preceding `right` rows with the same keys.

    Both inputs must have `order_cols`: a timestamp followed by any tie-breakers. `forward` matches
    following rows instead, and `inclusive` also matches rows with equal `order_cols`. If `offer`
    is a struct whose first field is a time, this is a standard as-of join.

    Both inputs are reduced to one timeline of distinct positions, a bucketed running minimum is
    computed over it, and the result is joined back to `left`. Note that `left` is read twice.
    """
    join_cols = [*keys, *order_cols]
    probes = left.selectExpr(*join_cols, "true AS asked")
    events = union_all([right.selectExpr(*join_cols, "offer"), probes])
    valid_events = events.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in join_cols)
    )
    timeline = aggregate(
        valid_events, join_cols, here="min(offer)", asked="bool_or(asked)"
    )
    order = BucketedOrder.by_time(*order_cols, descending=forward)
    match_expr = "least(passed, here)" if inclusive else "passed"
    matches = with_preceding_min(timeline, keys, order, passed="here").filter("asked")
    return lookup_join(
        left, matches.selectExpr(*join_cols, f"{match_expr} AS offer"), join_cols
    )
