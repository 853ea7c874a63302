"""Reports on settlement latency and the backlog of pending transfers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import seconds_between, utc_day
from bridgeflow.ledger.matching import IS_COMPLETED
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.quantiles import quantile, ranked_values
from bridgeflow.operators.running import (
    BucketedOrder,
    with_preceding_sum,
    fill_missing_days,
)

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# In seconds: 1 minute, 5 minutes, 1 hour, and 1, 3, 7 and 30 days.
SURVIVAL_HORIZONS = (60, 300, 3600, 86400, 259200, 604800, 2592000)


def status_shares(flows: DataFrame) -> DataFrame:
    """Return the transfer count, share and deposit time range per bridge and status."""
    counts = aggregate(
        flows,
        ["bridge_name", "status"],
        flow_count="count(*)",
        oldest_deposit="min(deposit_timestamp)",
        newest_deposit="max(deposit_timestamp)",
    )
    return counts.selectExpr(
        "bridge_name",
        "status",
        "flow_count",
        "flow_count / sum(flow_count) OVER (PARTITION BY bridge_name) AS share",
        "oldest_deposit",
        "newest_deposit",
    )


def latency_summary(flows: DataFrame) -> DataFrame:
    """Compute the mean, min, max and exact quantiles of settlement time per bridge."""
    return aggregate(
        ranked_values(flows, ["bridge_name"], "time_to_fill_seconds"),
        ["bridge_name"],
        completed_count="sum(copies)",
        negative_count="sum(if(value < 0, copies, 0))",
        min_seconds="min(value)",
        max_seconds="max(value)",
        mean_seconds="sum(double(value) * copies) / sum(copies)",
        **{
            f"p{percentile}_seconds": quantile(percentile)
            for percentile in (50, 90, 99)
        },
    )


def latency_estimates(
    flows: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency quantiles per bridge and source chain in one pass with bounded memory."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    approx_quantiles = aggregate(
        flows.filter(IS_COMPLETED),
        ["bridge_name", "source_chain"],
        completed="count(*)",
        estimates=f"percentile_approx(time_to_fill_seconds, array({fractions}), {RANK_ACCURACY})",
    )
    stack_args = ", ".join(
        f"{p}, completed, estimates[{i}]" for i, p in enumerate(percentiles)
    )
    return approx_quantiles.selectExpr(
        "bridge_name",
        "source_chain",
        f"stack({len(percentiles)}, {stack_args}) AS (quantile_percent, completed_count, estimate_seconds)",
    )


def daily_backlog(flows: DataFrame) -> DataFrame:
    """Count opened, closed and pending transfers per bridge and day, including inactive days."""
    closed_at = f"if({IS_COMPLETED}, greatest(deposit_timestamp, fill_timestamp), NULL)"
    events = flows.selectExpr(
        "bridge_name",
        f"stack(2, deposit_timestamp, true, {closed_at}, false) AS (at, opens)",
    )
    daily_counts = aggregate(
        events.filter("at IS NOT NULL"),
        ["bridge_name", f"{utc_day('at')} AS report_day"],
        opened="count_if(opens)",
        closed="count_if(NOT opens)",
    )
    return fill_missing_days(daily_counts, ["bridge_name"], "report_day").selectExpr(
        "*",
        "sum(opened - closed) OVER (PARTITION BY bridge_name ORDER BY report_day) AS backlog",
    )


def concurrency_peaks(flows: DataFrame) -> DataFrame:
    """Return each bridge's peak in-flight transfer count and the time it was first reached."""
    events = flows.filter("fill_timestamp > deposit_timestamp").selectExpr(
        "bridge_name",
        "stack(2, deposit_timestamp, 1, fill_timestamp, -1) AS (at, step)",
    )
    deltas = aggregate(
        events, ["bridge_name", "at"], net="sum(step)", starts="count_if(step > 0)"
    )
    return aggregate(
        with_preceding_sum(deltas, ["bridge_name"], BucketedOrder.by_time("at"), "net"),
        ["bridge_name"],
        flow_count="sum(starts)",
        peak_in_flight="max(before + net)",
        peak_at="min_by(at, struct(-(before + net), at))",
    )


def survival_curve(
    flows: DataFrame, now: datetime, horizons: Sequence[int] = SURVIVAL_HORIZONS
) -> DataFrame:
    """Compute the Kaplan-Meier probability of remaining unfilled at each horizon, per bridge.

    `horizons` are in seconds. Pending transfers are right-censored at `now`.
    """
    elapsed = f"coalesce(time_to_fill_seconds, {seconds_between('deposit_timestamp', literal(now))})"
    durations = aggregate(
        flows,
        ["bridge_name", f"greatest({elapsed}, 0) AS duration"],
        ended="count(*)",
        filled=f"count_if({IS_COMPLETED})",
    )
    cumulative = with_preceding_sum(
        durations, ["bridge_name"], BucketedOrder.by_integer("duration"), "ended"
    )
    survival_factors = cumulative.selectExpr(
        "*",
        "1 - filled / (total - before) AS factor",
        f"explode(cast({literal(list(horizons))} AS array<bigint>)) AS horizon_seconds",
    )
    factor_expr = "if(duration <= horizon_seconds, factor, 1)"
    curve = aggregate(
        survival_factors,
        ["bridge_name", "horizon_seconds"],
        filled_count="sum(if(duration <= horizon_seconds, filled, 0))",
        at_risk="sum(if(duration > horizon_seconds, ended, 0))",
        product=f"if(min({factor_expr}) = 0, 0, exp(sum(ln({factor_expr}))))",
    )
    # Floating-point sums are order-dependent; the running minimum keeps the curve non-increasing.
    running_min = (
        "min(product) OVER (PARTITION BY bridge_name ORDER BY horizon_seconds)"
    )
    return curve.selectExpr("* EXCEPT (product)", f"{running_min} AS survival")
