"""Reports on depositor wallets: activity, rankings, profiles and retention."""

from pyspark.sql import DataFrame

from bridgeflow.functions.times import (
    latest_first,
    seconds_between,
    utc_day,
    week_start,
)
from bridgeflow.ledger.feeds import deduplicate_events
from bridgeflow.ledger.matching import IS_COMPLETED
from bridgeflow.operators.frames import aggregate, top_n_per_group
from bridgeflow.operators.running import (
    BucketedOrder,
    with_preceding_min,
    fill_missing_days,
)
from bridgeflow.sources.scratch import materialize

BASELINE_DAYS = 7
SPIKE_MIN_DEPOSITS = 5
SPIKE_FACTOR = 2


def with_wallet(deposits: DataFrame) -> DataFrame:
    """Add the lowercase depositor address as `wallet`, dropping feed deposits where it is null."""
    return deposits.selectExpr("*", "lower(user_address) AS wallet").filter(
        "wallet IS NOT NULL"
    )


def daily_deposit_counts(deposits: DataFrame) -> DataFrame:
    """Count deduplicated deposits per bridge, source chain and day, omitting empty days."""
    day_expr = f"{utc_day('block_timestamp')} AS report_day"
    keys = ["bridge_name", "source_chain", day_expr]
    return aggregate(deduplicate_events(deposits), keys, deposit_count="count(*)")


def deposit_spikes(deposits: DataFrame) -> DataFrame:
    """Flag spikes in daily deposits per bridge and chain against a trailing one-week baseline."""
    daily_counts = fill_missing_days(
        daily_deposit_counts(deposits), ["bridge_name", "source_chain"], "report_day"
    )
    baseline_window = f"""OVER (PARTITION BY bridge_name, source_chain ORDER BY report_day
        ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"""
    is_full_window = f"count(*) {baseline_window} = {BASELINE_DAYS}"
    is_spike = f"""deposit_count >= {SPIKE_MIN_DEPOSITS}
        AND deposit_count > {SPIKE_FACTOR} * baseline_mean"""
    return daily_counts.selectExpr(
        "*",
        f"if({is_full_window}, avg(deposit_count) {baseline_window}, NULL) AS baseline_mean",
        f"if({is_full_window}, stddev_samp(deposit_count) {baseline_window}, NULL) AS baseline_stddev",
    ).selectExpr("*", f"({is_spike}) IS TRUE AS is_spike")


def weekly_top_wallets(deposits: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` wallets by deposit count per bridge and week, with their share."""
    keys = ["bridge_name", "week_start"]
    wallet_counts = aggregate(
        with_wallet(deduplicate_events(deposits)),
        ["wallet", "bridge_name", f"{week_start('block_timestamp')} AS week_start"],
        deposit_count="count(*)",
    )
    return (
        top_n_per_group(wallet_counts, keys, ["deposit_count DESC", "wallet"], n)
        .join(aggregate(wallet_counts, keys, total="sum(deposit_count)"), keys)
        .selectExpr(
            *keys, "place", "wallet", "deposit_count", "deposit_count / total AS share"
        )
    )


def wallet_activity(flows: DataFrame) -> DataFrame:
    """Summarize transfer activity per depositor.

    The collected sets stay small because they hold only bridges, chains and days.
    """
    distinct_count_exprs = {
        "bridge_count": "bridge_name",
        "chain_count": "source_chain",
        "active_days": utc_day("deposit_timestamp"),
    }
    return aggregate(
        flows.filter("user_address IS NOT NULL"),
        ["user_address AS wallet"],
        flow_count="count(*)",
        completed_count=f"count_if({IS_COMPLETED})",
        **{
            name: f"bigint(size(collect_set({expr})))"
            for name, expr in distinct_count_exprs.items()
        },
        first_deposit="min(deposit_timestamp)",
        last_deposit="max(deposit_timestamp)",
        top_bridge="mode(bridge_name, true)",
    )


def build_wallet_profiles(flows: DataFrame) -> DataFrame:
    """Extend `wallet_activity` with each wallet's longest gap between consecutive deposits."""
    required_columns = [
        "user_address",
        "bridge_name",
        "source_chain",
        "status",
        "deposit_timestamp",
    ]
    flows = materialize(flows.selectExpr(*required_columns))
    deposit_times = flows.selectExpr(
        "user_address AS wallet", "deposit_timestamp AS at"
    ).distinct()
    recency_key = f"struct({latest_first('at')}, at)"
    lagged = with_preceding_min(
        deposit_times, ["wallet"], BucketedOrder.by_time("at"), previous=recency_key
    )
    gap_seconds = seconds_between("previous.at", "at")
    max_gaps = aggregate(lagged, ["wallet"], pause=f"max({gap_seconds})")
    return (
        wallet_activity(flows)
        .join(max_gaps, "wallet")
        .selectExpr(
            "* EXCEPT (pause)",
            "if(flow_count > 1, coalesce(pause, 0), NULL) AS longest_pause_seconds",
        )
    )


def compute_weekly_retention(deposits: DataFrame) -> DataFrame:
    """Compute weekly wallet retention per bridge, with cohorts defined by first deposit week."""
    wallet_weeks = with_wallet(deposits).selectExpr(
        "wallet", "bridge_name", f"{week_start('block_timestamp')} AS week"
    )
    cohort_activity = wallet_weeks.distinct().selectExpr(
        "*", "min(week) OVER (PARTITION BY wallet, bridge_name) AS cohort_week"
    )
    week_offset = "int(datediff(week, cohort_week) DIV 7) AS week_offset"
    cohort_size = "max(active_wallets) OVER (PARTITION BY bridge_name, cohort_week)"
    active_counts = aggregate(
        cohort_activity,
        ["bridge_name", "cohort_week", week_offset],
        active_wallets="count(*)",
    )
    return active_counts.selectExpr(
        "* EXCEPT (active_wallets)",
        f"{cohort_size} AS cohort_size",
        "active_wallets",
        f"active_wallets / {cohort_size} AS retention",
    )
