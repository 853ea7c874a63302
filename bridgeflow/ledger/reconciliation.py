"""Ledger reconciliation: key conflicts, orphan fills, stuck transfers and match recovery."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import latest_first, seconds_between, shift_timestamp
from bridgeflow.ledger.feeds import TRANSFER_KEY
from bridgeflow.ledger.matching import (
    DEPOSIT_KEY,
    IS_COMPLETED,
    IS_DEPOSIT,
    IS_FILL,
    IS_PENDING,
    MATCH_KEY,
    deduplicate_deposits,
    build_ledger_flows,
    match_deposits_to_fills,
)
from bridgeflow.operators.frames import aggregate, compare_by_key, union_all
from bridgeflow.operators.joins import lookup_join
from bridgeflow.operators.running import BucketedOrder, with_preceding_min
from bridgeflow.schemas import FLOW_KEY
from bridgeflow.settings import RECHECK_WINDOW
from bridgeflow.sources.scratch import materialize

MAX_UNLABELLED_GAP = timedelta(hours=24)


def detect_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between the stored and rebuilt ledgers, with the drift type."""
    drift_type = f"""CASE
        WHEN old IS NULL THEN 'missing'
        WHEN new IS NULL THEN 'extra'
        WHEN old.{IS_PENDING} AND new.{IS_COMPLETED} THEN 'stale_pending'
        ELSE 'changed'
    END"""
    mismatches = compare_by_key(stored, rebuilt, FLOW_KEY).filter("differs")
    return mismatches.selectExpr(
        *FLOW_KEY,
        f"{drift_type} AS drift",
        "old.status AS stored_status",
        "new.status AS rebuilt_status",
        "coalesce(new.deposit_timestamp, old.deposit_timestamp) AS deposit_timestamp",
    )


def find_key_conflicts(legs: DataFrame) -> DataFrame:
    """Return ledger keys with multiple deposits or fills, counting pairs without materializing them."""
    deposit_stats = aggregate(
        legs.filter(IS_DEPOSIT),
        DEPOSIT_KEY,
        deposit_count="count(*)",
        first_deposit="min(block_time)",
        last_deposit="max(block_time)",
    )
    fill_counts = aggregate(legs.filter(IS_FILL), MATCH_KEY, fills="count(*)")
    deposits_with_stats = deduplicate_deposits(legs).join(
        deposit_stats, list(DEPOSIT_KEY)
    )
    return (
        deposits_with_stats.join(fill_counts, list(MATCH_KEY), "left")
        .filter("deposit_count > 1 OR fills > 1")
        .selectExpr(
            "bridge_name",
            "correlation_id",
            "chain AS source_chain",
            "deposit_count",
            "coalesce(fills, 0) AS fill_count",
            "deposit_count * coalesce(fills, 1) AS candidate_rows",
            "first_deposit",
            "last_deposit",
        )
    )


def find_orphan_fills(legs: DataFrame) -> DataFrame:
    """Return fills with no matching deposit, including fills with a null id."""
    deposit_keys = legs.filter(IS_DEPOSIT).selectExpr(*MATCH_KEY).distinct()
    return lookup_join(
        legs.filter(IS_FILL), deposit_keys, MATCH_KEY, "left_anti"
    ).selectExpr(
        "bridge_name",
        "chain",
        "tx_hash",
        "log_index",
        "block_time",
        "correlation_id",
        "token AS token_received",
        "amount AS amount_received",
    )


def find_stuck_transfers(
    ledger: DataFrame, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return transfers pending longer than `max_age`, with their age and a `recheck_expired` flag."""
    return ledger.filter(
        f"{IS_PENDING} AND deposit_timestamp < {literal(now - max_age)}"
    ).selectExpr(
        "*",
        f"{seconds_between('deposit_timestamp', literal(now))} DIV 86400 AS age_days",
        f"deposit_timestamp < {literal(now - RECHECK_WINDOW)} AS recheck_expired",
    )


def compare_scoped_matching(legs: DataFrame) -> DataFrame:
    """Build flows from `legs`, setting `differs` where id-only matching gives a different row."""
    unscoped_flows = build_ledger_flows(legs.withColumn("scope", lit("")))
    return compare_by_key(
        unscoped_flows, build_ledger_flows(legs), FLOW_KEY
    ).selectExpr("new.*", "differs")


def recover_unprefixed_flows(legs: DataFrame) -> DataFrame:
    """Return completed flows for pending deposits whose id lacks the '0x' prefix of their fill's id."""
    fills = legs.filter(IS_FILL)
    unprefixed = deduplicate_deposits(legs).filter(
        "NOT startswith(correlation_id, '0x')"
    )
    pending = unprefixed.join(
        fills.selectExpr(*MATCH_KEY).distinct(), list(MATCH_KEY), "left_anti"
    )
    normalized_fills = fills.filter("startswith(correlation_id, '0x')").withColumn(
        "correlation_id", expr("substr(correlation_id, 3)")
    )
    return match_deposits_to_fills(pending, normalized_fills).filter(IS_COMPLETED)


def propose_pairs(
    deposits: DataFrame, fills: DataFrame, max_gap: timedelta = MAX_UNLABELLED_GAP
) -> DataFrame:
    """Pair feed rows unmatched by id that are mutual nearest neighbors in time per wallet and route.

    A deposit and a fill are mutually nearest exactly when they share a timestamp or the fill's
    timestamp directly follows the deposit's, so each timestamp is only compared with the previous one.
    """
    route_key = ["user_address", "bridge_name", "destination_chain"]

    def find_unmatched(feed: DataFrame, other_feed: DataFrame, side: str) -> DataFrame:
        other_keys = other_feed.selectExpr(*TRANSFER_KEY).distinct()
        unmatched = lookup_join(feed, other_keys, TRANSFER_KEY, "left_anti").selectExpr(
            "lower(user_address) AS user_address",
            "bridge_name",
            "destination_chain",
            "block_timestamp AS at",
            f"transaction_hash AS {side}",
        )
        return unmatched.dropna()

    events = union_all(
        [
            find_unmatched(deposits, fills, "deposit"),
            find_unmatched(fills, deposits, "fill"),
        ]
    )
    grouped = aggregate(
        events, [*route_key, "at"], deposit="min(deposit)", fill="min(fill)"
    )
    event_struct = f"struct({latest_first('at')} AS recency, at, deposit, fill)"
    lagged = with_preceding_min(
        materialize(grouped),
        route_key,
        BucketedOrder.by_time("at"),
        previous=event_struct,
    )
    origin_expr = f"""CASE
        WHEN deposit IS NOT NULL THEN {event_struct}
        WHEN previous.fill IS NULL THEN previous
    END"""
    return (
        lagged.selectExpr("*", f"{origin_expr} AS origin")
        .filter(f"fill IS NOT NULL AND at <= {shift_timestamp('origin.at', max_gap)}")
        .selectExpr(
            "bridge_name",
            "destination_chain",
            "user_address",
            "origin.deposit AS deposit_tx_hash",
            "origin.at AS deposit_timestamp",
            "fill AS fill_tx_hash",
            "at AS fill_timestamp",
            f"{seconds_between('origin.at', 'at')} AS gap_seconds",
        )
    )
