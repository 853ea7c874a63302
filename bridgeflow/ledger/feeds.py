"""Matching for bridges that provide pre-decoded deposit and fill feeds."""

from pyspark.sql import DataFrame

from bridgeflow.bridges.definitions import DEPOSIT, FILL
from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import seconds_between
from bridgeflow.ledger.matching import HAS_ID, status
from bridgeflow.operators.frames import aggregate, first_per_group, union_all
from bridgeflow.schemas import COMPLETED, FLOW_KEY, PENDING
from bridgeflow.sources.inputs import Inputs

TRANSFER_KEY = ("correlation_id", "bridge_name")
EVENT_SORT_COLUMNS = ("block_timestamp", "transaction_hash", "ingested_at")


def match_feeds(deposits: DataFrame, fills: DataFrame) -> DataFrame:
    """Left join the earliest deposit per transfer key and source chain to that key's earliest fill.

    Both sides are deduplicated first, so the join is many-to-one.
    """
    deposits = first_per_group(
        deposits.filter(HAS_ID), [*TRANSFER_KEY, "source_chain"], EVENT_SORT_COLUMNS
    )
    fills = first_per_group(
        fills.filter(HAS_ID), TRANSFER_KEY, EVENT_SORT_COLUMNS
    ).selectExpr(
        *TRANSFER_KEY,
        "block_timestamp AS fill_timestamp",
        "transaction_hash AS destination_tx_hash",
        "lower(token_address) AS token_received",
        "raw_amount AS amount_received",
        "lower(user_address) AS recipient_address",
    )
    return deposits.join(fills, list(TRANSFER_KEY), "left").selectExpr(
        *FLOW_KEY,
        "destination_chain",
        "block_timestamp AS deposit_timestamp",
        "fill_timestamp",
        f"{seconds_between('block_timestamp', 'fill_timestamp')} AS time_to_fill_seconds",
        f"{status('destination_tx_hash')} AS status",
        "lower(user_address) AS user_address",
        "transaction_hash AS deposit_tx_hash",
        "destination_tx_hash",
        "lower(token_address) AS token_deposited",
        "token_received",
        "raw_amount AS amount_deposited",
        "amount_received",
        "recipient_address",
    )


def feed_flows(inputs: Inputs) -> DataFrame:
    """Build the ledger for feed-based bridges."""
    return match_feeds(inputs["feed_deposits"], inputs["feed_fills"])


def union_feeds(inputs: Inputs) -> DataFrame:
    """Union the deposit and fill feeds, adding a `side` column to distinguish them."""
    feeds_by_side = {DEPOSIT: inputs["feed_deposits"], FILL: inputs["feed_fills"]}
    return union_all(
        df.selectExpr(f"'{side}' AS side", "*") for side, df in feeds_by_side.items()
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Drop redelivered events. Streaming state stores only a 128-bit digest per event."""
    events = feed.drop("ingested_at")
    if not events.isStreaming:
        return events.dropDuplicates()
    payload_expr = (
        "to_json(struct(*, unix_micros(block_timestamp)), map('timeZone', 'UTC'))"
    )
    hashed_events = events.selectExpr(
        "*", f"unhex(left(sha2({payload_expr}, 256), 32)) AS _digest"
    )
    return hashed_events.dropDuplicates(["_digest"]).drop("_digest")


def status_history(deposits: DataFrame, fills: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transfer's status, based on ingestion time."""
    deposit_times = aggregate(
        deposits.filter(HAS_ID), FLOW_KEY, opened="min(ingested_at)"
    )
    fill_times = aggregate(
        fills.filter(HAS_ID), TRANSFER_KEY, filled="min(ingested_at)"
    )
    periods_expr = f"""
        stack(2,
            {literal(PENDING)}, opened, filled, filled IS NULL OR filled > opened,
            {literal(COMPLETED)}, greatest(opened, filled), NULL, filled IS NOT NULL
        ) AS (status, valid_from, valid_to, happened)
    """
    return (
        deposit_times.join(fill_times, list(TRANSFER_KEY), "left")
        .selectExpr(*FLOW_KEY, periods_expr)
        .filter("happened")
        .selectExpr("* EXCEPT (happened)", "valid_to IS NULL AS is_current")
    )
