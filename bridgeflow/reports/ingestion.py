"""Input data quality reports: registry coverage, indexing lag and chain reorgs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from bridgeflow.bridges.logs import HAS_KEY, read_annotated_logs, deduplicate_logs
from bridgeflow.functions.abi import is_hex
from bridgeflow.functions.literals import EPOCH, case_when, literal
from bridgeflow.functions.times import seconds_between, utc_day
from bridgeflow.ledger.staging import staged_logs, summarize_staged_ranges
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import broadcast_if_small, semi_join_keys
from bridgeflow.operators.quantiles import ranked_values, value_at
from bridgeflow.schemas import LOG_KEY
from bridgeflow.settings import INCREMENTAL_LOOKBACK
from bridgeflow.sources.chain_config import REGISTRY_KINDS
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize

# A chain with no staged logs has no bounds, so its range defaults to [EPOCH, FAR_FUTURE].
FAR_FUTURE = datetime(2099, 12, 31, 23, 59, 59, tzinfo=UTC)

_ENTRY_DIGITS = {"contract": 40, "topic": 64}


def scan_ranges(inputs: Inputs) -> DataFrame:
    """Return each chain's staged time range and the raw log and transaction counts within it."""
    ranges = materialize(
        summarize_staged_ranges(inputs, staged_logs(inputs)).selectExpr(
            "chain",
            "staged_logs",
            f"coalesce(min_ts, {literal(EPOCH)}) AS min_ts",
            f"coalesce(max_ts, {literal(FAR_FUTURE)}) AS max_ts",
            "next_scan_from",
        )
    )
    metric_tables = {"log_rows": "raw_logs", "transaction_rows": "raw_transactions"}
    raw_rows = union_all(
        inputs[table].selectExpr("chain", "block_timestamp", f"true AS {name}")
        for name, table in metric_tables.items()
    )
    in_range = raw_rows.join(broadcast_if_small(ranges), "chain").filter(
        "block_timestamp BETWEEN min_ts AND max_ts"
    )
    counts = aggregate(
        in_range, ["chain"], **{name: f"count({name})" for name in metric_tables}
    )
    return ranges.join(counts, "chain", "left").fillna(0, list(metric_tables))


def validate_registry(registry: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Report each registry entry's occurrence count, format validity and usage in the raw logs."""
    key_cols = ["chain", "kind", "entry"]
    entries = registry.selectExpr("chain", "kind", "lower(entry) AS entry")
    stack_args = ", ".join(
        f"'{kind}', lower({expr})" for kind, expr in REGISTRY_KINDS.items()
    )
    matches = raw_logs.selectExpr(
        "chain",
        "block_timestamp",
        f"stack({len(REGISTRY_KINDS)}, {stack_args}) AS (kind, entry)",
    ).join(broadcast_if_small(entries), key_cols, "left_semi")
    format_checks = {
        kind: is_hex("entry", digits) for kind, digits in _ENTRY_DIGITS.items()
    }
    return aggregate(
        union_all([entries, matches]),
        key_cols,
        listings="count_if(block_timestamp IS NULL)",
        well_formed=case_when("kind", format_checks, otherwise="false"),
        matched_rows="count(block_timestamp)",
        last_seen="max(block_timestamp)",
    )


def emitter_coverage(inputs: Inputs) -> DataFrame:
    """Count total and staged logs per emitter and bridge event, flagging configured emitters."""
    logs = deduplicate_logs(
        read_annotated_logs(inputs).filter("event_name != 'Transfer'")
    )
    emitters = aggregate(
        logs.filter("address IS NOT NULL"),
        ["chain", "address", "event_name"],
        log_count="count(*)",
        staged_count="count_if(registered)",
        first_seen="min(block_timestamp)",
        last_seen="max(block_timestamp)",
    )
    contracts = broadcast_if_small(
        inputs.config.contract_addresses().selectExpr("*", "true AS known")
    )
    return emitters.join(contracts, ["chain", "address"], "left").selectExpr(
        "chain",
        "address AS emitter",
        "event_name",
        "log_count",
        "staged_count",
        "known IS TRUE AS configured",
        "first_seen",
        "last_seen",
    )


def indexing_lag(raw_logs: DataFrame) -> DataFrame:
    """Summarize the lag from a log's block time to its first ingestion, per chain and day."""
    first_ingestions = aggregate(
        raw_logs.filter(HAS_KEY),
        LOG_KEY,
        mined="min_by(block_timestamp, ingested_at)",
        delivered="min(ingested_at)",
    )
    lags = first_ingestions.selectExpr(
        "chain",
        f"{utc_day('mined')} AS block_day",
        f"{seconds_between('mined', 'delivered')} AS lag",
    )
    return aggregate(
        ranked_values(lags, ["chain", "block_day"], "lag"),
        ["chain", "block_day"],
        log_count="sum(copies)",
        median_lag=value_at("(total - 1) DIV 2"),
        p95_lag=value_at("(95 * total - 1) DIV 100"),
        max_lag="max(value)",
        beyond_overlap=f"sum(if(value > {int(INCREMENTAL_LOOKBACK.total_seconds())}, copies, 0))",
    )


def find_reorged_logs(raw_logs: DataFrame) -> DataFrame:
    """Find logs that appear in multiple blocks and flag those where a stale version arrived last.

    Reorgs are rare, so a cheap first pass finds the affected keys and only their rows are
    aggregated in full.
    """
    logs = raw_logs.filter(HAS_KEY)
    reorg_flags = aggregate(
        logs, LOG_KEY, moved="min(block_number) < max(block_number)"
    )
    reorged_logs = semi_join_keys(
        logs, materialize(reorg_flags.filter("moved").drop("moved"))
    )
    version = "struct(block_timestamp, ingested_at, block_number)"
    blocks = aggregate(
        reorged_logs,
        [*LOG_KEY, "block_number"],
        deliveries="count(*)",
        oldest=f"min({version})",
        newest=f"max({version})",
        last_delivery="max(ingested_at)",
    )
    first_version = "min(oldest)"
    final_version = "max(newest)"
    first_time = f"{first_version}.block_timestamp"
    final_time = f"{final_version}.block_timestamp"
    return aggregate(
        blocks,
        ["chain", "transaction_hash", "log_index"],
        block_count="count(*)",
        deliveries="sum(deliveries)",
        first_block=f"{first_version}.block_number",
        final_block=f"{final_version}.block_number",
        moved_seconds=seconds_between(first_time, final_time),
        changed_day=f"{utc_day(first_time)} != {utc_day(final_time)}",
        stale_arrived_last=f"max_by(block_number, last_delivery) != {final_version}.block_number",
    )
