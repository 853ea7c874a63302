"""Staging layer: filter the raw logs of all chains against the bridge registry."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from bridgeflow.bridges.logs import HAS_KEY, deduplicate_logs, normalize_logs
from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import shift_timestamp
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import semi_join_keys, split_duplicate_candidates
from bridgeflow.schemas import LOG_KEY
from bridgeflow.settings import INCREMENTAL_LOOKBACK
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.stored import StoredTable


def registered(inputs: Inputs, raw_logs: DataFrame) -> DataFrame:
    """Return raw logs whose emitter or event signature is registered for their chain."""
    return (
        inputs.config.with_registered_flag(raw_logs)
        .filter("registered")
        .drop("registered")
    )


def read_full_refresh_rows(inputs: Inputs) -> DataFrame:
    """Read the registered raw logs for a full refresh."""
    return registered(inputs, inputs.since_start("raw_logs"))


def compute_scan_starts(
    chains: Iterable[str], watermarks: Mapping[str, datetime], default_start: datetime
) -> dict[str, datetime]:
    """Return each chain's scan start: three days before its high-water mark, else `default_start`."""
    return {
        chain: (
            watermarks[chain] - INCREMENTAL_LOOKBACK
            if chain in watermarks
            else default_start
        )
        for chain in chains
    }


def filter_since(logs: DataFrame, scan_starts: Mapping[str, datetime]) -> DataFrame:
    """Keep logs at or after their chain's scan start. Literal bounds let the scan skip older files."""
    predicates = [
        f"chain = {literal(chain)} AND block_timestamp >= {literal(start)}"
        for chain, start in scan_starts.items()
    ]
    return logs.filter(" OR ".join(predicates) or "false")


def read_stored_since(
    table: StoredTable, scan_starts: Mapping[str, datetime]
) -> DataFrame:
    """Read a stored table from each chain's scan start, pruning earlier date partitions."""
    return filter_since(
        table.read(since=min(scan_starts.values(), default=None)), scan_starts
    )


def summarize_staged_ranges(inputs: Inputs, staged: DataFrame) -> DataFrame:
    """Return the staged log count, time range and next scan start for each registered chain."""
    chains = inputs["bridge_registry"].selectExpr("chain", "true AS listed")
    lookback_start = shift_timestamp("max(block_timestamp)", -INCREMENTAL_LOOKBACK)
    ranges = aggregate(
        union_all([chains, staged.selectExpr("chain", "block_timestamp")]),
        ["chain"],
        listed="bool_or(listed)",
        staged_logs="count(block_timestamp)",
        min_ts="min(block_timestamp)",
        max_ts="max(block_timestamp)",
        next_scan_from=f"coalesce({lookback_start}, {literal(inputs.start_date)})",
    )
    return ranges.filter("listed").drop("listed")


def stage(raw_logs: DataFrame) -> DataFrame:
    """Deduplicate registered raw logs to their latest version and normalize them to lowercase."""
    return normalize_logs(deduplicate_logs(raw_logs))


def stage_with_minimal_shuffle(raw_logs: DataFrame) -> DataFrame:
    """Stage logs that are cheap to rescan, shuffling only duplicate candidates (flagged `shuffled`)."""
    unique_logs, duplicate_candidates = split_duplicate_candidates(
        raw_logs.filter(HAS_KEY), LOG_KEY
    )
    unshuffled = normalize_logs(unique_logs).selectExpr("*", "false AS shuffled")
    return unshuffled.unionByName(
        stage(duplicate_candidates).selectExpr("*", "true AS shuffled")
    )


def find_new_or_updated_logs(logs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return staged `logs` that are new or newer than their `stored` version. Reads `logs` twice."""
    version_expr = "struct(block_timestamp, ingested_at)"
    existing = semi_join_keys(stored, logs.selectExpr(*LOG_KEY))
    return (
        logs.join(
            existing.selectExpr(*LOG_KEY, f"{version_expr} AS stored"),
            list(LOG_KEY),
            "left",
        )
        .filter(f"stored IS NULL OR stored < {version_expr}")
        .drop("stored")
    )


def staged_logs(inputs: Inputs) -> DataFrame:
    """Stage all registered logs since the start date."""
    return stage(read_full_refresh_rows(inputs))
