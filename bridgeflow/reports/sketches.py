"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from datetime import date

from pyspark.sql import DataFrame

from bridgeflow import schemas
from bridgeflow.functions.times import utc_day
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.reports.wallets import with_wallet
from bridgeflow.sources.stored import TableLayout

# Sketches with 2^14 slots have a standard error of about 0.8%.
LOG2_SLOTS = 14
# At this size, a frequent-items sketch has a count error below 0.03% of the total row count.
MAX_TRACKED_ITEMS = 10_000
# Each scan task produces a sketch. Merge in two stages so that no single task receives them all.
_MERGE_BUCKET = "spark_partition_id() % 512 AS merger"

DAILY_WALLET_SKETCHES = TableLayout(
    schemas.build_struct(
        bridge_name=schemas.STRING, report_day=schemas.DATE, wallets=schemas.BINARY
    ),
    key=["bridge_name", "report_day"],
    partition_by=["bridge_name"],
    cluster_by=["report_day"],
)


def daily_wallet_sketches(deposits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of depositor wallets per bridge and day."""
    return aggregate(
        with_wallet(deposits),
        ["bridge_name", f"{utc_day('block_timestamp')} AS report_day"],
        wallets=f"hll_sketch_agg(wallet, {LOG2_SLOTS})",
    )


def active_wallets(sketches: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate each bridge's distinct wallets per day and over a rolling `trailing_days` window."""
    trailing_window = f"""OVER (PARTITION BY bridge_name ORDER BY unix_date(report_day)
        RANGE BETWEEN {trailing_days - 1} PRECEDING AND CURRENT ROW)"""
    return sketches.selectExpr(
        "bridge_name",
        "report_day",
        "hll_sketch_estimate(wallets) AS daily_wallets",
        f"hll_sketch_estimate(hll_union_agg(wallets) {trailing_window}) AS monthly_wallets",
    )


def estimate_distinct_wallets(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct wallets per bridge over an inclusive date range from daily sketches."""
    in_range = sketches.filter(
        f"report_day BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    return aggregate(
        in_range, ["bridge_name"], wallets="hll_sketch_estimate(hll_union_agg(wallets))"
    )


def bridge_overlap(deposits: DataFrame) -> DataFrame:
    """Estimate the wallet union and intersection sizes for each pair of bridges.

    Deposits are first aggregated to one theta sketch per bridge, so only a few rows are paired.
    """
    partial_sketches = aggregate(
        with_wallet(deposits).selectExpr("*", _MERGE_BUCKET),
        ["bridge_name", "merger"],
        wallets=f"theta_sketch_agg(wallet, {LOG2_SLOTS})",
    )
    sketches = aggregate(
        partial_sketches,
        ["bridge_name"],
        wallets=f"theta_union_agg(wallets, {LOG2_SLOTS})",
    )
    collected = sketches.selectExpr("sort_array(collect_list(struct(*))) AS bridges")
    pairs = collected.selectExpr(
        "bridges", "posexplode(bridges) AS (index, bridge)"
    ).selectExpr(
        "bridge.*", "explode(slice(bridges, index + 2, size(bridges))) AS other"
    )
    union_size = (
        f"theta_sketch_estimate(theta_union(wallets, other.wallets, {LOG2_SLOTS}))"
    )
    intersection_size = (
        "theta_sketch_estimate(theta_intersection(wallets, other.wallets))"
    )
    return pairs.selectExpr(
        "bridge_name AS bridge_a",
        "other.bridge_name AS bridge_b",
        f"{union_size} AS union_wallets",
        f"least({intersection_size}, {union_size}) AS shared_wallets",
    )


def find_heavy_hitters(
    raw_logs: DataFrame, registry: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find contracts that emit at least `min_share` of all logs and flag the registered ones.

    The threshold is 10% below `min_share` to avoid false negatives from sketch error.
    """
    threshold = 0.9 * min_share
    # The sketch counts strings, so length-prefix the chain name to split the key again later.
    contract_key = "concat(length(chain), ':', chain, lower(address)) AS contract"
    partial_sketches = aggregate(
        raw_logs.filter("address IS NOT NULL").selectExpr(contract_key, _MERGE_BUCKET),
        ["merger"],
        part_rows="count(*)",
        sketch=f"approx_top_k_accumulate(contract, {MAX_TRACKED_ITEMS})",
    )
    # Group by a constant: in a global aggregation, an empty partition would yield an empty
    # sketch, which Spark cannot combine.
    merged = aggregate(
        partial_sketches,
        ["true AS whole"],
        all_rows="sum(part_rows)",
        sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / threshold)}))"
    chain_length = "int(split_part(item, ':', 1))"
    chain_and_address = "substr(item, instr(item, ':') + 1)"
    heavy_hitters = (
        merged.selectExpr("all_rows", top_k_expr)
        .filter(f"count >= all_rows * {threshold}D")
        .selectExpr(
            f"left({chain_and_address}, {chain_length}) AS chain",
            f"substr({chain_and_address}, {chain_length} + 1) AS address",
            "count AS estimated_rows",
        )
    )
    registered = registry.filter("kind = 'contract'").selectExpr(
        "chain", "lower(entry) AS address", "true AS listed"
    )
    joined = heavy_hitters.join(
        broadcast_if_small(registered.distinct()), ["chain", "address"], "left"
    )
    return joined.selectExpr(*heavy_hitters.columns, "listed IS TRUE AS registered")
