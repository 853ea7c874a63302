"""Entry points that build reports from a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.bridges import across
from bridgeflow.bridges.decoding import decode
from bridgeflow.bridges.logs import decode_transfers
from bridgeflow.bridges.queries import across_fills
from bridgeflow.bridges.selection import filter_staged_logs
from bridgeflow.ledger.feeds import feed_flows
from bridgeflow.ledger.matching import build_ledger
from bridgeflow.ledger.reconciliation import propose_pairs
from bridgeflow.ledger.staging import staged_logs
from bridgeflow.ledger.tokens import enrich
from bridgeflow.operators.frames import union_all
from bridgeflow.plans.daily import run_daily
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.reports import (
    ingestion,
    relayers,
    settlement,
    sketches,
    volume,
    wallets,
)
from bridgeflow.reports.periods import period_report
from bridgeflow.settings import NOW, PREVIOUS_RUN, START_DATE
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize, allocate_scratch_dir

REPORT_PERIODS = ((START_DATE, NOW), (datetime(2026, 9, 1, tzinfo=UTC), PREVIOUS_RUN))


def stored_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, settlement time and pending transfers for two periods from one daily run."""
    warehouse_dir = allocate_scratch_dir(spark)
    run_daily(spark, data_dir, warehouse_dir, START_DATE, NOW)
    return union_all(
        period_report(spark, warehouse_dir, *period) for period in REPORT_PERIODS
    )


def volume_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate decimal-normalized token volume by bridge, route and symbol."""
    inputs = Inputs(spark, data_dir)
    return volume.route_volumes(enrich(build_ledger(inputs), inputs["dim_tokens"]))


def deposit_usd_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each ledger deposit in USD using the latest price as of the deposit time."""
    inputs = Inputs(spark, data_dir)
    enriched = enrich(build_ledger(inputs), inputs["dim_tokens"])
    return volume.usd_values(enriched, inputs["coin_quotes"])


def volume_usd_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD volume by bridge, source and destination, including all subtotals."""
    return volume.usd_cube(deposit_usd_values(spark, data_dir))


def net_chain_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's net flow through the feed bridges, per symbol and day."""
    inputs = Inputs(spark, data_dir)
    return volume.chain_balances(feed_flows(inputs), inputs["dim_tokens"])


def route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payout-to-deposit ratio for each feed bridge and route."""
    inputs = Inputs(spark, data_dir)
    return volume.payout_ratios(feed_flows(inputs), inputs["dim_tokens"])


def token_decimals_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer decimals for unmapped feed tokens as an alternative to defaulting to 18."""
    inputs = Inputs(spark, data_dir)
    return volume.infer_decimals(feed_flows(inputs), inputs["dim_tokens"])


def bridge_contract_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bridge contract's daily inflow, outflow and balance in exact token units."""
    inputs = Inputs(spark, data_dir)
    return volume.contract_liquidity(
        decode_transfers(inputs), inputs.config.contract_addresses()
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending and completed transfers per bridge."""
    return settlement.status_shares(build_ledger(Inputs(spark, data_dir)))


def latency_by_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and exact quantiles of deposit-to-fill seconds per bridge."""
    return settlement.latency_summary(build_ledger(Inputs(spark, data_dir)))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate settlement time quantiles per feed bridge and source chain."""
    return settlement.latency_estimates(feed_flows(Inputs(spark, data_dir)))


def pending_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed bridge's pending transfers at the end of each day."""
    return settlement.daily_backlog(feed_flows(Inputs(spark, data_dir)))


def in_flight_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent in-flight transfers per feed bridge."""
    return settlement.concurrency_peaks(feed_flows(Inputs(spark, data_dir)))


def fill_survival_curve(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Estimate the probability that a feed transfer is unfilled at 1-minute to 30-day horizons."""
    return settlement.survival_curve(feed_flows(Inputs(spark, data_dir)), now)


def unlabelled_fill_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose candidate matches for feed deposits and fills that cannot be joined by ID."""
    inputs = Inputs(spark, data_dir)
    return propose_pairs(inputs["feed_deposits"], inputs["feed_fills"])


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily feed deposits per bridge and chain, flagging spikes over the trailing week."""
    return wallets.deposit_spikes(Inputs(spark, data_dir)["feed_deposits"])


def top_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active depositors per feed bridge and week."""
    return wallets.weekly_top_wallets(Inputs(spark, data_dir)["feed_deposits"])


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each depositor's activity, reach, most-used bridge and longest inactivity gap."""
    return wallets.build_wallet_profiles(feed_flows(Inputs(spark, data_dir)))


def wallet_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each feed bridge's new wallets."""
    return wallets.compute_weekly_retention(Inputs(spark, data_dir)["feed_deposits"])


def across_relayer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Across relayer market share and concentration per chain and week."""
    return relayers.market_shares(across_fills(spark, data_dir))


def across_deadline_audit(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check whether each Across deposit was filled within its deadline and exclusivity terms."""
    inputs = Inputs(spark, data_dir)
    decoders = (across.DEPOSITS, across.FILLS)
    staged = materialize(filter_staged_logs(inputs, staged_logs(inputs), decoders))
    deposits, fills = (decode(inputs, staged, decoder) for decoder in decoders)
    return relayers.deadline_outcomes(deposits, fills, now)


def staged_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's staged time range, next scan start and raw row counts in that range."""
    return ingestion.scan_ranges(Inputs(spark, data_dir))


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the registry for duplicate, malformed and unused entries."""
    inputs = Inputs(spark, data_dir)
    return ingestion.validate_registry(inputs["bridge_registry"], inputs["raw_logs"])


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bridge event emitters to find contracts missed by staging and false positives."""
    return ingestion.emitter_coverage(Inputs(spark, data_dir))


def indexing_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and count logs arriving too late for the incremental lookback."""
    return ingestion.indexing_lag(Inputs(spark, data_dir)["raw_logs"])


def reorged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs that a chain reorg moved to another block."""
    return ingestion.find_reorged_logs(Inputs(spark, data_dir)["raw_logs"])


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active wallets per feed bridge from stored daily sketches."""
    table = Warehouse(spark).table(
        "daily_wallet_sketches", sketches.DAILY_WALLET_SKETCHES
    )
    table.replace(
        sketches.daily_wallet_sketches(Inputs(spark, data_dir)["feed_deposits"])
    )
    return sketches.active_wallets(table.read())


def approx_bridge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of wallets shared by each pair of feed bridges."""
    return sketches.bridge_overlap(Inputs(spark, data_dir)["feed_deposits"])


def approx_hot_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts emitting at least 0.5% of all logs; registering one would overload staging."""
    inputs = Inputs(spark, data_dir)
    return sketches.find_heavy_hitters(inputs["raw_logs"], inputs["bridge_registry"])
