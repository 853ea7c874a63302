"""Queries that replay a directory of input tables through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.bridges import ACROSS
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.sources.inputs import Inputs
from bridgeflow.streaming.aggregates import HourlyVolume, TokenDiscovery, WalletSessions
from bridgeflow.streaming.feeds import LiveFeedFlows, StuckAlerts
from bridgeflow.streaming.logs import LiveLedger, LiveStaging


def stream_stage_bridge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged logs, upserted as they arrive from the indexer."""
    return (
        LiveStaging(Inputs(spark, data_dir), Warehouse(spark))
        .replay()
        .drop("ingested_at")
    )


def stream_across_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Across flows, decoded and matched using only the log stream."""
    return LiveLedger(Inputs(spark, data_dir), Warehouse(spark), [ACROSS]).replay()


def stream_unified_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger for all seven bridges, built from the log and transaction streams."""
    return LiveLedger(Inputs(spark, data_dir), Warehouse(spark)).replay()


def stream_feed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed flows, updated from pending to completed as their fills arrive."""
    return LiveFeedFlows(Inputs(spark, data_dir), Warehouse(spark)).replay()


def stream_stuck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and resolved alerts for feed transfers not filled within seven days."""
    return StuckAlerts(Inputs(spark, data_dir), Warehouse(spark)).replay()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly deposit counts and volume, including late-arriving deposits."""
    return HourlyVolume(Inputs(spark, data_dir), Warehouse(spark)).replay()


def stream_wallet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's deposit sessions, using a 30-minute inactivity gap."""
    return WalletSessions(Inputs(spark, data_dir), Warehouse(spark)).replay()


def stream_token_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped tokens, each resolved in the micro-batch where it first appears in a feed."""
    return TokenDiscovery(Inputs(spark, data_dir), Warehouse(spark)).replay()
