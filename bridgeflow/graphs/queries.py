"""Predefined graph queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.bridges.queries import across_deposits, token_transfers
from bridgeflow.graphs import funds
from bridgeflow.ledger.feeds import feed_flows
from bridgeflow.sources.inputs import Inputs


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets connected by bridge transfers, which may indicate a common owner."""
    return funds.cluster_wallets(feed_flows(Inputs(spark, data_dir)))


def token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group token addresses on different chains that Across treats as the same asset."""
    return funds.group_tokens(across_deposits(spark, data_dir))


def multi_hop_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link feed transfers into journeys where funds are bridged again within an hour of a fill."""
    return funds.build_journeys(feed_flows(Inputs(spark, data_dir)))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed transfers that are sent back within a day and so are double-counted in volume."""
    return funds.find_round_trips(feed_flows(Inputs(spark, data_dir)))


def fund_trace(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Find when funds from `origin` (default: most active wallet) could first reach each wallet."""
    return funds.trace_funds(feed_flows(Inputs(spark, data_dir)), origin)


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses by PageRank in the token transfer graph; pools and relayers rank highest."""
    return funds.rank_addresses(token_transfers(spark, data_dir))
