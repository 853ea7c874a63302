"""Predefined ledger checks and audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.bridges.across import ACROSS_BY_ORIGIN
from bridgeflow.bridges.logs import HAS_KEY
from bridgeflow.bridges.stargate_v2 import STARGATE_V2
from bridgeflow.functions.chains import CHAIN_IDS
from bridgeflow.functions.literals import literal, is_in
from bridgeflow.ledger import quality, reconciliation, tokens
from bridgeflow.ledger.matching import (
    HAS_ID,
    IS_DEPOSIT,
    build_legs,
    build_bridge_flows,
    build_ledger,
    build_ledger_flows,
)
from bridgeflow.ledger.staging import read_full_refresh_rows
from bridgeflow.operators.assertions import check_key_uniqueness
from bridgeflow.operators.frames import union_all
from bridgeflow.plans.daily import DailyRun
from bridgeflow.plans.maintenance import check_keys
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.schemas import LOG_KEY, PENDING
from bridgeflow.settings import NOW
from bridgeflow.sources.inputs import Inputs


def bridge_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decoded deposits and fills of the seven bridges in a common schema, before matching.

    Fills join to deposits on bridge_name, correlation_id and scope.
    """
    legs = build_legs(Inputs(spark, data_dir), every_fill=True)
    return legs.drop("pending_chain", "pending_token")


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct deposited and received tokens in the ledger, with their chains."""
    return tokens.get_distinct_tokens(build_ledger(Inputs(spark, data_dir)))


def new_token_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger tokens that are missing from the manually maintained dimension."""
    inputs = Inputs(spark, data_dir)
    return tokens.find_unmapped_tokens(
        tokens.get_distinct_tokens(build_ledger(inputs)), inputs["dim_tokens"]
    )


def quality_gate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the first three layers, before any rows are quarantined.

    Exposes failures that quarantining hides from the daily job. Pass the report to
    `raise_on_failures` to enforce the checks.
    """
    inputs = Inputs(spark, data_dir)
    legs = build_legs(inputs)
    deposits_without_id = legs.filter(f"{IS_DEPOSIT} AND NOT ({HAS_ID})").selectExpr(
        "bridge_name",
        "correlation_id",
        "chain AS source_chain",
        f"{literal(PENDING)} AS status",
    )
    return quality.check_layers(
        read_full_refresh_rows(inputs).filter(is_in("chain", CHAIN_IDS)),
        union_all([build_bridge_flows(legs), deposits_without_id]),
        build_ledger_flows(legs),
    )


def quality_gate_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the enriched ledger. Use `raise_on_failures` to enforce them."""
    inputs = Inputs(spark, data_dir)
    return quality.check_enriched(
        tokens.enrich(build_ledger(inputs), inputs["dim_tokens"])
    )


def merge_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table produced by a daily run is unique on its merge key.

    Duplicates are expected in the raw logs, so they are reported without a pass/fail result.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    DailyRun(inputs, warehouse, NOW).run()
    raw_report = check_key_uniqueness(
        read_full_refresh_rows(inputs).filter(HAS_KEY), LOG_KEY
    ).drop("passed")
    return union_all(
        [check_keys(warehouse), raw_report.selectExpr("'raw_logs' AS subject", "*")]
    )


def flow_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger keys with multiple deposits or fills, where matching selects the earliest."""
    return reconciliation.find_key_conflicts(
        build_legs(Inputs(spark, data_dir), every_fill=True)
    )


def orphan_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fills with no matching deposit, which indicate a coverage gap or an unbacked payout."""
    return reconciliation.find_orphan_fills(
        build_legs(Inputs(spark, data_dir), every_fill=True)
    )


def flow_across_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Across flows on id and origin chain, flagging rows where id-only matching differs."""
    legs = build_legs(Inputs(spark, data_dir), [ACROSS_BY_ORIGIN])
    return reconciliation.compare_scoped_matching(legs)


def stargate_v2_bus_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover batched Stargate V2 sends left pending only because their guid lacks the '0x' prefix."""
    return reconciliation.recover_unprefixed_flows(
        build_legs(Inputs(spark, data_dir), [STARGATE_V2])
    )
