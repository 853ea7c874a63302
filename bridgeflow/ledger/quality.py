"""Data quality checks that each layer must pass before downstream layers are built."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.functions.chains import CHAIN_IDS
from bridgeflow.operators.assertions import (
    accepted_values,
    evaluate_assertions,
    not_null,
)
from bridgeflow.operators.frames import union_all
from bridgeflow.schemas import COMPLETED, PENDING

STAGED_ASSERTIONS = not_null("transaction_hash", "log_index")
BRIDGE_ASSERTIONS = [
    *not_null("correlation_id", "source_chain", "status"),
    accepted_values("status", [PENDING, COMPLETED]),
]
LEDGER_ASSERTIONS = [*not_null("bridge_name", "destination_chain"), *BRIDGE_ASSERTIONS]


def check_layers(
    staged: DataFrame,
    flows: DataFrame,
    ledger: DataFrame,
    bridges: Iterable[Bridge] = BRIDGES,
) -> DataFrame:
    """Return a combined quality report for staged logs (by chain), flows (by bridge) and the ledger."""
    reports = {
        "staged": evaluate_assertions(
            staged, STAGED_ASSERTIONS, "chain", list(CHAIN_IDS)
        ),
        "bridge": evaluate_assertions(
            flows, BRIDGE_ASSERTIONS, "bridge_name", [b.name for b in bridges]
        ),
        "ledger": evaluate_assertions(ledger, LEDGER_ASSERTIONS),
    }
    return union_all(
        report.selectExpr(f"'{layer}' AS layer", "*")
        for layer, report in reports.items()
    )


def check_flows(flows: DataFrame) -> DataFrame:
    """Return the quality report for the flows of a single bridge or feed."""
    return evaluate_assertions(flows, BRIDGE_ASSERTIONS).drop("subject")


def check_enriched(enriched: DataFrame) -> DataFrame:
    """Return the quality report for the enriched serving table."""
    return evaluate_assertions(enriched, LEDGER_ASSERTIONS).drop("subject")
