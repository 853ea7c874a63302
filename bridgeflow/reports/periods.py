"""Point-in-time reports over any time range of a stored ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.functions.literals import literal
from bridgeflow.operators.frames import aggregate
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.settings import STUCK_THRESHOLD

_GROUP_COLUMNS = (
    "bridge_name",
    "source_chain",
    "destination_chain",
    "token_deposited_symbol",
)


def period_report(
    spark: SparkSession, warehouse_dir: str, period_start: datetime, as_of: datetime
) -> DataFrame:
    """Report volume, settlement time and pending transfers by route and symbol at `as_of`.

    Includes deposits from `period_start` up to `as_of` and reads only the matching day partitions
    of the enriched ledger. Transfers filled at or after `as_of` count as pending.
    """
    flows = Warehouse(spark, warehouse_dir).enriched.read(period_start, as_of)
    report = aggregate(
        flows.selectExpr("*", f"(fill_timestamp < {literal(as_of)}) IS TRUE AS filled"),
        _GROUP_COLUMNS,
        completed_count="count_if(filled)",
        pending_count="count_if(NOT filled)",
        stuck_count=f"count_if(NOT filled AND deposit_timestamp < {literal(as_of - STUCK_THRESHOLD)})",
        volume="coalesce(sum(amount_deposited_normalized), 0)",
        pending_volume="coalesce(sum(amount_deposited_normalized) FILTER (WHERE NOT filled), 0)",
        mean_seconds="avg(time_to_fill_seconds) FILTER (WHERE filled)",
        max_seconds="max(time_to_fill_seconds) FILTER (WHERE filled)",
    )
    return report.selectExpr(
        f"{literal(period_start)} AS period_start", f"{literal(as_of)} AS as_of", "*"
    )
