"""Jobs that maintain the stored tables for bridges that deliver decoded feeds."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from bridgeflow.functions.literals import literal
from bridgeflow.ledger.feeds import union_feeds, feed_flows
from bridgeflow.ledger.incremental import MergeWindow, filter_feeds_for_window
from bridgeflow.ledger.matching import HAS_ID
from bridgeflow.ledger.quality import check_flows
from bridgeflow.operators.assertions import raise_on_failures
from bridgeflow.plans.progress import RunCheckpoint
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.session import run_concurrently
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize, scratch_scope


def rebuild_feed_flows(inputs: Inputs, warehouse: Warehouse) -> None:
    """Match the full feeds and overwrite the stored flows if the result passes the data tests."""

    def write_flows() -> None:
        flows = materialize(feed_flows(inputs))
        raise_on_failures(check_flows(flows))
        warehouse.feed_flows.replace(flows)

    quarantine_events = partial(
        set_aside_unidentified_events, warehouse, union_feeds(inputs)
    )
    run_concurrently(inputs.spark, [write_flows, quarantine_events])


def set_aside_unidentified_events(warehouse: Warehouse, events: DataFrame) -> None:
    missing_id = events.filter(f"NOT ({HAS_ID})")
    warehouse.set_aside("feeds", missing_id, "no_transfer_id", "block_timestamp")


def update_feed_ledger(inputs: Inputs, warehouse: Warehouse, now: datetime) -> None:
    """Incrementally merge rows delivered before `now`, setting `changed_at` on changed rows."""
    inputs = inputs.as_of(now)
    table = warehouse.feed_ledger
    if window := MergeWindow.of(table, now):
        updates = window.changes(feed_flows(filter_feeds_for_window(window, inputs)))
    else:
        updates = feed_flows(inputs)
    table.merge(updates.selectExpr("*", f"{literal(now)} AS changed_at"))


def catch_up(
    inputs: Inputs, warehouse: Warehouse, run_times: Iterable[datetime]
) -> None:
    """Execute the runs in chronological order, skipping those checkpointed as complete."""
    for now in sorted(run_times):
        checkpoint = RunCheckpoint(warehouse, "feed_ledger", now)
        if not checkpoint.finished:
            with scratch_scope():
                update_feed_ledger(inputs, warehouse, now)
            checkpoint.finish("merge")
