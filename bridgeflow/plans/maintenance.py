"""Ad hoc jobs that correct or audit stored rows outside the daily run's merge windows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.decoding import decode_legs
from bridgeflow.functions.chains import UNKNOWN_CHAIN
from bridgeflow.functions.literals import literal
from bridgeflow.functions.packing import (
    convert_columns,
    to_bytes,
    to_text,
    get_packable_columns,
)
from bridgeflow.ledger import staging, tokens
from bridgeflow.ledger.feeds import union_feeds, feed_flows
from bridgeflow.ledger.matching import build_bridge_flows, build_ledger_flows
from bridgeflow.ledger.quality import check_enriched, check_flows
from bridgeflow.ledger.reconciliation import find_stuck_transfers
from bridgeflow.operators.assertions import raise_on_failures, check_key_uniqueness
from bridgeflow.operators.frames import compare_by_key, union_all
from bridgeflow.operators.joins import HashedKeys
from bridgeflow.plans import layers
from bridgeflow.plans.feeds import set_aside_unidentified_events
from bridgeflow.plans.stated_ids import invalidate_id_index
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.schemas import FLOW, FLOW_KEY
from bridgeflow.settings import STUCK_THRESHOLD
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.token_csv import read_token_csv

_CHANGE_TYPE = """CASE
    WHEN old IS NULL THEN 'inserted'
    WHEN new IS NULL THEN 'withdrawn'
    WHEN differs THEN 'updated'
    ELSE 'unchanged'
END"""


def backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    previous_start: datetime,
    unknown_destination: str | None = None,
) -> DataFrame:
    """Backfill the stored layers to `inputs.start_date` and return the changed ledger keys.

    An earlier deposit or fill can supersede the match for an id on any later day, so all legs are
    rematched, but only changed rows are written.
    """
    backfill_logs = staging.read_full_refresh_rows(inputs).filter(
        f"block_timestamp < {literal(previous_start)}"
    )
    invalidate_id_index(warehouse)
    warehouse.staged_logs.insert_new(staging.stage(backfill_logs))
    layers.set_aside_keyless_logs(warehouse, backfill_logs)

    legs = materialize(decode_legs(inputs, warehouse.staged_logs.read(), BRIDGES))
    flows = materialize(build_ledger_flows(legs, BRIDGES, unknown_destination))
    changes = warehouse.ledger.synchronize(flows)
    for bridge in BRIDGES:
        if (table := warehouse.flows(bridge)).exists():
            table.synchronize(
                build_bridge_flows(legs.filter(f"bridge_name = {literal(bridge.name)}"))
            )
    if warehouse.enriched.exists():
        ledger = warehouse.ledger.read()
        layers.extend_tokens(inputs, warehouse, ledger)
        warehouse.enriched.synchronize(tokens.enrich(ledger, warehouse.tokens.read()))

    return changes.selectExpr(*FLOW_KEY, f"{_CHANGE_TYPE} AS backfill_effect")


def with_change_type(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Return `after` with a column `name` holding each flow's change type relative to `before`."""
    packable_cols = get_packable_columns(after)
    before, after = (
        convert_columns(flows, packable_cols, to_bytes) for flows in (before, after)
    )
    pairs = compare_by_key(before, after, FLOW_KEY).filter("new IS NOT NULL")
    return convert_columns(
        pairs.selectExpr("new.*", f"{_CHANGE_TYPE} AS {name}"), packable_cols, to_text
    )


def register_feed_bridges(inputs: Inputs, warehouse: Warehouse) -> None:
    """Insert feed flows of any age into the ledger and enriched ledger, skipping existing keys.

    Nothing is written unless the feeds have the common columns and their flows pass the data tests.
    """
    for name in ("feed_deposits", "feed_fills"):
        inputs.verify(name)
    flows = (
        feed_flows(inputs)
        .select(*FLOW.names)
        .fillna(UNKNOWN_CHAIN, "destination_chain")
    )
    flows = materialize(flows)
    raise_on_failures(check_flows(flows))
    set_aside_unidentified_events(warehouse, union_feeds(inputs))
    warehouse.ledger.insert_new(flows)

    stored = HashedKeys(flows.select(*FLOW_KEY)).rows_in(warehouse.ledger.read())
    layers.extend_tokens(inputs, warehouse, stored)
    warehouse.enriched.insert_new(tokens.enrich(stored, warehouse.tokens.read()))
    raise_on_failures(check_enriched(warehouse.enriched.read()))


def check_keys(warehouse: Warehouse) -> DataFrame:
    """Report whether the merge key is unique in each table of the daily job."""
    flow_tables = map(warehouse.flows, BRIDGES)
    return union_all(
        check_key_uniqueness(table.read(), table.layout.key).selectExpr(
            f"{literal(table.path.removeprefix(f'{warehouse.root}/'))} AS subject", "*"
        )
        for table in (
            warehouse.staged_logs,
            *flow_tables,
            warehouse.ledger,
            warehouse.enriched,
        )
    )


def restate_tokens(warehouse: Warehouse) -> DataFrame:
    """Restate enriched rows of any age from the token dimension and return the corrected rows."""
    table = warehouse.enriched
    corrected = materialize(
        tokens.find_restatements(table.read(), warehouse.tokens.read())
    )
    table.merge(corrected)
    return corrected


def load_tokens(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite the token dimension from a manually maintained CSV, unless the file is invalid.

    The daily run reloads its own input token list, so pass it the same file afterwards.
    """
    validated = materialize(read_token_csv(warehouse.spark, csv_path))
    warehouse.tokens.replace(tokens.to_manual_dimension_rows(validated))


def refresh_stuck_flows(
    warehouse: Warehouse,
    ledger: DataFrame,
    now: datetime,
    threshold: timedelta = STUCK_THRESHOLD,
) -> None:
    """Overwrite the dead-letter table with the transfers pending for longer than `threshold`."""
    warehouse.stuck_flows.replace(find_stuck_transfers(ledger, now, threshold))
