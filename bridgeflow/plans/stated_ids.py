"""A persisted index of the transfer correlation IDs in the staged logs."""

import hashlib
import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.decoding import stated_ids
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.functions.literals import EPOCH
from bridgeflow.ledger import staging
from bridgeflow.operators.placement import IN_PLACE
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.sources.inputs import Inputs

_COVERAGE_FILE = "stated_ids.json"


def current_ids(
    inputs: Inputs, warehouse: Warehouse, bridges: Sequence[Bridge]
) -> DataFrame:
    """Update and return the index, reading staged partitions that may have changed since last time.

    Stale entries for replaced logs are retained, which only causes some redundant decoding. The
    index is rebuilt when contracts, signatures or bridges change.
    """
    index = warehouse.stated_ids
    staged = warehouse.staged_logs
    bridges = list(dict.fromkeys([*BRIDGES, *bridges]))
    digest = _config_digest(inputs, bridges)
    watermarks = staged.high_water_marks()
    state = json.loads(warehouse.runs.read_text(_COVERAGE_FILE) or "{}")
    if state.get("setup") == digest and index.exists():
        prev_watermarks = {
            chain: datetime.fromisoformat(ts) for chain, ts in state["marks"].items()
        }
        scan_starts = staging.compute_scan_starts(watermarks, prev_watermarks, EPOCH)
        recent = stated_ids(
            inputs, staging.read_stored_since(staged, scan_starts), bridges
        )
        index.append(
            recent.subtract(
                staging.filter_since(index.read(), scan_starts).select(recent.columns)
            )
        )
    else:
        invalidate_id_index(warehouse)
        # Each staged file holds a single chain, so this writes no more files than it reads.
        index.replace(stated_ids(inputs, staged.read(), bridges), IN_PLACE)
    new_state = {
        "setup": digest,
        "marks": {chain: ts.isoformat() for chain, ts in watermarks.items()},
    }
    warehouse.runs.write_text(_COVERAGE_FILE, json.dumps(new_state))
    return index.read()


def invalidate_id_index(warehouse: Warehouse) -> None:
    """Mark the index for a rebuild. Call before changes that can affect staged logs of any age."""
    warehouse.runs.write_text(_COVERAGE_FILE)


def _config_digest(inputs: Inputs, bridges: Sequence[Bridge]) -> str:
    """Hash all configuration that determines which ID is extracted from a log."""
    rules = [
        (bridge.name, side.decoder.condition, side.decoder.fields[side.id])
        for bridge in bridges
        for side in (bridge.deposits, bridge.fills)
    ]
    return hashlib.sha256(repr((rules, inputs.config.labels_hash)).encode()).hexdigest()
