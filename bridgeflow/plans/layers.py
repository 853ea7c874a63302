"""Update steps for each warehouse layer.

Each step creates its table if it is missing, and otherwise updates it according to a `Refresh`.
All steps are safe to retry after a failure.
"""

from collections.abc import Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.decoding import decode_legs, stated_ids
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.bridges.logs import HAS_KEY
from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import utc_day
from bridgeflow.ledger import staging, tokens
from bridgeflow.ledger.incremental import MergeWindow, filter_logs_for_windows
from bridgeflow.ledger.matching import (
    HAS_ID,
    build_bridge_flows,
    has_transaction_grain,
    build_ledger_flows,
)
from bridgeflow.ledger.quality import check_flows
from bridgeflow.operators.assertions import raise_on_failures
from bridgeflow.operators.frames import have_same_rows
from bridgeflow.operators.placement import ALL_ROWS, NO_ROWS, rebalance_for_write
from bridgeflow.plans.stated_ids import current_ids, invalidate_id_index
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.schemas import LOG_KEY
from bridgeflow.session import run_concurrently
from bridgeflow.sources.inputs import LATE_ARRIVAL_CONDITION, Inputs
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.stored import StoredTable


class Refresh(StrEnum):
    """How much of the stored data a run may update."""

    # Merge rows within the lookback window from each table's high-water mark.
    INCREMENTAL = "daily"
    # Stage incrementally, then match all staged logs and correct rows of any age.
    REMATCH = "rematch"
    # Rebuild every table from scratch.
    FULL = "full_refresh"


def update_staged_logs(
    inputs: Inputs, warehouse: Warehouse, refresh: Refresh = Refresh.INCREMENTAL
) -> None:
    """Stage logs from the start date, or from three days before each chain's high-water mark."""
    table = warehouse.staged_logs
    if table.exists() and refresh != Refresh.FULL:
        watermarks = table.high_water_marks()
        scan_starts = staging.compute_scan_starts(
            inputs.config.chains, watermarks, inputs.start_date
        )
        raw = (
            inputs.since_start("raw_logs")
            if refresh == Refresh.REMATCH
            else inputs["raw_logs"]
        )
        rows = materialize(
            staging.registered(inputs, staging.filter_since(raw, scan_starts))
        )
        # Most of the overlap is already stored; skip those versions to avoid rewriting partitions.
        version_key = [*LOG_KEY, "ingested_at"]
        logs = staging.stage_with_minimal_shuffle(rows)
        stored = staging.read_stored_since(table, scan_starts)
        write_logs = partial(table.merge, logs.join(stored, version_key, "left_anti"))
    else:
        invalidate_id_index(warehouse)
        rows = materialize(staging.read_full_refresh_rows(inputs))
        write_logs = partial(
            table.replace,
            staging.stage_with_minimal_shuffle(rows),
            f"shuffled OR {LATE_ARRIVAL_CONDITION}",
        )
    run_concurrently(
        inputs.spark, [write_logs, partial(set_aside_keyless_logs, warehouse, rows)]
    )


def set_aside_keyless_logs(warehouse: Warehouse, rows: DataFrame) -> None:
    warehouse.set_aside(
        "logs", rows.filter(f"NOT ({HAS_KEY})"), "no_log_key", "block_timestamp"
    )


@dataclass(frozen=True)
class FlowTarget:
    """A target table for the flows of `bridges`. Without a `window`, it accepts all candidates."""

    table: StoredTable
    bridges: Sequence[Bridge]
    window: MergeWindow | None

    def store(
        self, candidates: DataFrame, refresh: Refresh, scattered: str = ALL_ROWS
    ) -> None:
        if refresh == Refresh.FULL:
            self.table.replace(candidates, scattered)
        elif refresh == Refresh.REMATCH:
            self.table.synchronize(candidates)
        elif self.window:
            self.table.merge(self.window.changes(candidates))
        elif self.table.exists():
            self.table.merge(candidates.subtract(self.table.read()))
        else:
            self.table.replace(candidates, scattered)


@dataclass(frozen=True)
class FlowUpdate:
    """Decodes logs once, then updates the flow tables and the ledger concurrently.

    `per_bridge` and `ledger` select the target tables. Each has its own merge window, except that a
    bridge with one flow per transaction has all its flows merged, regardless of age.
    `unknown_destination` is the ledger's default destination_chain until a fill provides one.

    There is no bound on the time between logs of one transaction, or between two uses of an id, so
    the raw tables are scanned from the start date. An incremental run extracts and decodes only the
    transactions that can affect its windows.
    """

    inputs: Inputs
    warehouse: Warehouse
    now: datetime
    bridges: Sequence[Bridge] = BRIDGES
    _: KW_ONLY
    per_bridge: bool = True
    ledger: bool = True
    unknown_destination: str | None = None
    refresh: Refresh = Refresh.INCREMENTAL

    def run(self, staged: DataFrame | None = None) -> None:
        """Update the target tables from `staged`, which defaults to the stored staged logs."""
        inputs = self.inputs
        targets = self._targets()
        writes = []
        update_index = partial(current_ids, inputs, self.warehouse, self.bridges)
        logs = self.warehouse.staged_logs.read() if staged is None else staged
        repeat_logs = None
        if windows := [target.window for target in targets if target.window]:
            ids = (
                update_index()
                if staged is None
                else stated_ids(inputs, staged, self.bridges)
            )
            unwindowed_bridges = [
                bridge for t in targets if not t.window for bridge in t.bridges
            ]
            logs, repeat_logs = filter_logs_for_windows(
                windows, inputs, logs, ids, self.bridges, unwindowed_bridges
            )
        elif staged is None:
            writes.append(update_index)

        legs = materialize(
            decode_legs(inputs, logs, self.bridges, repeat_logs=repeat_logs)
        )
        writes.append(partial(set_aside_unidentified_legs, self.warehouse, legs))
        is_rebuild = not windows and self.refresh != Refresh.REMATCH
        for target, (rows, scattered) in zip(
            targets, self._candidates(legs, is_rebuild), strict=True
        ):
            writes.append(partial(target.store, rows, self.refresh, scattered))
        run_concurrently(inputs.spark, writes)

    def _targets(self) -> list[FlowTarget]:
        def build_target(
            table: StoredTable, bridges: Sequence[Bridge], windowed: bool
        ) -> FlowTarget:
            has_window = windowed and self.refresh == Refresh.INCREMENTAL
            window = MergeWindow.of(table, self.now) if has_window else None
            return FlowTarget(table, bridges, window)

        warehouse = self.warehouse
        builders = [
            partial(
                build_target,
                warehouse.flows(bridge),
                [bridge],
                not bridge.flow_per_transaction,
            )
            for bridge in (self.bridges if self.per_bridge else ())
        ]
        if self.ledger:
            builders.append(partial(build_target, warehouse.ledger, self.bridges, True))
        return run_concurrently(warehouse.spark, builders)

    def _candidates(
        self, legs: DataFrame, is_rebuild: bool
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the validated rows and the rebalance predicate for each target, in target order.

        When all tables are rebuilt (`is_rebuild`), they share a single shuffle by day.
        """
        flows = None
        shuffle_by_day = is_rebuild and self.per_bridge and self.ledger
        if self.per_bridge:
            flows = build_bridge_flows(legs, self.bridges)
            if shuffle_by_day:
                with_day = flows.selectExpr(
                    "*", f"{utc_day('deposit_timestamp')} AS _day"
                )
                flows = rebalance_for_write(with_day, ["_day"]).drop("_day")
            flows = materialize(flows)
            raise_on_failures(check_flows(flows))
            for bridge in self.bridges:
                rows = flows.filter(f"bridge_name = {literal(bridge.name)}")
                yield rows, NO_ROWS if shuffle_by_day else ALL_ROWS
        if self.ledger:
            rows = build_ledger_flows(
                legs, self.bridges, self.unknown_destination, matched=flows
            )
            yield rows, (
                has_transaction_grain(self.bridges) if shuffle_by_day else ALL_ROWS
            )


def set_aside_unidentified_legs(warehouse: Warehouse, legs: DataFrame) -> None:
    warehouse.set_aside(
        "legs", legs.filter(f"NOT ({HAS_ID})"), "no_transfer_id", "block_time"
    )


def reload_tokens(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the manual token list into the dimension table, skipping the write if unchanged."""
    table = warehouse.tokens
    if not table.exists():
        table.replace(tokens.to_manual_dimension_rows(inputs["dim_tokens"]))
    elif not have_same_rows(
        updated := tokens.replace_manual_tokens(table.read(), inputs["dim_tokens"]),
        table.read(),
    ):
        table.replace(updated)


def extend_tokens(inputs: Inputs, warehouse: Warehouse, flows: DataFrame) -> None:
    """Append the unmapped tokens in `flows` to the dimension table, creating it if missing."""
    table = warehouse.tokens
    unmapped = tokens.find_unmapped_tokens(
        tokens.get_distinct_tokens(flows), table.read()
    )
    table.append(
        tokens.resolve_token_metadata(
            unmapped, inputs["pool_overrides"], inputs["coin_quotes"]
        )
    )


def update_enriched(
    warehouse: Warehouse, now: datetime, refresh: Refresh = Refresh.INCREMENTAL
) -> None:
    """Enrich the ledger from the token dimension, reading only day partitions that can change."""
    table = warehouse.enriched
    window = MergeWindow.of(table, now) if refresh == Refresh.INCREMENTAL else None
    flows = warehouse.ledger.read(since=window and window.begins)
    enriched = tokens.enrich(flows, warehouse.tokens.read())
    FlowTarget(table, (), window).store(enriched, refresh, scattered=NO_ROWS)
