"""Merge windows and input filtering for incremental runs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from bridgeflow.bridges.context import get_distinct_siblings
from bridgeflow.bridges.definitions import Bridge, BridgeSide
from bridgeflow.bridges.selection import filter_raw_logs
from bridgeflow.functions.literals import literal, is_in
from bridgeflow.functions.packing import (
    convert_columns,
    to_bytes,
    to_text,
    get_packable_columns,
)
from bridgeflow.ledger.feeds import TRANSFER_KEY
from bridgeflow.ledger.matching import HAS_ID, IS_PENDING
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import HashedKeys, materialize_keys
from bridgeflow.schemas import FLOW_KEY, TRANSACTION_KEY
from bridgeflow.settings import INCREMENTAL_LOOKBACK, RECHECK_WINDOW
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.stored import StoredTable


@dataclass(frozen=True)
class MergeWindow:
    """The subset of a stored flow table that an incremental run may update.

    Covers all deposits since `recent_from` (three days before the high-water mark) and stored
    pending transfers deposited since `recheck_from`. `stored` holds the existing rows in the window.
    """

    recent_from: datetime
    recheck_from: datetime
    stored: DataFrame

    @classmethod
    def of(cls, table: StoredTable, now: datetime) -> Self | None:
        """Return the window for `table` as of `now`, or None if it is empty and needs a full load."""
        high_water_mark = table.high_water_mark()
        if high_water_mark is None:
            return None
        recent_from = high_water_mark - INCREMENTAL_LOOKBACK
        recheck_from = now - RECHECK_WINDOW
        stored = table.read(since=min(recent_from, recheck_from)).filter(
            f"deposit_timestamp >= {literal(recent_from)} OR {_awaits_fill(recheck_from)}"
        )
        return cls(recent_from, recheck_from, stored)

    @property
    def begins(self) -> datetime:
        return min(self.recent_from, self.recheck_from)

    @property
    def pending_ids(self) -> DataFrame:
        return self.stored.filter(_awaits_fill(self.recheck_from)).selectExpr(
            *TRANSFER_KEY
        )

    def changes(self, candidates: DataFrame) -> DataFrame:
        """Return the `candidates` in the window that are new or differ from the stored rows."""
        row_struct = f"struct({', '.join(candidates.columns)})"
        packable_columns = get_packable_columns(candidates)
        stored = convert_columns(self.stored, packable_columns, to_bytes).selectExpr(
            *FLOW_KEY,
            f"{row_struct} AS _stored",
            f"{_awaits_fill(self.recheck_from)} AS _awaits_fill",
        )
        is_recent = f"deposit_timestamp >= {literal(self.recent_from)}"
        in_recheck_window = f"deposit_timestamp >= {literal(self.recheck_from)}"
        changed = (
            convert_columns(candidates, packable_columns, to_bytes)
            .filter(f"{is_recent} OR {in_recheck_window}")
            .join(stored, list(FLOW_KEY), "left")
            .filter(
                f"({is_recent} OR _awaits_fill) AND _stored IS DISTINCT FROM {row_struct}"
            )
            .selectExpr(*candidates.columns)
        )
        return convert_columns(changed, packable_columns, to_text)


def _awaits_fill(recheck_from: datetime) -> str:
    return f"({IS_PENDING} AND deposit_timestamp >= {literal(recheck_from)})"


def filter_logs_for_windows(
    windows: Sequence[MergeWindow],
    inputs: Inputs,
    staged: DataFrame,
    log_ids: DataFrame,
    bridges: Sequence[Bridge],
    full_refresh_bridges: Collection[Bridge] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Filter staged logs to those that can affect `windows`, using the correlation ids in `log_ids`.

    A time filter is not enough, because ids are reused and fills may precede their deposits.
    A transaction of any age is retained if it shares an id with a recent log or pending transfer,
    or has an event with no id, which must be quarantined. All transactions are retained for
    `full_refresh_bridges` and for transaction-grain bridges.

    Returns the filtered logs and the raw sibling logs read to resolve ids (None if not needed).
    """
    ids = log_ids.filter(is_in("bridge_name", [b.name for b in bridges]))
    sibling_logs = None
    sides_without_id = [
        (b, side)
        for b in bridges
        for side in (b.deposits, b.fills)
        if not side.id_in_log
    ]
    if sides_without_id:
        sides = [
            *(bridge.deposits for bridge in bridges),
            *(side for _, side in sides_without_id),
        ]
        sibling_specs = [
            side.decoder.repeat.sibling for side in sides if side.decoder.repeat
        ]
        sibling_logs = materialize(filter_raw_logs(inputs, sibling_specs))
        for bridge, side in sides_without_id:
            ids = _with_sibling_ids(
                ids, inputs.with_tables(raw_logs=sibling_logs), bridge, side
            )

    is_recent = (
        f"block_timestamp >= {literal(min(window.recent_from for window in windows))}"
    )
    unfiltered_bridges = [
        b.name for b in bridges if b in full_refresh_bridges or b.flow_per_transaction
    ]
    active_ids = [
        ids.filter(is_recent).select(*TRANSFER_KEY),
        *(w.pending_ids for w in windows),
    ]
    always_included = ids.filter(
        f"{is_in('bridge_name', unfiltered_bridges)} OR NOT ({HAS_ID})"
    )
    required_ids = (
        HashedKeys(union_all(active_ids)).rows_in(ids).unionByName(always_included)
    )
    return (
        HashedKeys(required_ids.select(*TRANSACTION_KEY)).rows_in(staged),
        sibling_logs,
    )


def _with_sibling_ids(
    ids: DataFrame, inputs: Inputs, bridge: Bridge, side: BridgeSide
) -> DataFrame:
    """Fill in missing ids for `bridge` with every id from sibling logs in the same transaction."""
    is_missing_id = f"bridge_name = {literal(bridge.name)} AND NOT ({HAS_ID})"
    group_keys = [*TRANSACTION_KEY, "bridge_name"]
    transactions = aggregate(
        ids.filter(is_missing_id), group_keys, block_timestamp="max(block_timestamp)"
    )
    siblings = get_distinct_siblings(inputs, side.decoder.repeat)
    resolved_ids = transactions.join(
        siblings, list(TRANSACTION_KEY), "left"
    ).selectExpr(
        *transactions.columns,
        f"cast({side.decoder.fields[side.id]} AS string) AS correlation_id",
    )
    return ids.filter(f"NOT ({is_missing_id})").unionByName(resolved_ids)


def filter_feeds_for_window(window: MergeWindow, inputs: Inputs) -> Inputs:
    """Filter both feeds to the ids that can affect `window`, keeping all rows for each id."""
    recent_deposits = inputs["feed_deposits"].filter(
        f"block_timestamp >= {literal(window.recent_from)}"
    )
    active_ids = materialize_keys(
        recent_deposits.select(*TRANSFER_KEY).union(window.pending_ids)
    )
    return inputs.with_tables(
        feed_deposits=inputs["feed_deposits"].join(
            active_ids, active_ids.columns, "left_semi"
        ),
        feed_fills=inputs["feed_fills"].join(
            active_ids, active_ids.columns, "left_semi"
        ),
    )
