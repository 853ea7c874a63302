"""Streaming jobs that match the deposit feed with the fill feed."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from bridgeflow import schemas
from bridgeflow.functions.chains import CHAIN_IDS
from bridgeflow.functions.literals import literal, is_in
from bridgeflow.functions.times import from_micros, shift_timestamp, utc_day
from bridgeflow.ledger.feeds import (
    EVENT_SORT_COLUMNS,
    TRANSFER_KEY,
    union_feeds,
    match_feeds,
)
from bridgeflow.ledger.matching import HAS_ID, IS_DEPOSIT, IS_FILL, IS_PENDING
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.plans.feeds import set_aside_unidentified_events
from bridgeflow.plans.warehouse import DEPOSIT_DAY, FLOW_KEY_FIELDS
from bridgeflow.schemas import FLOW_KEY, STRING, TIMESTAMP
from bridgeflow.session import run_concurrently
from bridgeflow.settings import STUCK_THRESHOLD
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.stored import TableLayout, StoredTable, collect_distinct_days
from bridgeflow.streaming.runner import StreamingJob, packed, unpack_rows

ALERTS = TableLayout(
    schemas.build_struct(
        FLOW_KEY_FIELDS,
        deposit_timestamp=TIMESTAMP,
        due_at=TIMESTAMP,
        alert_state=STRING,
        resolved_at=TIMESTAMP,
    ),
    FLOW_KEY,
    DEPOSIT_DAY,
    cluster_by=["alert_state", "bridge_name"],
)
_CHECK_WATERMARK = "_checked_until"


@dataclass
class LiveFeedFlows(StreamingJob):
    """Matches feed flows using state that holds the earliest deposits and fill per transfer ID.

    The state keeps one deposit for each of `chains`, which must not change for the lifetime of
    the checkpoint. For any other chain it keeps all distinct deposits.
    """

    chains: Sequence[str] = field(default=tuple(CHAIN_IDS), kw_only=True)
    streams = ("feed_deposits", "feed_fills")

    @property
    def table(self) -> StoredTable:
        return self.warehouse.feed_flows

    def transform(self, inputs: Inputs) -> DataFrame:
        events_df = union_feeds(inputs)
        payload_cols = [
            name
            for name in events_df.columns
            if name not in (*EVENT_SORT_COLUMNS, *TRANSFER_KEY)
        ]
        event_struct = f"struct({', '.join([*EVENT_SORT_COLUMNS, *payload_cols])})"
        conditions = [
            IS_FILL,
            *(f"source_chain = {literal(chain)}" for chain in self.chains),
        ]
        earliest_sql = ", ".join(
            f"min({event_struct}) FILTER (WHERE {cond})" for cond in conditions
        )
        is_other_chain = f"{IS_DEPOSIT} AND NOT {is_in('source_chain', self.chains)}"
        transfers_df = aggregate(
            events_df.filter(HAS_ID),
            TRANSFER_KEY,
            events=f"concat(array({earliest_sql}), collect_set({event_struct}) FILTER (WHERE {is_other_chain}))",
            days=f"collect_set({utc_day('block_timestamp')}) FILTER (WHERE {IS_DEPOSIT})",
            latest="max(block_timestamp)",
        )
        return union_all(
            [transfers_df, packed(events_df.filter(f"NOT ({HAS_ID})"), "unidentified")]
        )

    def apply(self, batch_df: DataFrame) -> None:
        events_df = batch_df.selectExpr(*TRANSFER_KEY, "inline(array_compact(events))")
        flows_df = match_feeds(events_df.filter(IS_DEPOSIT), events_df.filter(IS_FILL))
        unidentified_df = unpack_rows(batch_df, "unidentified")
        run_concurrently(
            self.inputs.spark,
            [
                partial(
                    self.store,
                    flows_df,
                    collect_distinct_days(batch_df, "explode(days)"),
                    batch_df,
                ),
                partial(set_aside_unidentified_events, self.warehouse, unidentified_df),
            ],
        )

    def store(self, flows_df: DataFrame, days: list[date], batch_df: DataFrame) -> None:
        """Write the micro-batch's changed flows. `days` lists the partitions of their old rows."""
        self.warehouse.feed_flows.synchronize(
            flows_df, batch_df.select(*TRANSFER_KEY), days
        )


@dataclass
class StuckAlerts(LiveFeedFlows):
    """Maintains the feed flows and an alert for each flow not filled within `limit` of its deposit.

    Deadlines use event time: the latest block timestamp seen. Each micro-batch checks only the
    flows it touched and those newly due since the previous one, so it reads few date partitions.
    """

    limit: timedelta = STUCK_THRESHOLD

    @property
    def table(self) -> StoredTable:
        return self.warehouse.table("stuck_alerts", ALERTS)

    def store(self, flows_df: DataFrame, days: list[date], batch_df: DataFrame) -> None:
        flows_df = materialize(flows_df)
        super().store(flows_df, days, batch_df)
        max_time_expr = (
            "unix_micros(max(coalesce(latest, unidentified.block_timestamp)))"
        )
        (max_event_micros,) = batch_df.selectExpr(max_time_expr).first()
        if max_event_micros is None:
            return
        alerts_table = self.table
        cutoff = from_micros(max_event_micros) - self.limit
        saved_cutoff = alerts_table.folder.read_text(_CHECK_WATERMARK)
        previous_cutoff = datetime.fromisoformat(saved_cutoff) if saved_cutoff else None
        cutoff = max(cutoff, previous_cutoff or cutoff)
        newly_due_df = self.warehouse.feed_flows.read(previous_cutoff, until=cutoff)
        candidates_df = flows_df.unionByName(newly_due_df)
        alerts_table.merge(
            self._alerts(candidates_df, cutoff),
            replacing=candidates_df.select(*FLOW_KEY),
            days=days
            + collect_distinct_days(newly_due_df, utc_day("deposit_timestamp")),
        )
        alerts_table.folder.write_text(_CHECK_WATERMARK, cutoff.isoformat())

    def _alerts(self, flows_df: DataFrame, cutoff: datetime) -> DataFrame:
        due_df = flows_df.filter(f"deposit_timestamp < {literal(cutoff)}").selectExpr(
            *FLOW_KEY,
            "deposit_timestamp",
            f"{shift_timestamp('deposit_timestamp', self.limit)} AS due_at",
            f"if({IS_PENDING}, 'OPEN', 'RESOLVED') AS alert_state",
            "fill_timestamp AS resolved_at",
        )
        return due_df.filter("resolved_at IS NULL OR resolved_at > due_at").distinct()
