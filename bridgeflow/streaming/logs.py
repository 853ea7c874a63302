"""Streaming jobs on raw logs and transactions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.bridges.logs import HAS_KEY
from bridgeflow.ledger import staging
from bridgeflow.ledger.feeds import TRANSFER_KEY
from bridgeflow.operators.frames import union_all
from bridgeflow.plans.deliveries import CHANGED_LEG, DeliveryHistory
from bridgeflow.plans.layers import set_aside_keyless_logs
from bridgeflow.plans.stated_ids import invalidate_id_index
from bridgeflow.schemas import LOG_KEY
from bridgeflow.session import run_concurrently
from bridgeflow.sources.folders import Folder
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.stored import StoredTable
from bridgeflow.streaming.runner import StreamingJob, packed, unpack_rows
from bridgeflow.streaming.state import (
    collect_days_by_kind,
    track_key_days,
    extract_key_days,
)


class LiveStaging(StreamingJob):
    """Upserts staged logs. An incoming version replaces the stored one only if it is newer."""

    streams = ("raw_logs",)

    @property
    def table(self) -> StoredTable:
        return self.warehouse.staged_logs

    def transform(self, inputs: Inputs) -> DataFrame:
        logs_df = staging.read_full_refresh_rows(inputs)
        key_days_df = extract_key_days(
            "log", logs_df.filter(HAS_KEY), LOG_KEY, "block_timestamp"
        )
        return union_all([packed(logs_df, "row"), track_key_days(key_days_df)])

    def apply(self, batch_df: DataFrame) -> None:
        logs_df = unpack_rows(batch_df, "row")
        days = collect_days_by_kind(batch_df).get("log", [])
        invalidate_id_index(self.warehouse)
        updates_df = staging.find_new_or_updated_logs(
            staging.stage(logs_df), self.table.read(days=days)
        )
        quarantine = partial(set_aside_keyless_logs, self.warehouse, logs_df)
        run_concurrently(
            self.inputs.spark,
            [partial(self.table.merge, updates_df, days=days), quarantine],
        )


@dataclass
class LiveLedger(StreamingJob):
    """Maintains the ledger for `bridges` without the daily job's windows; see `plans.deliveries`.

    Each micro-batch of raw rows updates the legs and writes a changelog. The same query reads that
    changelog as another source and rematches the changed IDs in its next micro-batch. This lets the
    state track the dates of every transaction and ID, so only those date partitions are read.
    """

    bridges: Sequence[Bridge] = BRIDGES

    @property
    def history(self) -> DeliveryHistory:
        return DeliveryHistory(self.inputs, self.warehouse, self.bridges)

    @property
    def streams(self) -> Sequence[str]:
        return self.history.raw_tables

    @property
    def table(self) -> StoredTable:
        return self.warehouse.ledger

    @property
    def _notes(self) -> Folder:
        return Folder(self.inputs.spark, f"{self.warehouse.root}/live/changed_legs")

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the job. With no `interval`, run a decoding query, then return a matching query."""
        self._notes.write_text("_created")
        if not interval:
            super().start(landing_dir, interval, max_files).awaitTermination()
        return super().start(landing_dir, interval, max_files)

    def transform(self, inputs: Inputs) -> DataFrame:
        tables = self.history.worth_keeping(inputs)
        spark = tables["raw_logs"].sparkSession
        changelog_df = spark.readStream.schema(CHANGED_LEG).parquet(self._notes.path)
        with_hash_df = union_all(tables.values()).filter("transaction_hash IS NOT NULL")
        days_df = track_key_days(
            extract_key_days(
                "transaction", with_hash_df, ["transaction_hash"], "block_timestamp"
            ),
            extract_key_days("id", changelog_df, TRANSFER_KEY, "block_time"),
        )
        return union_all(
            [
                *map(packed, tables.values(), tables),
                packed(changelog_df, "changed"),
                days_df,
            ]
        )

    def apply(self, batch_df: DataFrame) -> None:
        days_by_kind = collect_days_by_kind(batch_df)
        if "id" in days_by_kind:
            changelog_df = unpack_rows(batch_df, "changed")
            self.table.apply(
                self.history.flow_changes(self.table, changelog_df, days_by_kind["id"])
            )
        incoming_dfs = {name: unpack_rows(batch_df, name) for name in self.streams}
        if "transaction" in days_by_kind or not incoming_dfs["raw_logs"].isEmpty():
            self.history.take_in(
                incoming_dfs, days_by_kind.get("transaction", []), self._notes.path
            )
