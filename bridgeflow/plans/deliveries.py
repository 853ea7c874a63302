"""Ingest only newly delivered raw rows while keeping the ledger identical to a full rebuild.

A log, its siblings and its transaction may arrive in any order. Raw rows that decoding may need are
therefore retained, and transactions affected by a delivery are decoded again from their history.
Every id that gains or loses a leg is rematched, which inserts, updates and deletes flows of any
age. The history tables are partitioned by day, so a caller that knows the affected days can prune
the other partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from bridgeflow import schemas
from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.decoding import decode_legs
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.bridges.selection import filter_raw_logs
from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import from_micros
from bridgeflow.ledger import staging
from bridgeflow.ledger.feeds import TRANSFER_KEY
from bridgeflow.ledger.matching import build_ledger_flows, filter_matchable_legs
from bridgeflow.operators.frames import aggregate, compare_by_key, union_all
from bridgeflow.operators.joins import HashedKeys, semi_join_keys, materialize_keys
from bridgeflow.plans.layers import set_aside_keyless_logs, set_aside_unidentified_legs
from bridgeflow.plans.warehouse import BLOCK_DAY, Warehouse
from bridgeflow.schemas import FLOW_KEY, STRING, TIMESTAMP
from bridgeflow.session import run_concurrently
from bridgeflow.sources.inputs import LATE_ARRIVAL_CONDITION, INPUT_SCHEMAS, Inputs
from bridgeflow.sources.scratch import materialize, scratch_scope
from bridgeflow.sources.stored import DayPartition, Days, TableLayout, StoredTable

# Changelog schema for inserted and deleted legs.
CHANGED_LEG = schemas.build_struct(
    correlation_id=STRING, bridge_name=STRING, block_time=TIMESTAMP
)

_LEGS_LAYOUT = TableLayout(
    schemas.LEG,
    day=DayPartition("block_day", "block_time"),
    cluster_by=["correlation_id"],
)
_WATERMARK_NAME = "deliveries_read_until"


@dataclass(frozen=True)
class DeliveryHistory:
    """The raw rows and decoded legs of `bridges` ingested into `warehouse` so far."""

    inputs: Inputs
    warehouse: Warehouse
    bridges: Sequence[Bridge] = BRIDGES

    @property
    def raw_tables(self) -> tuple[str, ...]:
        needs_transactions = any(
            d.needs_transaction for b in self.bridges for d in b.decoders
        )
        return ("raw_logs", "raw_transactions") if needs_transactions else ("raw_logs",)

    @property
    def legs(self) -> StoredTable:
        return self.warehouse.table("live/legs", _LEGS_LAYOUT)

    def kept(self, name: str) -> StoredTable:
        layout = TableLayout(
            INPUT_SCHEMAS[name], day=BLOCK_DAY, cluster_by=["transaction_hash"]
        )
        return self.warehouse.table(f"live/{name}", layout)

    def worth_keeping(self, delivered: Inputs) -> dict[str, DataFrame]:
        """Return the `delivered` rows that are or may become part of a leg, keyed by raw table."""
        siblings = [s for b in self.bridges for d in b.decoders for s in d.raw_siblings]
        tables = {name: delivered.since_start(name) for name in self.raw_tables}
        return tables | {
            "raw_logs": filter_raw_logs(delivered, siblings, with_registered=True)
        }

    def take_in(
        self, batch: Mapping[str, DataFrame], days: Days, changelog_dir: str
    ) -> None:
        """Append `batch`, whose transactions fall on `days`, to the history and update its legs.

        Each `CHANGED_LEG` is appended to `changelog_dir` before the legs are updated, so it is
        still rematched if the job is interrupted.
        """
        spark = self.inputs.spark
        with_tx_hash = {
            name: df.dropna(subset="transaction_hash") for name, df in batch.items()
        }
        affected_txs = HashedKeys(
            union_all(df.select("transaction_hash") for df in with_tx_hash.values())
        )

        def append_and_get_history(name: str) -> DataFrame:
            existing = materialize(
                affected_txs.rows_in(self.kept(name).read(days=days))
            )
            self.kept(name).append(batch[name], scattered=LATE_ARRIVAL_CONDITION)
            return with_tx_hash[name].unionByName(existing)

        histories = run_concurrently(
            spark, [partial(append_and_get_history, name) for name in batch]
        )
        history_inputs = self.inputs.with_tables(
            **dict(zip(batch, histories, strict=True))
        )
        staged = staging.stage_with_minimal_shuffle(
            staging.read_full_refresh_rows(history_inputs)
        ).drop("shuffled")
        decoded = materialize(decode_legs(history_inputs, staged, self.bridges))
        new_logs = staging.registered(self.inputs, batch["raw_logs"])
        run_concurrently(
            spark,
            [
                partial(self._update_legs, decoded, affected_txs, days, changelog_dir),
                partial(set_aside_keyless_logs, self.warehouse, new_logs),
                partial(set_aside_unidentified_legs, self.warehouse, decoded),
            ],
        )

    def flow_changes(
        self, ledger: StoredTable, ids: DataFrame, days: Days
    ) -> DataFrame:
        """Return changed `old`/`new` flow pairs for `ids` whose legs and flows fall on `days`."""
        transfer_keys = HashedKeys(ids.select(*TRANSFER_KEY))
        legs = materialize(transfer_keys.rows_in(self.legs.read(days=days)))
        stored = transfer_keys.rows_in(ledger.read(days=days))
        pairs = compare_by_key(stored, build_ledger_flows(legs, self.bridges), FLOW_KEY)
        return materialize(pairs.filter("differs"))

    def _update_legs(
        self,
        decoded: DataFrame,
        affected_txs: HashedKeys,
        days: Days,
        changelog_dir: str,
    ) -> None:
        """Upsert legs. Only transactions with stored legs are compared, and replaced if changed."""
        current = filter_matchable_legs(decoded, self.bridges)
        existing = materialize(
            affected_txs.rows_in(self.legs.read(days=days), "tx_hash")
        )
        existing_txs = materialize_keys(existing.select("tx_hash"))
        new_legs, reprocessed = (
            current.join(existing_txs, "tx_hash", how) for how in ("anti", "semi")
        )
        counts = aggregate(
            reprocessed.unionByName(existing), schemas.LEG.names, versions="count(*)"
        )
        changed = materialize(counts.filter("versions = 1"))
        union_all([new_legs, changed]).select(*CHANGED_LEG.names).write.parquet(
            changelog_dir, mode="append"
        )
        changed_txs = changed.select("tx_hash")
        self.legs.merge(
            new_legs.unionByName(semi_join_keys(current, changed_txs)),
            changed_txs,
            days,
        )


def ingest_deliveries(inputs: Inputs, warehouse: Warehouse, now: datetime) -> None:
    """Update `warehouse.exact_ledger` from the rows delivered since the previous run.

    Changed flows get `now` as their `changed_at`. An interrupted run is safe to retry.
    """
    history = DeliveryHistory(inputs, warehouse)
    ledger = warehouse.exact_ledger
    watermark = warehouse.runs.read_text(_WATERMARK_NAME)
    # The watermark is inclusive, since more rows may have arrived with the same timestamp.
    since_watermark = (
        f"ingested_at >= {literal(from_micros(int(watermark)))}"
        if watermark
        else "true"
    )
    ingest_times = union_all(
        inputs[name].select("ingested_at") for name in history.raw_tables
    )
    (new_watermark,) = (
        ingest_times.filter(since_watermark)
        .selectExpr("unix_micros(max(ingested_at))")
        .first()
    )
    if new_watermark is None or str(new_watermark) == watermark:
        return

    with scratch_scope():
        relevant = history.worth_keeping(inputs)
        batch = {
            name: materialize(df.filter(since_watermark))
            for name, df in relevant.items()
        }
        changelog_dir = (
            f"{warehouse.root}/live/changed_legs/after_{watermark or 'start'}"
        )
        history.take_in(batch, None, changelog_dir)
        changed = inputs.spark.read.schema(CHANGED_LEG).parquet(changelog_dir)
        ledger.apply(
            history.flow_changes(ledger, changed, None), f"{literal(now)} AS changed_at"
        )
    warehouse.runs.write_text(_WATERMARK_NAME, str(new_watermark))
