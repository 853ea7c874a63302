"""Run streaming jobs against a landing directory or a replay of historical data."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bridgeflow.operators.frames import union_all
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.session import apply_default_settings, run_concurrently
from bridgeflow.sources.inputs import INPUT_SCHEMAS, Inputs
from bridgeflow.sources.scratch import materialize, allocate_scratch_dir, scratch_scope
from bridgeflow.sources.stored import StoredTable

REPLAY_DELIVERIES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def packed(rows: DataFrame, name: str) -> DataFrame:
    """Pack `rows` into one struct column so rows with different schemas can share a stream."""
    return rows.selectExpr(f"struct(*) AS {name}")


def unpack_rows(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the rows that `packed` wrapped in the struct column `name`."""
    return batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")


@dataclass
class StreamingJob(ABC):
    """Incrementally updates `table` from the inputs named in `streams`; other inputs are static.

    `state_partitions` defaults to the session's shuffle partition count and is fixed at first
    start for the lifetime of the checkpoint. Size it for the job's expected state growth.
    """

    inputs: Inputs
    warehouse: Warehouse
    state_partitions: int | None = field(default=None, kw_only=True)

    @property
    @abstractmethod
    def streams(self) -> Sequence[str]:
        """The names of the input tables that are read as streams."""

    @property
    @abstractmethod
    def table(self) -> StoredTable:
        """The job's output table. The checkpoint is stored in a sibling directory."""

    @abstractmethod
    def transform(self, inputs: Inputs) -> DataFrame:
        """Combine the input streams into one streaming DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Idempotently merge one micro-batch of the `transform` output into the stored tables."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files that arrive in `<landing_dir>/<stream name>`.

        With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it
        processes all available files, up to `max_files` per micro-batch, and terminates.
        """
        reader = self._own_session().readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        sources = {
            name: reader.schema(INPUT_SCHEMAS[name]).parquet(f"{landing_dir}/{name}")
            for name in self.streams
        }
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(self.inputs.with_tables(**sources))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle_batch)
            .start()
        )

    def replay(self, deliveries: int = REPLAY_DELIVERIES) -> DataFrame:
        """Replay the stored input tables through the job and return its output table.

        The history is split by ingestion time into `deliveries` periods of equal length. The query
        stops after each period and resumes from its checkpoint for the next.
        """
        spark = self.inputs.spark
        landing_dir = allocate_scratch_dir(spark)
        times_df = union_all(
            self.inputs[name].select("ingested_at") for name in self.streams
        )
        epoch_expr = "unix_seconds(ingested_at)"
        min_ts, max_ts = (
            times_df.selectExpr(f"min({epoch_expr})", f"max({epoch_expr})")
            .fillna(0)
            .first()
        )
        period_expr = (
            f"({epoch_expr} - {min_ts}) * {deliveries} DIV {max_ts - min_ts + 1}"
        )

        def write_period(name: str, period_index: int) -> None:
            period_df = self.inputs[name].filter(f"{period_expr} = {period_index}")
            period_df.write.parquet(f"{landing_dir}/{name}", mode="append")

        # Replay state is temporary, so size it for current parallelism rather than future growth.
        num_partitions = (
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        job = replace(
            self, state_partitions=self.state_partitions or int(num_partitions)
        )
        for period_index in range(deliveries):
            run_concurrently(
                spark,
                [partial(write_period, name, period_index) for name in self.streams],
            )
            job.start(landing_dir).awaitTermination()
        return self.table.read()

    def _own_session(self) -> SparkSession:
        """Clone the session so that state store settings do not affect other jobs."""
        spark = self.inputs.spark
        session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        apply_default_settings(session, _ROCKSDB_STATE_SETTINGS)
        if self.state_partitions:
            session.conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions)
        return session

    def _handle_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Apply a micro-batch, materialized for reuse and for joins in the job's input session."""
        with scratch_scope():
            self.apply(materialize(batch_df, self.inputs.spark))
