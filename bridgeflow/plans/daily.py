"""The daily job, which builds a validated, token-enriched ledger from raw logs."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.functions.chains import UNKNOWN_CHAIN
from bridgeflow.ledger import quality
from bridgeflow.operators.assertions import DataTestFailure, raise_on_failures
from bridgeflow.plans import layers
from bridgeflow.plans.layers import Refresh
from bridgeflow.plans.progress import RunCheckpoint
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.per_chain import ChainSource, read_chains
from bridgeflow.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run for the timestamp `now`. Existing tables update incrementally by default."""

    inputs: Inputs
    warehouse: Warehouse
    now: datetime
    bridges: Sequence[Bridge] = BRIDGES
    refresh: Refresh = Refresh.INCREMENTAL
    retry_delay: timedelta = timedelta(0)

    @property
    def stages(self) -> dict[str, Callable[[], None]]:
        return {
            "stage_logs": self.stage_logs,
            "merge_flows": self.merge_flows,
            "check_ledger": self.check_ledger,
            "extend_tokens": self.extend_tokens,
            "enrich": self.enrich,
            "check_enriched": self.check_enriched,
        }

    def run(self, stop_after: str | None = None, resume: bool = True) -> None:
        """Run the stages in order, aborting if a stage fails twice or a data test fails.

        With `resume`, an incomplete run for the same timestamp skips its completed stages. A
        completed run restarts from the beginning, which changes nothing unless the input changed.
        """
        stages = self.stages
        if stop_after is not None and stop_after not in stages:
            raise ValueError(
                f"no stage {stop_after!r}; the stages are {', '.join(stages)}"
            )
        checkpoint = RunCheckpoint(self.warehouse, self.refresh, self.now)
        if not resume or checkpoint.finished == list(stages):
            checkpoint.start_over()
        for name, stage in stages.items():
            if name not in checkpoint.finished:
                self._attempt_twice(name, stage)
                checkpoint.finish(name)
            if name == stop_after:
                return

    def stage_logs(self) -> None:
        layers.update_staged_logs(self.inputs, self.warehouse, self.refresh)

    def merge_flows(self) -> None:
        layers.FlowUpdate(
            self.inputs,
            self.warehouse,
            self.now,
            self.bridges,
            unknown_destination=UNKNOWN_CHAIN,
            refresh=self.refresh,
        ).run()

    def check_ledger(self) -> None:
        staged = self.warehouse.staged_logs.read()
        ledger = self.warehouse.ledger.read()
        flows = self.warehouse.read_flows(self.bridges)
        raise_on_failures(quality.check_layers(staged, flows, ledger, self.bridges))

    def extend_tokens(self) -> None:
        layers.reload_tokens(self.inputs, self.warehouse)
        layers.extend_tokens(self.inputs, self.warehouse, self.warehouse.ledger.read())

    def enrich(self) -> None:
        layers.update_enriched(self.warehouse, self.now, self.refresh)

    def check_enriched(self) -> None:
        raise_on_failures(quality.check_enriched(self.warehouse.enriched.read()))

    def _attempt_twice(self, name: str, stage: Callable[[], None]) -> None:
        logger.info("starting stage %s", name)
        with scratch_scope():
            try:
                stage()
            except DataTestFailure:
                raise
            except Exception:
                logger.exception("stage %s failed; trying once more", name)
                time.sleep(self.retry_delay.total_seconds())
                stage()


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start_date: datetime,
    now: datetime,
    *,
    refresh: Refresh = Refresh.INCREMENTAL,
    chains: Sequence[ChainSource] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run the whole job on the tables in `input_dir` and return the stored enriched ledger.

    With `chains`, raw rows are read from per-chain tables. `tables` overrides other input tables.
    """
    if chains is not None:
        tables |= read_chains(spark, chains)
    inputs = Inputs(spark, input_dir, start_date, **tables)
    warehouse = Warehouse(spark, output_dir)
    DailyRun(inputs, warehouse, now, refresh=refresh).run()
    return warehouse.enriched.read()
