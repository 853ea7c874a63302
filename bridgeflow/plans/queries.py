"""Entry points that run the batch jobs on a directory of input tables.

Each job writes its tables to a new scratch directory and returns the stored result. Incremental
jobs first build the tables from rows ingested before the previous run, then update them to the
current run time.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bridgeflow import bridges
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.ledger import feeds, reconciliation, tokens
from bridgeflow.ledger.matching import build_ledger
from bridgeflow.ledger.staging import staged_logs
from bridgeflow.plans import layers, maintenance
from bridgeflow.plans.daily import DailyRun, run_daily
from bridgeflow.plans.deliveries import ingest_deliveries
from bridgeflow.plans.feeds import catch_up, rebuild_feed_flows
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.schemas import FLOW, FLOW_KEY
from bridgeflow.session import run_concurrently
from bridgeflow.settings import NOW, PREVIOUS_RUN, START_DATE, STUCK_THRESHOLD
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize, allocate_scratch_dir
from bridgeflow.sources.token_csv import write_token_csv

BACKFILL_START = START_DATE - timedelta(days=3)
CATCH_UP_RUNS = 8


def _iter_run_inputs(inputs: Inputs) -> Iterator[tuple[Inputs, datetime]]:
    yield inputs.as_of(PREVIOUS_RUN), PREVIOUS_RUN
    yield inputs, NOW


def _build_bridge_table(
    spark: SparkSession, data_dir: str, bridge: Bridge
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    layers.FlowUpdate(inputs, warehouse, NOW, [bridge], ledger=False).run(
        staged_logs(inputs)
    )
    return warehouse.flows(bridge).read()


def _merge_bridge_tables(
    inputs: Inputs, selected_bridges: Sequence[Bridge]
) -> DataFrame:
    warehouse = Warehouse(inputs.spark)
    for run_inputs, now in _iter_run_inputs(inputs):
        layers.update_staged_logs(run_inputs, warehouse)
        layers.FlowUpdate(
            run_inputs, warehouse, now, selected_bridges, ledger=False
        ).run()
    return warehouse.read_flows(selected_bridges)


def _update_ledger(inputs: Inputs, warehouse: Warehouse, now: datetime) -> None:
    layers.update_staged_logs(inputs, warehouse)
    layers.FlowUpdate(inputs, warehouse, now, per_bridge=False).run()


def daily_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on an empty warehouse and return the enriched ledger."""
    return run_daily(spark, data_dir, allocate_scratch_dir(spark), START_DATE, NOW)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart an incremental daily run, then return the enriched ledger."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    DailyRun(inputs.as_of(PREVIOUS_RUN), warehouse, PREVIOUS_RUN).run()
    DailyRun(inputs, warehouse, NOW).run(stop_after="merge_flows")
    return run_daily(spark, data_dir, warehouse.root, START_DATE, NOW)


def stage_bridge_events(
    spark: SparkSession, data_dir: str, start_date: datetime = START_DATE
) -> DataFrame:
    """Fully refresh the staging table, keeping the latest version of each registered log."""
    warehouse = Warehouse(spark)
    layers.update_staged_logs(Inputs(spark, data_dir, start_date), warehouse)
    return warehouse.staged_logs.read().drop("ingested_at")


def stage_bridge_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage logs incrementally; late arrivals older than the lookback window are missed."""
    warehouse = Warehouse(spark)
    for run_inputs, _ in _iter_run_inputs(Inputs(spark, data_dir)):
        layers.update_staged_logs(run_inputs, warehouse)
    return warehouse.staged_logs.read().drop("ingested_at")


def flow_across_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the Across flow table, matched by deposit ID."""
    return _build_bridge_table(spark, data_dir, bridges.ACROSS)


def flow_allbridge_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the Allbridge flow table, with one row per deposit transaction."""
    return _build_bridge_table(spark, data_dir, bridges.ALLBRIDGE)


def flow_debridge_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the deBridge flow table, matched by order ID."""
    return _build_bridge_table(spark, data_dir, bridges.DEBRIDGE)


def flow_mayan_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the Mayan flow table, matched by order key."""
    return _build_bridge_table(spark, data_dir, bridges.MAYAN)


def flow_stargate_v1_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate Stargate V1 flows, matched by source chain, source bridge and nonce."""
    return _build_bridge_table(spark, data_dir, bridges.STARGATE_V1)


def flow_stargate_v2_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the Stargate V2 flow table, matched by message GUID."""
    return _build_bridge_table(spark, data_dir, bridges.STARGATE_V2)


def flow_wormhole_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the Wormhole flow table, matched by sequence and source portal."""
    return _build_bridge_table(spark, data_dir, bridges.WORMHOLE)


def protocol_flows_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the six windowed bridge tables, each from its own high-water mark."""
    windowed_bridges = [
        bridge for bridge in bridges.BRIDGES if not bridge.flow_per_transaction
    ]
    return _merge_bridge_tables(Inputs(spark, data_dir), windowed_bridges)


def flow_allbridge_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Allbridge table after a second run, which upserts flows regardless of age."""
    return _merge_bridge_tables(Inputs(spark, data_dir), [bridges.ALLBRIDGE])


def unified_bridge_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ledger for all seven bridges."""
    table = Warehouse(spark).ledger
    table.replace(build_ledger(Inputs(spark, data_dir)))
    return table.read()


def unified_bridge_flows_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after upserting 3 days of deposits and 30 days of pending transfers."""
    warehouse = Warehouse(spark)
    for run_inputs, now in _iter_run_inputs(Inputs(spark, data_dir)):
        _update_ledger(run_inputs, warehouse, now)
    return warehouse.ledger.read()


def unified_bridge_flows_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ledger with symbols, decimals and normalized amounts from curated token data."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark).enriched
    table.replace(tokens.enrich(build_ledger(inputs), inputs["dim_tokens"]))
    return table.read()


def enriched_flows_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched ledger after resolving tokens between two runs.

    Only rows upserted by the second run get the new token metadata.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    layers.reload_tokens(inputs, warehouse)
    _update_ledger(inputs.as_of(PREVIOUS_RUN), warehouse, PREVIOUS_RUN)
    layers.update_enriched(warehouse, PREVIOUS_RUN)
    _update_ledger(inputs, warehouse, NOW)
    layers.extend_tokens(inputs, warehouse, warehouse.ledger.read())
    layers.update_enriched(warehouse, NOW)
    return warehouse.enriched.read()


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incremental ledger with a full rebuild to find changes its lookbacks missed."""
    incremental_df, rebuilt_df = run_concurrently(
        spark,
        [
            lambda: unified_bridge_flows_incremental(spark, data_dir),
            lambda: build_ledger(Inputs(spark, data_dir)),
        ],
    )
    return reconciliation.detect_drift(incremental_df, rebuilt_df)


def bounded_incremental_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ledger after three runs, each processing only newly ingested rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    for now in (PREVIOUS_RUN, NOW - timedelta(days=1)):
        ingest_deliveries(inputs.as_of(now), warehouse, now)
    ingest_deliveries(inputs, warehouse, NOW)
    return warehouse.exact_ledger.read()


def bridge_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, register the feed bridges and return the enriched ledger."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    DailyRun(inputs, warehouse, NOW).run()
    maintenance.register_feed_bridges(inputs, warehouse)
    return warehouse.enriched.read()


def ledger_backfill(
    spark: SparkSession, data_dir: str, start_date: datetime = BACKFILL_START
) -> DataFrame:
    """Backfill the ledger from `start_date` and label each row with the backfill's effect."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    _update_ledger(inputs, warehouse, NOW)
    changes = maintenance.backfill(inputs.starting(start_date), warehouse, START_DATE)
    return (
        warehouse.ledger.read()
        .join(changes, list(FLOW_KEY), "left")
        .selectExpr(
            *FLOW.names, "coalesce(backfill_effect, 'unchanged') AS backfill_effect"
        )
    )


def token_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ledger's unmapped tokens to the token dimension, recording each row's origin."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    layers.reload_tokens(inputs, warehouse)
    layers.extend_tokens(inputs, warehouse, build_ledger(inputs))
    return warehouse.tokens.read()


def token_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token dimension after a CSV round trip, which must be lossless."""
    warehouse = Warehouse(spark)
    csv_path = allocate_scratch_dir(spark)
    write_token_csv(Inputs(spark, data_dir)["dim_tokens"], csv_path)
    maintenance.load_tokens(warehouse, csv_path)
    return warehouse.tokens.read().drop("origin")


def token_reenrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich stored rows whose tokens were newly resolved and return the updated rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    ledger = materialize(build_ledger(inputs))
    layers.reload_tokens(inputs, warehouse)
    warehouse.enriched.replace(tokens.enrich(ledger, warehouse.tokens.read()))
    layers.extend_tokens(inputs, warehouse, ledger)
    return maintenance.restate_tokens(warehouse)


def stuck_flows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    threshold: timedelta = STUCK_THRESHOLD,
) -> DataFrame:
    """Build the dead-letter table of transfers pending for longer than `threshold`."""
    warehouse = Warehouse(spark)
    maintenance.refresh_stuck_flows(
        warehouse, build_ledger(Inputs(spark, data_dir)), now, threshold
    )
    return warehouse.stuck_flows.read()


def flow_feed_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the flow table for bridges that provide decoded feeds."""
    warehouse = Warehouse(spark)
    rebuild_feed_flows(Inputs(spark, data_dir), warehouse)
    return warehouse.feed_flows.read()


def feed_ledger_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed ledger after catching up on a week of missed daily runs in two batches."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    run_times = sorted(
        NOW - timedelta(days=days_ago) for days_ago in range(CATCH_UP_RUNS)
    )
    catch_up(inputs, warehouse, run_times[:1])
    catch_up(inputs, warehouse, run_times)
    return warehouse.feed_ledger.read()


def flow_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each feed transfer's status history with validity intervals (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark).status_history
    table.replace(feeds.status_history(inputs["feed_deposits"], inputs["feed_fills"]))
    return table.read()
