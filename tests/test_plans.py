"""Test batch table updates: lookback windows, restarts, data quality checks and quarantine."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from bridgeflow.bridges import ACROSS, BRIDGES, DEBRIDGE, STARGATE_V1
from bridgeflow.functions.chains import NATIVE_TOKEN
from bridgeflow.operators.assertions import DataTestFailure
from bridgeflow.plans import feeds, layers
from bridgeflow.plans.daily import DailyRun
from bridgeflow.plans.deliveries import DeliveryHistory, ingest_deliveries
from bridgeflow.plans.layers import Refresh
from bridgeflow.plans.maintenance import backfill, check_keys, register_feed_bridges
from bridgeflow.plans.queries import feed_ledger_catch_up
from bridgeflow.plans.stated_ids import current_ids
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.schemas import FLOW_KEY, SchemaMismatchError
from bridgeflow.settings import NOW, INCREMENTAL_LOOKBACK, PREVIOUS_RUN, RECHECK_WINDOW
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sql_models import render_query_sql
from tests.compare import (
    list_data_files,
    run_duckdb_query,
    corrupt_day_partition,
    values,
)
from tests.rows import (
    across_deposit,
    across_fill,
    address,
    day,
    log,
    token,
    transaction,
)


def run_initial_and_incremental_merge(inputs, warehouse, bridges):
    """Stage logs and merge flows as of PREVIOUS_RUN, then update them incrementally to NOW."""
    for snapshot, now in [(inputs.as_of(PREVIOUS_RUN), PREVIOUS_RUN), (inputs, NOW)]:
        DailyRun(snapshot, warehouse, now, bridges).run(stop_after="merge_flows")


def test_daily_run_respects_lookback_windows_and_rerun_writes_nothing(
    make_inputs, warehouse
):
    late_arrival = day(55)
    inputs = make_inputs(
        raw_logs=[
            across_deposit(1, at=NOW - RECHECK_WINDOW),
            across_deposit(2, at=day(30)),
            across_deposit(3, "unlisted", at=day(49)),
            across_deposit(
                4, at=day(49) - INCREMENTAL_LOOKBACK, delivered=late_arrival
            ),
            across_deposit(5, at=day(46, seconds=-1), delivered=late_arrival),
            across_fill(1, at=late_arrival),
            across_fill(2, at=late_arrival),
            across_deposit(6, at=day(49), tx=None),
            log("AcrossDeposit", "across_spoke", tx="0xno-id"),
        ]
    )
    DailyRun(inputs.as_of(PREVIOUS_RUN), warehouse, PREVIOUS_RUN, [ACROSS]).run()
    incremental_run = DailyRun(inputs, warehouse, NOW, [ACROSS])
    incremental_run.run()

    def read_statuses():
        return dict(values(warehouse.enriched.read(), "int(correlation_id)", "status"))

    assert read_statuses() == {1: "COMPLETED", 2: "PENDING", 3: "PENDING", 4: "PENDING"}
    assert values(warehouse.quarantine("logs").read(), "reason") == [("no_log_key",)]
    assert values(warehouse.quarantine("legs").read(), "reason") == [
        ("no_transfer_id",)
    ]
    new_tokens_df = warehouse.tokens.read().filter("origin != 'existing'")
    assert values(new_tokens_df, "token_address", "symbol") == [
        (address("unlisted"), "UNKNOWN")
    ]

    files_before = list_data_files(warehouse.root)
    incremental_run.run()
    assert list_data_files(warehouse.root) == files_before

    replace(incremental_run, refresh=Refresh.FULL).run()
    assert read_statuses() == {
        1: "COMPLETED",
        2: "COMPLETED",
        3: "PENDING",
        4: "PENDING",
        5: "PENDING",
    }


@pytest.fixture
def stages(monkeypatch, warehouse):
    """Replace the daily job's stages with mocks that record their calls."""
    mock_stages = Mock()
    for name in DailyRun(None, warehouse, NOW).stages:
        monkeypatch.setattr(DailyRun, name, getattr(mock_stages, name))
    return mock_stages


def get_called_stages(stages):
    return [name for name, _, _ in stages.mock_calls]


def test_retries_stage_once_and_resumes_from_failed_stage(stages, warehouse):
    stages.merge_flows.side_effect = [OSError(), OSError(), OSError(), None]
    with pytest.raises(OSError):
        DailyRun(None, warehouse, NOW).run()
    assert get_called_stages(stages) == ["stage_logs", "merge_flows", "merge_flows"]
    stages.reset_mock()
    DailyRun(None, warehouse, NOW).run(stop_after="check_ledger")
    assert get_called_stages(stages) == ["merge_flows", "merge_flows", "check_ledger"]


def test_failed_quality_check_blocks_downstream_stages(make_inputs, warehouse):
    daily_run = DailyRun(
        make_inputs(raw_logs=[across_deposit(1)]), warehouse, NOW, [ACROSS]
    )
    daily_run.run(stop_after="merge_flows")
    warehouse.ledger.merge(warehouse.ledger.read().replace("PENDING", "DONE"))
    with pytest.raises(DataTestFailure, match="accepted_values"):
        daily_run.run()
    assert not warehouse.tokens.exists()
    assert not warehouse.enriched.exists()


def test_incremental_run_matches_against_full_history(make_inputs, warehouse):
    def make_order_log(event, role, order_id, tx, timestamp):
        return log(event, f"debridge_{role}", words=[0, order_id], tx=tx, at=timestamp)

    tx_times = {
        "0xold": day(1),
        "0xmark": day(49),
        "0xreused": day(55),
        "0xfill": day(2),
    }
    inputs = make_inputs(
        raw_logs=[
            make_order_log("CreatedOrder", "source", 1, "0xold", day(1)),
            make_order_log("CreatedOrder", "source", 1, "0xreused", day(55)),
            make_order_log("CreatedOrder", "source", 2, "0xmark", day(49)),
            make_order_log("FulfilledOrder", "destination", 2, "0xfill", day(2)),
            make_order_log("CreatedOrder", "source", 3, "0xfar", day(55)),
        ],
        raw_transactions=[
            transaction(tx, at=ts) for tx, ts in (tx_times | {"0xfar": day(2)}).items()
        ],
    )
    run_initial_and_incremental_merge(inputs, warehouse, [DEBRIDGE])
    assert values(warehouse.ledger.read(), "deposit_tx_hash", "status") == [
        ("0xfar", "PENDING"),
        ("0xmark", "COMPLETED"),
        ("0xold", "PENDING"),
    ]


def test_event_without_id_on_lagging_chain_is_quarantined(make_inputs, warehouse):
    lagging_kwargs = {"chain": "polygon", "at": day(10), "delivered": day(55)}
    logs = [
        across_deposit(1, at=day(49)),
        log("AcrossDeposit", "across_spoke", **lagging_kwargs),
    ]
    run_initial_and_incremental_merge(make_inputs(raw_logs=logs), warehouse, [ACROSS])
    assert values(warehouse.quarantine("legs").read(), "reason") == [
        ("no_transfer_id",)
    ]


def test_earlier_send_with_late_packet_takes_precedence_for_reused_nonce(
    make_inputs, warehouse
):
    def make_packet_log(nonce, tx, **timestamps):
        return log(
            "Packet", "relay", words=[0, 0, nonce << 192], tx=tx, index=1, **timestamps
        )

    tx_times = {
        "0xold": day(1),
        "0xmark": day(49),
        "0xreused": day(55),
        "0xnew": day(55),
    }
    logs = [log("Swap", "pool", tx=tx, at=ts) for tx, ts in tx_times.items()]
    nonces = {"0xmark": 7, "0xreused": 8, "0xnew": 9}
    logs += [
        make_packet_log(nonce, tx, at=tx_times[tx]) for tx, nonce in nonces.items()
    ]
    inputs = make_inputs(
        raw_logs=[*logs, make_packet_log(8, "0xold", at=day(1), delivered=day(55))],
        raw_transactions=[transaction(tx, at=ts) for tx, ts in tx_times.items()],
    )
    run_initial_and_incremental_merge(inputs, warehouse, [STARGATE_V1])
    ledger_rows = values(warehouse.ledger.read(), "correlation_id", "deposit_tx_hash")
    assert ledger_rows == [("0", "0xold"), ("7", "0xmark"), ("9", "0xnew")]


def test_id_index_updates_incrementally_and_tracks_contract_changes(
    make_inputs, warehouse
):
    logs = [across_deposit(n, at=day(days)) for n, days in [(1, 1), (2, 49), (3, 55)]]
    inputs = make_inputs(raw_logs=logs)
    layers.update_staged_logs(inputs.as_of(PREVIOUS_RUN), warehouse)
    assert current_ids(make_inputs(bridge_contracts=[]), warehouse, BRIDGES).isEmpty()
    assert current_ids(inputs, warehouse, BRIDGES).count() == 2
    layers.update_staged_logs(inputs, warehouse)
    corrupt_day_partition(warehouse.root, "2026-08-07")
    index_df = current_ids(inputs, warehouse, BRIDGES)
    assert values(index_df, "int(correlation_id)") == [(1,), (2,), (3,)]


def test_timestamps_are_stored_as_int64_for_filter_pushdown(
    plain_session, hostile_dir, tmp_path
):
    DailyRun(
        Inputs(plain_session, hostile_dir), Warehouse(plain_session, tmp_path), NOW
    ).run()
    schemas = [
        pq.read_metadata(file).schema for file in Path(tmp_path).rglob("*.parquet")
    ]
    types = {
        column.physical_type
        for s in schemas
        for column in s
        if "timestamp" in column.name
    }
    assert types == {"INT64"}


def test_check_keys_uses_table_specific_merge_keys(make_inputs, warehouse):
    same_id_logs = [
        log("CoreSent", "allbridge_core", words=[1] * 5, tx=tx) for tx in ("0xa", "0xb")
    ]
    DailyRun(make_inputs(raw_logs=same_id_logs), warehouse, NOW).run(
        stop_after="merge_flows"
    )
    warehouse.ledger.append(warehouse.ledger.read())
    report_df = check_keys(warehouse).filter("checked_rows > 0")
    assert values(report_df, "subject", "checked_rows", "passed") == [
        ("flows/allbridge", 2, True),
        ("ledger", 2, False),
        ("staged_logs", 2, True),
    ]


def test_delivery_ingestion_recovers_from_failure_and_rerun_writes_nothing(
    make_inputs, warehouse, monkeypatch
):
    inputs = make_inputs(
        raw_logs=[across_deposit(1), across_fill(1, delivered=day(55))]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DeliveryHistory, "flow_changes", Mock(side_effect=OSError))
        ingest_deliveries(inputs.as_of(PREVIOUS_RUN), warehouse, PREVIOUS_RUN)
    ingest_deliveries(inputs.as_of(PREVIOUS_RUN), warehouse, PREVIOUS_RUN)
    assert values(warehouse.exact_ledger.read(), "status") == [("PENDING",)]
    files_before = list_data_files(warehouse.root)
    ingest_deliveries(inputs.as_of(PREVIOUS_RUN), warehouse, PREVIOUS_RUN)
    assert list_data_files(warehouse.root) == files_before


def test_feed_missing_required_columns_is_not_registered(make_inputs, warehouse):
    inputs = make_inputs()
    inputs = inputs.with_tables(feed_fills=inputs["feed_fills"].drop("raw_amount"))
    with pytest.raises(SchemaMismatchError, match="raw_amount"):
        register_feed_bridges(inputs, warehouse)
    assert not warehouse.ledger.exists()


def test_backfill_updates_every_stored_layer(make_inputs, warehouse):
    logs = [
        across_deposit(1),
        across_fill(1, at=day(-1)),
        across_deposit(2, at=day(-1)),
    ]
    inputs = make_inputs(raw_logs=[*logs, across_deposit(3)])
    DailyRun(inputs, warehouse, NOW, [ACROSS]).run()
    changes_df = backfill(inputs.starting(day(-1)), warehouse, inputs.start_date)
    assert values(changes_df, "correlation_id", "backfill_effect") == [
        ("1", "updated"),
        ("2", "inserted"),
    ]
    expected = [("1", "COMPLETED"), ("2", "PENDING"), ("3", "PENDING")]
    for table in (warehouse.flows(ACROSS), warehouse.ledger, warehouse.enriched):
        assert values(table.read(), "correlation_id", "status") == expected


def test_missing_token_dimension_is_treated_as_empty(spark, make_inputs, warehouse):
    flows_df = spark.createDataFrame(
        [(address("usd"), "ethereum", NATIVE_TOKEN, "arbitrum")],
        ["token_deposited", "source_chain", "token_received", "destination_chain"],
    )
    for _ in range(2):
        layers.extend_tokens(make_inputs(), warehouse, flows_df)
    tokens_df = warehouse.tokens.read()
    assert values(tokens_df, "token_address", "origin") == [(address("usd"), "default")]


def test_reloading_curated_tokens_overrides_discovered_tokens(
    spark, make_inputs, warehouse
):
    flows_df = spark.createDataFrame(
        [(address("gold"), "ethereum", address("tin"), "ethereum")],
        ["token_deposited", "source_chain", "token_received", "destination_chain"],
    )
    layers.reload_tokens(make_inputs(), warehouse)
    layers.extend_tokens(make_inputs(), warehouse, flows_df)
    curated_tokens = [
        token("usd", "ethereum", "USD", 8),
        token("gold", "ETHEREUM", "AU", 9),
    ]
    updated_inputs = make_inputs(dim_tokens=curated_tokens)
    layers.reload_tokens(updated_inputs, warehouse)
    assert values(warehouse.tokens.read(), "symbol", "decimals", "origin") == [
        ("AU", 9, "existing"),
        ("UNKNOWN", 18, "default"),
        ("USD", 8, "existing"),
    ]
    files_before = list_data_files(warehouse.root)
    layers.reload_tokens(updated_inputs, warehouse)
    assert list_data_files(warehouse.root) == files_before


def flow_key(row: dict) -> tuple:
    return tuple(row[name] for name in FLOW_KEY)


def replay_feed_runs(input_dir: str, run_times) -> dict[tuple, dict]:
    """Build the expected feed ledger by applying the merge rules row by row."""
    ledger = {}
    for now in run_times:
        candidates = run_duckdb_query(
            input_dir,
            f"WITH run_parameters AS (SELECT TIMESTAMPTZ '{now}' AS delivered_before)"
            f" FROM ({render_query_sql('flow_feed_matched', given='run_parameters')})",
        )
        watermark = max(
            (row["deposit_timestamp"] for row in ledger.values()), default=None
        )
        for row in candidates.to_pylist():
            existing = ledger.get(flow_key(row))
            deposit_ts = row["deposit_timestamp"]
            is_pending = existing and existing["status"] == "PENDING"
            needs_recheck = (
                is_pending
                and min(deposit_ts, existing["deposit_timestamp"])
                >= now - RECHECK_WINDOW
            )
            should_merge = (
                watermark is None
                or deposit_ts >= watermark - INCREMENTAL_LOOKBACK
                or needs_recheck
            )
            if should_merge and (not existing or existing | row != existing):
                ledger[flow_key(row)] = row | {"changed_at": now}
    return ledger


def test_catch_up_matches_row_by_row_merge(spark, hostile_dir):
    rows = feed_ledger_catch_up(spark, hostile_dir).toArrow().to_pylist()
    expected = replay_feed_runs(
        hostile_dir, [day(offset, hours=2) for offset in range(53, 61)]
    )
    assert sorted(rows, key=flow_key) == sorted(expected.values(), key=flow_key)


def test_catch_up_skips_completed_runs(spark, hostile_dir, warehouse, monkeypatch):
    inputs = Inputs(spark, hostile_dir)
    run_times = [PREVIOUS_RUN, NOW]
    update_spy = Mock(wraps=feeds.update_feed_ledger)
    monkeypatch.setattr(feeds, "update_feed_ledger", update_spy)
    feeds.catch_up(inputs, warehouse, run_times[:1])
    feeds.catch_up(inputs, warehouse, run_times)
    assert update_spy.call_count == 2
    rows = warehouse.feed_ledger.read().toArrow().to_pylist()
    expected = replay_feed_runs(hostile_dir, run_times)
    assert sorted(rows, key=flow_key) == sorted(expected.values(), key=flow_key)
