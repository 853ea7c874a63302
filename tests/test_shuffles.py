"""Test which rows the ledger jobs shuffle when their join keys exceed the broadcast limit."""

from collections import Counter
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from bridgeflow.bridges import ACROSS, allbridge
from bridgeflow.bridges.decoding import decode
from bridgeflow.bridges.logs import normalize_logs
from bridgeflow.operators import joins, placement
from bridgeflow.plans import layers
from bridgeflow.plans.daily import DailyRun
from bridgeflow.plans.stated_ids import current_ids
from bridgeflow.settings import NOW, PREVIOUS_RUN
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.stored import TableLayout
from bridgeflow.streaming.logs import LiveLedger
from tests.compare import get_executed_plan, values
from tests.rows import across_deposit, across_fill, address, day, log, transfer

TRANSFER_COUNT = 40
# Synthetic hashes covering valid hex, slightly malformed hex and non-hex strings.
EDGE_CASE_HASHES = [
    "0x0a1b",
    "0x0A1B",
    "0xa1b",
    "0a1b",
    "0x",
    "",
    "0xzz",
    "0xé1",
    "0x0a1b ",
]


def make_transfer_logs(start_id: int = 0, **log_kwargs) -> list[dict]:
    ids = range(start_id, start_id + TRANSFER_COUNT)
    return [
        make_leg(n, **log_kwargs)
        for n in ids
        for make_leg in (across_deposit, across_fill)
    ]


def iter_exchanges(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_exchanges(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_exchanges(node.plan())
    elif node.nodeName() == "Exchange":
        yield node
    children = node.children()
    for index in range(children.size()):
        yield from iter_exchanges(children.apply(index))


@pytest.fixture
def shuffled(configure, monkeypatch) -> Counter:
    """Count shuffled rows per column, treating tables with more than ten rows as large."""
    shuffle_hiding_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    configure({"spark.sql.adaptive.optimizer.excludedRules": shuffle_hiding_rule})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", 10)
    monkeypatch.setattr(placement, "ROWS_WORTH_LEAVING", 10)
    counts = Counter()
    lock = Lock()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        for exchange in iter_exchanges(plan):
            row_count = exchange.metrics().apply("shuffleRecordsWritten").value()
            with lock:
                counts.update(dict.fromkeys(exchange.schema().fieldNames(), row_count))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


def test_streaming_ledger_shuffles_only_duplicate_logs(
    make_inputs, warehouse, shuffled
):
    inputs = make_inputs(
        raw_logs=[*make_transfer_logs(at=day(1)), across_fill(0, at=day(1))]
    )
    flows_df = LiveLedger(inputs, warehouse, [ACROSS]).replay(deliveries=1)
    assert values(flows_df, "status") == [("COMPLETED",)] * TRANSFER_COUNT
    assert shuffled["data"] == 1


@pytest.mark.parametrize("rows, hashes", [(100, 100), (0, 100), (0, 0)])
def test_hashed_keys_match_same_rows_at_any_broadcast_limit(
    spark, monkeypatch, rows, hashes
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", rows)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_HASHES", hashes)
    df = spark.sql("VALUES (1), (2), (2), (3), (NULL) AS t(id)")
    keys = joins.HashedKeys(spark.sql("VALUES (2), (3), (3), (4), (NULL) AS t(other)"))
    assert values(keys.rows_in(df, "id"), "id") == [(2,), (2,), (3,)]
    unique_df, candidates_df = joins.split_duplicate_candidates(df.dropna(), ["id"])
    assert values(unique_df, "id") == ([(1,), (3,)] if hashes else [])
    assert values(unique_df.union(candidates_df), "id") == [(1,), (2,), (2,), (3,)]


@pytest.mark.parametrize("part, is_shuffled", [("id DIV 20", False), ("id % 5", True)])
def test_rebalance_skips_shuffle_only_if_file_count_stays_low(
    spark, shuffled, part, is_shuffled
):
    df = spark.range(0, 100, numPartitions=10).selectExpr("id", f"{part} AS part")
    rebalanced_df = placement.rebalance_for_write(df, ["part"], placement.NO_ROWS)
    assert ("Exchange" in get_executed_plan(rebalanced_df)) == is_shuffled
    assert values(rebalanced_df, "*") == values(df, "*")


def test_decoding_does_not_shuffle_unrelated_transactions(make_inputs, shuffled):
    send_logs = [
        log("CoreSent", "allbridge_core", words=[1] * 5, tx=tx)
        for tx in EDGE_CASE_HASHES
    ]
    hashes = [*EDGE_CASE_HASHES, *(f"0xother{n}" for n in range(10 * TRANSFER_COUNT))]
    transfer_logs = [
        transfer(f"coin {tx}", "ann", "bob", 5, tx=tx, index=1) for tx in hashes
    ]
    inputs = make_inputs(raw_logs=send_logs + transfer_logs)
    decoded_df = materialize(
        decode(inputs, normalize_logs(inputs["raw_logs"]), allbridge.SENT)
    )
    expected = sorted(
        ((tx, address(f"coin {tx}")) for tx in EDGE_CASE_HASHES), key=repr
    )
    assert values(decoded_df, "tx_hash", "token_address") == expected
    assert shuffled["chain"] <= 4 * len(send_logs)
    assert shuffled["transaction_hash"] == 0


def test_staging_shuffles_only_late_and_duplicate_logs(
    make_inputs, warehouse, shuffled
):
    late_log = across_deposit(TRANSFER_COUNT, delivered=day(9))
    duplicate_log = across_deposit(0, at=day(2))
    layers.update_staged_logs(
        make_inputs(raw_logs=[*make_transfer_logs(), late_log, duplicate_log]),
        warehouse,
    )
    assert warehouse.staged_logs.read().count() == 2 * TRANSFER_COUNT + 1
    assert values(warehouse.staged_logs.read(since=day(2)), "transaction_hash") == [
        ("0xd0",)
    ]
    assert shuffled["data"] == 3


def test_full_run_matches_legs_once_and_shuffles_flows_once(
    make_inputs, warehouse, shuffled
):
    DailyRun(make_inputs(raw_logs=make_transfer_logs()), warehouse, NOW, [ACROSS]).run()
    assert (
        values(warehouse.enriched.read(), "status") == [("COMPLETED",)] * TRANSFER_COUNT
    )
    assert shuffled["wallet"] == 2 * TRANSFER_COUNT
    assert shuffled["time_to_fill_seconds"] == TRANSFER_COUNT


def notes(spark, start: int, end: int, note_expr: str):
    return spark.range(start, end, 1, 1).selectExpr(
        "id", "'a' AS part", f"{note_expr} AS note"
    )


@pytest.fixture
def table(spark, warehouse, shuffled):
    df = notes(spark, 0, TRANSFER_COUNT, "'old'")
    notes_table = warehouse.table(
        "notes", TableLayout(df.schema, ["id"], partition_by=["part"])
    )
    notes_table.replace(df)
    shuffled.clear()
    return notes_table


def test_insert_new_does_not_shuffle_rows_to_find_few_existing_keys(
    spark, table, shuffled
):
    table.insert_new(notes(spark, TRANSFER_COUNT - 2, 2 * TRANSFER_COUNT, "'new'"))
    assert (
        values(table.read(), "note")
        == [("new",)] * TRANSFER_COUNT + [("old",)] * TRANSFER_COUNT
    )
    assert shuffled["note"] == 0


def test_incremental_update_selects_staged_logs_without_shuffle(
    make_inputs, warehouse, shuffled
):
    inputs = make_inputs(
        raw_logs=make_transfer_logs() + make_transfer_logs(TRANSFER_COUNT, at=day(55))
    )
    for snapshot, now in [(inputs.as_of(PREVIOUS_RUN), PREVIOUS_RUN), (inputs, NOW)]:
        layers.update_staged_logs(snapshot, warehouse)
        shuffled.clear()
        layers.FlowUpdate(snapshot, warehouse, now, [ACROSS], per_bridge=False).run()
    assert (
        values(warehouse.ledger.read(), "status")
        == [("COMPLETED",)] * 2 * TRANSFER_COUNT
    )
    assert shuffled["data"] == 0


def test_merge_of_mostly_new_keys_does_not_shuffle_existing_rows(
    spark, table, shuffled
):
    table.merge(notes(spark, TRANSFER_COUNT - 2, 2 * TRANSFER_COUNT, "'new'"))
    assert values(table.read(), "note") == [("new",)] * (TRANSFER_COUNT + 2) + [
        ("old",)
    ] * (TRANSFER_COUNT - 2)
    assert shuffled["note"] == TRANSFER_COUNT + 2


def test_hashes_are_shuffled_as_binary_and_round_trip_unchanged(spark):
    rows = [(tx_hash, 1) for tx_hash in (*EDGE_CASE_HASHES, None)]
    df = spark.createDataFrame(rows, "deposit_tx_hash string, part int")
    rebalanced_df = placement.rebalance_for_write(df, ["part"])
    assert sorted(map(tuple, rebalanced_df.collect()), key=repr) == sorted(
        rows, key=repr
    )
    (exchange,) = iter_exchanges(rebalanced_df._jdf.queryExecution().executedPlan())
    assert "deposit_tx_hash:binary" in exchange.schema().simpleString()


def test_synchronize_shuffles_only_changed_rows(spark, table, shuffled):
    source_df = notes(spark, 1, TRANSFER_COUNT + 1, "if(id = 5, NULL, 'old')")
    changes = values(table.synchronize(source_df), "id", "old.note", "new.note")
    assert sorted(changes) == [
        (0, "old", None),
        (5, "old", None),
        (TRANSFER_COUNT, None, "old"),
    ]
    assert values(table.read(), "*") == values(source_df, "*")
    assert (shuffled["old"], shuffled["new"]) == (2, 2)


def test_id_index_is_built_without_shuffle(make_inputs, warehouse, shuffled):
    inputs = make_inputs(raw_logs=make_transfer_logs())
    layers.update_staged_logs(inputs, warehouse)
    assert current_ids(inputs, warehouse, [ACROSS]).count() == 2 * TRANSFER_COUNT
    assert shuffled["correlation_id"] == 0
