"""Test stored tables, scratch storage and token CSV loading."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from bridgeflow import schemas
from bridgeflow.functions.abi import native_text
from bridgeflow.functions.times import seconds_between
from bridgeflow.plans.maintenance import load_tokens
from bridgeflow.sources.folders import Folder
from bridgeflow.sources.per_chain import combine_chains
from bridgeflow.sources.scratch import materialize, scratch_scope, get_shared_dir
from bridgeflow.sources.stored import DayPartition, TableLayout, StoredTable
from tests.compare import list_data_files, corrupt_day_partition, values
from tests.rows import day, transaction

SCHEMA = schemas.build_struct(
    id=schemas.LONG, chain=schemas.STRING, at=schemas.TIMESTAMP, note=schemas.STRING
)
LAYOUT = TableLayout(
    SCHEMA, ["id", "chain"], DayPartition("day", "at"), ["chain"], cluster_by=["note"]
)
SPECIAL_CHARS_CHAIN = "a b/c:d%"


@pytest.fixture
def rows(spark):
    def build_df(*entries):
        records = [
            (row_id, SPECIAL_CHARS_CHAIN, day(offset), note)
            for row_id, offset, note in entries
        ]
        return spark.createDataFrame(records, SCHEMA)

    return build_df


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, str(tmp_path / "table"), LAYOUT)
    stored_table.replace(rows((1, 1, "z"), (2, 1, "a"), (3, 2, "old"), (4, 3, "old")))
    return stored_table


def content(table):
    return dict(values(table.read(), "id", "note"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = StoredTable(spark, str(tmp_path / "missing"), LAYOUT)
    assert missing_table.read().schema == SCHEMA
    assert missing_table.read().isEmpty()
    assert missing_table.high_water_mark() is None


def test_files_are_plain_parquet_sorted_within_partitions(spark, table):
    first_day_df = spark.read.parquet(table.path).filter("day = '2026-08-07'")
    assert [row.note for row in first_day_df.collect()] == ["a", "z"]
    assert values(table.read(since=day(2), until=day(3)), "id") == [(3,)]


def test_merge_moves_key_between_partitions_without_rewriting_others(table, rows):
    first_day_files = {
        file for file in list_data_files(table.path) if "2026-08-07" in file
    }
    table.merge(rows((4, 2, "moved"), (5, 2, "new")))
    assert values(table.read(), "id", "note") == [
        (1, "z"),
        (2, "a"),
        (3, "old"),
        (4, "moved"),
        (5, "new"),
    ]
    assert first_day_files < list_data_files(table.path)
    assert table.high_water_mark() == day(2)


def test_merge_can_delete_rows(spark, table, rows):
    table.merge(rows((1, 1, "kept")), replacing=spark.range(1, 4))
    assert content(table) == {1: "kept", 4: "old"}


def test_replace_drops_stale_partitions(table, rows):
    table.replace(rows((9, 2, "only")))
    assert content(table) == {9: "only"}


def test_unchanged_rows_are_not_rewritten(table, rows):
    files_before = list_data_files(table.path)
    assert table.synchronize(materialize(table.read())).isEmpty()
    table.insert_new(rows((1, 5, "ignored")))
    assert list_data_files(table.path) == files_before


@pytest.mark.parametrize(
    "change", [StoredTable.merge, StoredTable.replace, StoredTable.append]
)
def test_failed_write_leaves_table_unchanged(table, rows, change):
    before = content(table)
    failing_df = rows((3, 2, "stop")).selectExpr(
        "* EXCEPT (note)", "string(raise_error(note)) note"
    )
    with pytest.raises(Exception, match="stop"):
        change(table, failing_df)
    assert content(table) == before


def test_interrupted_partition_swap_reads_consistently_and_recovers_on_next_write(
    table, rows, monkeypatch
):
    original_write = StoredTable._write

    def write_one_partition_and_fail(self, df, path, mode):
        if path != self.path:
            return original_write(self, df, path, mode)
        original_write(self, df.filter("day = '2026-08-07'"), path, mode)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "_write", write_one_partition_and_fail)
        table.merge(rows((1, 2, "moved"), (4, 1, "moved")))
    files_before_read = set(Path(table.path).rglob("*"))
    assert values(table.read(), "id", "note") == [
        (1, "moved"),
        (2, "a"),
        (3, "old"),
        (4, "moved"),
    ]
    assert table.high_water_mark() == day(2)
    assert set(Path(table.path).rglob("*")) == files_before_read

    table.merge(table.read().filter("id = 1").replace("moved", "later"))
    parquet_rows = values(table.spark.read.parquet(table.path), "id", "note")
    assert parquet_rows == [(1, "later"), (2, "a"), (3, "old"), (4, "moved")]


def test_interrupted_insert_only_merge_recovers_without_rewriting_files(
    table, rows, monkeypatch
):
    files_before = list_data_files(table.path)
    original_move = Folder.move_into

    def move_one_partition_and_fail(self, target, staying):
        original_move(self, target, {"day=2026-08-07"})
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_into", move_one_partition_and_fail)
        table.merge(rows((5, 1, "known day"), (6, 9, "new day")))
    assert values(table.read(), "id") == [(row_id,) for row_id in range(1, 7)]
    table.append(rows((7, 9, "later")))
    assert values(table.spark.read.parquet(table.path), "id") == [
        (n,) for n in range(1, 8)
    ]
    assert files_before < list_data_files(table.path)


def test_partially_written_merge_plan_is_not_visible_to_readers(
    table, rows, monkeypatch
):
    before = values(table.read(), "id", "note")
    snapshots = []
    original_put = Folder._put

    def put_in_two_steps(self, name, text):
        if text:
            original_put(self, name, text[: len(text) // 2])
            snapshots.append(values(table.read(), "id", "note"))
        original_put(self, name, text)

    monkeypatch.setattr(Folder, "_put", put_in_two_steps)
    table.merge(rows((1, 1, "changed")))
    assert snapshots == [before]
    assert (1, "changed") in values(table.read(), "id", "note")


def test_high_water_marks_and_merges_prune_partitions(spark, table, rows):
    table.append(spark.createDataFrame([(9, "lagging", day(2, hours=1), "")], SCHEMA))
    corrupt_day_partition(table.path, "2026-08-07")
    assert table.high_water_marks() == {
        SPECIAL_CHARS_CHAIN: day(3),
        "lagging": day(2, hours=1),
    }
    table.merge(rows((4, 2, "moved")), days=[day(3).date()])
    time_keyed_table = StoredTable(spark, table.path, replace(LAYOUT, key=["id", "at"]))
    time_keyed_table.merge(rows((3, 2, "new")))
    assert values(table.read(since=day(2)), "id", "note") == [
        (3, "new"),
        (4, "moved"),
        (9, ""),
    ]


def test_merge_rejects_mismatched_column_types(table, rows):
    with pytest.raises(
        schemas.SchemaMismatchError, match="id should be bigint but is int"
    ):
        table.merge(rows((1, 1, "x")).selectExpr("int(id) AS id", "* EXCEPT (id)"))


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path, rows):
    path = str(tmp_path / "theirs")
    spark.range(3).write.parquet(path)
    with pytest.raises(FileExistsError):
        StoredTable(spark, path, LAYOUT).replace(rows((1, 1, "x")))
    assert spark.read.parquet(path).count() == 3


def test_combines_per_chain_tables(spark):
    full_df = spark.createDataFrame([transaction()], schemas.RAW_TRANSACTION)
    partial_df = full_df.drop("chain", "ingested_at", "value").selectExpr(
        "*", "120.000BD AS value"
    )
    combined_df = combine_chains(
        "raw_transactions", {"ethereum": partial_df, "polygon": full_df}
    )
    ingestion_delay = seconds_between("block_timestamp", "ingested_at")
    assert values(combined_df, "chain", native_text("value"), ingestion_delay) == [
        ("ethereum", "120", 0),
        ("polygon", "7", 60),
    ]


def test_scratch_data_is_removed_from_shared_dir_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared_dir.iterdir())
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - before) == 1
    assert set(shared_dir.iterdir()) == before


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


@pytest.mark.parametrize(
    "text",
    [
        "address,blockchain,symbol,decimals\n0x2,ethereum,B,6\n",
        "token_address,blockchain,symbol\n0x2,ethereum,B\n",
        "token_address,blockchain,symbol,decimals\n0x2,ethereum,B,6.5\n",
    ],
    ids=["wrong header", "short header", "fractional decimals"],
)
def test_invalid_token_csv_leaves_table_unchanged(warehouse, tmp_path, text):
    valid_csv = tmp_path / "good.csv"
    invalid_csv = tmp_path / "bad.csv"
    valid_csv.write_bytes(
        b'token_address,blockchain,symbol,decimals\r\n0x01,ethereum," A, ""b""",\r\n'
    )
    invalid_csv.write_text(text)
    load_tokens(warehouse, valid_csv)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_tokens(warehouse, invalid_csv)
    stored_tokens = values(
        warehouse.tokens.read(), "token_address", "symbol", "decimals"
    )
    assert stored_tokens == [("0x01", ' A, "b"', None)]
