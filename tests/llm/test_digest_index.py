"""Test exact deduplication within a batch and against previously indexed batches."""

import pyarrow.parquet as pq
import pytest

from bridgeflow.llm import queries
from bridgeflow.llm.digest_index import DigestIndex
from tests.compare import assert_same_rows, list_data_files, get_executed_plan, values
from tests.llm.samples import documents, make_edge_case_rows, run_reference_sql


def test_query_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    table = pq.read_table(input_dir / "documents.parquet")
    expected = run_reference_sql("exact_duplicates", documents=table)
    assert_same_rows(queries.exact_duplicates(spark, str(input_dir)), expected)


def test_handles_edge_case_rows_and_whitespace_variants(spark, tmp_path):
    variants = [
        "a b",
        "a \t\n\x0b\x0c\r b",
        " a b",
        "a\u00a0b",
        "a\x1cb",
        "A b",
        "a\u2003b",
    ]
    docs = documents(
        spark, [*enumerate(variants), (2000, "a  b"), *make_edge_case_rows()]
    )
    result = DigestIndex(spark, str(tmp_path), 3).add(docs, loads=3)
    assert_same_rows(
        result, run_reference_sql("exact_duplicates", documents=docs.toArrow())
    )


def test_incremental_add_appends_only_new_texts_and_is_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), 2).add(
        documents(spark, [(7, "old"), (8, "other")])
    )
    files_before = list_data_files(tmp_path)
    index = DigestIndex(spark, str(tmp_path))
    batch = [(1, "old"), (3, "new"), (2, "new")]
    for _ in range(2):
        result = values(index.add(documents(spark, batch)), "doc_id", "keep_id", "kept")
        assert result == [(1, 7, False), (2, 2, True), (3, 2, False)]
        assert values(index.entries(), "keep_id") == [(2,), (7,), (8,)]
    assert files_before < list_data_files(tmp_path)


def test_index_is_sorted_and_merge_joined_without_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 3)
    index.add(documents(spark, [(n, f"text {n}") for n in range(50)]))
    file_digests = [
        pq.read_table(tmp_path / name)["digest"].to_pylist()
        for name in list_data_files(tmp_path)
    ]
    assert len(file_digests) == 3 and all(
        digests == sorted(digests) for digests in file_digests
    )

    with index.registered() as table:
        batch = spark.range(9).selectExpr(
            "id AS doc_id", "unhex(sha2(string(id), 256)) AS digest"
        )
        plan = get_executed_plan(index.unseen(batch, table))
    index_side = plan[plan.rindex("Sort [digest") :]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in index_side and "Exchange" not in index_side
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_deduplication_keeps_one_original_row_per_new_text(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 2)
    index.add(documents(spark, [(7, "old")]))
    docs = documents(
        spark,
        [(1, "old"), (3, "a b"), (2, "a\tb"), (2, "a  b"), *make_edge_case_rows()],
    )
    deduped_df = index.drop_copies(docs)
    expected_ids = [None, -1, 2, 1000, 1002, 1004, 1005, 1006, 1006]
    assert values(deduped_df, "doc_id") == sorted(
        ((doc_id,) for doc_id in expected_ids), key=repr
    )
    assert deduped_df.schema == docs.schema and set(deduped_df.collect()) <= set(
        docs.collect()
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), 2)
    index.add(documents(spark, [(n, f"text {n}") for n in range(60)]), loads=3)
    files_before = list_data_files(tmp_path / "old")
    compacted_index = index.compacted(str(tmp_path / "new"), buckets=3)
    assert len(list_data_files(tmp_path / "new")) == 3 < len(files_before)
    assert list_data_files(tmp_path / "old") == files_before

    result = compacted_index.add(
        documents(spark, [(100 + n, f"text {n}") for n in range(61)])
    )
    assert values(result.filter("kept"), "doc_id") == [(160,)]
    with pytest.raises(FileExistsError):
        index.compacted(compacted_index.path)


def test_empty_input(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.add(documents(spark, []), loads=2).isEmpty()
    assert index.drop_copies(documents(spark, [])).isEmpty()


def test_rejects_bucket_count_mismatch_and_non_index_directory(spark, tmp_path):
    DigestIndex(spark, str(tmp_path / "index"), 2)
    with pytest.raises(ValueError, match="has 2 buckets"):
        DigestIndex(spark, str(tmp_path / "index"), 4)
    with pytest.raises(FileExistsError):
        DigestIndex(spark, str(tmp_path))
