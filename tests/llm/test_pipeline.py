"""Test the pipeline end to end on a small corpus with injected cases. The toxic word is made up."""

import pytest

import corpus_pipeline
from bridgeflow.sources.scratch import materialize
from tests.compare import values
from tests.llm.samples import documents, items, make_edge_case_rows, generate_text

CLEAN_DOCS = [
    (n, generate_text(n, 400), "large" if n % 5 else "small") for n in range(60)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n)} snorf {generate_text(-n)} snorf", "large")
    for n in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "small"),
    (201, f"{CLEAN_DOCS[1][1]} more", "small"),
]
BENCHMARK_QUESTION = generate_text(300, 25)
CONTAMINATED_DOCS = [(300, f"{generate_text(301)}\n{BENCHMARK_QUESTION}", "small")]


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in rows[::2]]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": items(spark, [(1, BENCHMARK_QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def ids(rows) -> list[tuple]:
    return sorted((row[:1] for row in rows), key=repr)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    edge_cases = make_edge_case_rows()
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *edge_cases],
    )
    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = values(docs, "doc_id")

    deduped_rows = [
        row
        for row in dict.fromkeys(edge_cases)
        if row[0] == 1000 or (row[1] or "").strip()
    ]
    assert ids_by_stage["toxicity"] == ids(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *edge_cases]
    )
    assert ids_by_stage["near_dedup"] == ids(
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, *deduped_rows]
    )
    assert ids_by_stage["decontamination"] == ids([*CLEAN_DOCS, *deduped_rows])
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert len(ids_by_stage["mixing"]) > len(set(ids_by_stage["mixing"]))
    assert ids_by_stage["token_output"] == ids_by_stage["mixing"]


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:1]])
def test_full_run_on_empty_and_single_document_corpus(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert values(result, "doc_id", "start") == [(row[0], 0) for row in rows]
