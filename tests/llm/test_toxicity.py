"""Test the ordinal regression model on data with known parameters and on held-out texts.

The insults are nonsense words made up for these tests.
"""

import random

import numpy as np
import pytest

from bridgeflow.llm import queries
from bridgeflow.llm.regression import SparseRows, fit_cumulative_link
from bridgeflow.llm.toxicity import SeverityModel, train_severity
from tests.compare import values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    documents,
    collect_ordered_by_doc_id,
    make_edge_case_rows,
    generate_text,
    make_documents,
)

INSULTS_BY_SEVERITY = [
    [""],
    ["blergh", "Snorf"],
    ["gronkle", "ZIBBET"],
    ["xyzzard", "quöxx"],
]


def generate_text_with_severity(seed: int) -> str:
    insults = random.Random(seed).choices(INSULTS_BY_SEVERITY[seed % 4], k=2)
    return f"{insults[0]}! {generate_text(seed, 10 + seed % 90)} “{insults[1]}”"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    present = rng.random((20_000, 3)) < 0.4
    grades = np.digitize(
        present @ [0.0, 1.0, 3.0] + rng.logistic(size=20_000), [0.5, 2.0, 4.0]
    )
    features = SparseRows(*present.nonzero(), np.ones(present.sum()), present.shape)
    weights, thresholds = fit_cumulative_link(features, grades, lasso=0, ridge=0)
    assert weights == pytest.approx([0, 1, 3], abs=0.1)
    assert thresholds == pytest.approx([0.5, 2, 4], abs=0.1)


def test_classifies_held_out_texts_into_four_grades(spark):
    docs = make_documents(
        spark, [generate_text_with_severity(doc_id) for doc_id in range(1600)]
    )
    labels = spark.range(1200).selectExpr("id AS doc_id", "id % 4 AS grade")
    model = train_severity(docs, labels)
    assert len(model.thresholds) == 3 and model.thresholds == sorted(model.thresholds)
    predictions = model.grade(docs.filter("doc_id >= 1200"))
    metrics = "avg(int(grade = doc_id % 4))", "avg(abs(expected_severity - doc_id % 4))"
    accuracy, mae = predictions.selectExpr(*metrics).first()
    assert accuracy > 0.95 and mae < 0.3


def test_computes_predictions_from_score_and_thresholds(spark):
    model = SeverityModel({"snorf": 2.0, "gronk*": 1.0}, [1.0, 3.0])
    (row,) = model.grade(
        make_documents(spark, ["Snorf, snorf: gronkles gronk"])
    ).collect()
    mild, severe = 1 / (1 + np.exp(np.array([1, 3]) - 2 * np.log(3) - np.log(2)))
    assert row.grade_probabilities == pytest.approx([1 - mild, mild - severe, severe])
    assert (row.expected_severity, row.grade, row.toxic) == (
        pytest.approx(mild + severe),
        1,
        True,
    )


def test_term_counts_only_above_its_density_allowance(spark):
    model = SeverityModel({"snorf": 2.0, "blergh": 2.0}, [1.0], {"blergh": 0.002})
    samples = [
        f"{word * 3}{generate_text(1, n)}"
        for word in ("snorf ", "blergh ")
        for n in (30, 3000)
    ]
    assert collect_ordered_by_doc_id(
        model.grade(make_documents(spark, samples)), "toxic"
    ) == [True, True, True, False]


def test_binary_labels_yield_three_grades_and_high_held_out_precision_and_recall(
    spark, data_dir
):
    folder = data_dir / "sf0.1"
    docs, labels = (
        spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels")
    )
    binary_labels = labels.selectExpr("doc_id", "toxic AS grade")
    model = train_severity(
        docs, binary_labels.filter("doc_id % 3 > 0"), split_flags=True
    )
    assert len(model.thresholds) == 2
    held_out_labels = binary_labels.filter("doc_id % 3 = 0").toDF("doc_id", "flag")
    predictions = model.grade(docs.join(held_out_labels, "doc_id"))
    metrics = (
        "avg(flag) FILTER (WHERE toxic)",
        "avg(int(toxic)) FILTER (WHERE flag = 1)",
    )
    precision, recall = predictions.selectExpr(*metrics).first()
    assert precision > 0.95 and recall > 0.88


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, generate_text_with_severity(doc_id)) for doc_id in range(200)
    ] + make_edge_case_rows()
    grades = [(doc_id, min(doc_id % 4, 1)) for doc_id in range(200)]
    grades += [
        (None, 1),
        (1000, 0),
        (1005, None),
        (1005, 0),
        (1006, -1),
        (1, 0),
        (9999, 1),
    ]
    docs = documents(spark, rows).selectExpr("*", "'own' AS toxic")
    model = train_severity(
        docs, spark.createDataFrame(grades, "doc_id long, grade int")
    )
    filtered = model.drop_toxic(docs)
    non_toxic_rows = [
        row[:2] for row in rows if row[0] not in range(200) or row[0] % 4 == 0
    ]
    assert values(filtered, "doc_id", "text") == sorted(non_toxic_rows, key=repr)
    assert filtered.schema == docs.schema
    assert_preserves_extra_columns(model.grade(docs))

    padded = make_documents(
        spark, [f"{generate_text(1, 40_000)} xyzzard gronkle blergh"]
    )
    assert collect_ordered_by_doc_id(model.grade(padded), "toxic") == [True]


def test_predicts_zero_severity_without_labels(spark):
    docs = make_documents(spark, ["snorf", None])
    model = train_severity(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert collect_ordered_by_doc_id(model.grade(docs), "expected_severity") == [0, 0]
    assert model.grade(make_documents(spark, [])).isEmpty()


def test_query_grades_every_document(spark, data_dir):
    grades = queries.toxicity_grades(spark, str(data_dir / "sf0.01")).toArrow()
    assert len(grades) == 1000
    assert set(grades["grade"].to_pylist()) == {0, 1, 2}
