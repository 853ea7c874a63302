"""Test the mixing exponent against closed-form solutions and sampling against source quotas."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size, split

from bridgeflow.llm import queries
from bridgeflow.llm.mixing import MixTarget, choose_exponent, plan_mixture
from tests.compare import values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)

MAX_DOC_LENGTH = 20
SOURCES = ["hot"] * 600 + ["warm"] * 150 + [None] * 30
ROWS = [
    (n, generate_text(n, 1 + n % MAX_DOC_LENGTH), source)
    for n, source in enumerate(SOURCES)
]


def exponent_for(target: MixTarget) -> float:
    return choose_exponent(np.array([100.0, 900.0]), np.ones(2), target)


def test_exponent_meets_target_entropy():
    entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert exponent_for(MixTarget(entropy)) == pytest.approx(0.5)
    assert exponent_for(MixTarget(entropy=0.1)) == 1
    assert exponent_for(MixTarget(entropy=5, max_epochs=10)) == 0


def test_max_epochs_takes_precedence_over_target_entropy():
    assert exponent_for(MixTarget(math.inf, max_epochs=2.5)) == pytest.approx(0.5)
    assert exponent_for(MixTarget(math.inf, max_epochs=1, budget=400)) == pytest.approx(
        0.5
    )
    with pytest.raises(ValueError, match="cannot give"):
        exponent_for(MixTarget(max_epochs=2, budget=2001))


def test_sampling_fills_quotas_evenly_and_is_independent_of_partitioning(spark):
    target = MixTarget(entropy=1.4, max_epochs=8)
    docs = documents(spark, ROWS)
    mixture = plan_mixture(docs, target, block_tokens=100)
    sampled_rows = mixture.apply(docs).collect()
    sources = mixture.sources.collect()
    assert -sum(s.weight * math.log2(s.weight) for s in sources) == pytest.approx(1.4)
    assert sum(s.quota for s in sources) == pytest.approx(
        sum(s.tokens for s in sources), abs=2
    )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)

    counts = Counter(row.doc_id for row in sampled_rows)
    for source in sources:
        source_rows = [row for row in sampled_rows if row.source == source.source]
        assert (
            0
            <= source.quota - sum(len(row.text.split()) for row in source_rows)
            < MAX_DOC_LENGTH
        )
        prefix_tokens = sum(row.n_tokens for row in source_rows if row.position < 0.3)
        assert prefix_tokens == pytest.approx(0.3 * source.quota, abs=MAX_DOC_LENGTH)
        epochs = source.quota // source.tokens
        assert {counts[n] for n, _, name in ROWS if name == source.source} == {
            epochs,
            epochs + 1,
        }

    repartitioned = plan_mixture(
        documents(spark, ROWS[::-1], 1), target, block_tokens=100
    )
    assert values(repartitioned.draws, "*") == values(mixture.draws, "*")
    reseeded = plan_mixture(docs, target, block_tokens=100, seed=1)
    assert values(reseeded.draws, "key") != values(mixture.draws, "key")


def test_two_epochs_at_natural_weights_sample_each_edge_case_row_twice(spark):
    docs = documents(spark, make_edge_case_rows())
    total_chars = sum(len(text or "") for _, text, _ in make_edge_case_rows())
    mixture = plan_mixture(
        docs, MixTarget(entropy=0, budget=2 * total_chars), length("text")
    )
    mixed_df = mixture.resample(docs)
    assert values(mixed_df, "doc_id", "text", "source") == sorted(
        make_edge_case_rows() * 2, key=repr
    )
    assert mixed_df.columns == docs.columns
    assert_preserves_extra_columns(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_sample_is_empty_when_input_has_no_tokens(spark, rows):
    docs = documents(spark, rows)
    assert plan_mixture(docs).apply(docs).isEmpty()


def test_query_preserves_corpus_size_and_rebalances_sources(spark, data_dir):
    input_dir = data_dir / "sf0.01"

    def count_words_by_source(docs) -> np.ndarray:
        counts_df = docs.groupBy("source").agg(F.sum(size(split("text", r"\s+"))))
        return counts_df.toArrow().column(1).to_numpy()

    before = count_words_by_source(
        spark.read.parquet(str(input_dir / "documents.parquet"))
    )
    after = count_words_by_source(queries.mixed_documents(spark, str(input_dir)))
    assert 0.95 * before.sum() < after.sum() <= before.sum()
    assert after.std() < 0.7 * before.std()
