"""Toxicity severity grading with cumulative-link ordinal regression on bag-of-words features.

Each text is scored as the weighted sum of log(1 + count) over its terms, and ordered thresholds map
that score to a grade. Terms are lowercased words and their prefix stems. A term that also occurs in
non-toxic texts only contributes above an allowance proportional to text length, which avoids false
positives on long texts. Other terms have no allowance and all weights are non-negative, so padding
a text with benign words cannot mask an explicit insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, struct, xxhash64

from bridgeflow.llm.arrays import (
    NOT_ALPHANUMERIC,
    lengths_to_offsets,
    apply_in_chunks,
    rebatch_by_size,
    split_words,
)
from bridgeflow.llm.regression import SparseRows, fit_cumulative_link, sigmoid
from bridgeflow.llm.rows import use_small_batches, sanitize_text, with_struct_fields
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.sources.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 40_000
MAX_TERMS = 5_000
REJECT_THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6, 7)
# Word counts are bursty, so a term's allowance is this multiple of its rate in non-toxic texts.
_BURST = 10.0
_LASSO = 0.3
_RIDGE = 1.0
_SCREENING_STEPS = 120
# Minimum likelihood-ratio statistic for a term to count as overrepresented in toxic texts.
_MIN_EVIDENCE = 7.0

_ASSESSMENT_SCHEMA = """
    grade_probabilities array<double>, expected_severity double, grade long,
    toxic_probability double, toxic boolean
"""


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with term `weights` and ascending `thresholds` between consecutive grades.

    `allowances` maps each term to the rate (occurrences per word) up to which it is ignored.
    """

    weights: dict[str, float]
    thresholds: list[float]
    allowances: dict[str, float] = field(default_factory=dict)

    def grade(
        self, docs: DataFrame, reject_threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Score the full text of each document and add prediction columns, without a shuffle.

        Adds `grade_probabilities`, `expected_severity`, the median `grade`, `toxic_probability`
        (P(grade > 0)) and `toxic` (`toxic_probability >= reject_threshold`), overwriting input
        columns with the same names. Null text is treated as empty.
        """
        terms = pa.array(list(self.weights), pa.large_string())
        weights = np.array(list(self.weights.values()))
        thresholds = np.array(self.thresholds)
        allowances = np.array([self.allowances.get(term, 0.0) for term in self.weights])

        def score_texts(texts: pa.Array) -> pa.Array:
            tokenized = _Terms(texts)
            scores = _log_excess_counts(
                tokenized.counts(terms), tokenized.lengths, allowances
            ).times(weights)
            return _build_assessment(
                sigmoid(scores[:, None] - thresholds), reject_threshold
            )

        @arrow_udf(_ASSESSMENT_SCHEMA)
        def severity(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(score_texts, texts)

        use_small_batches(docs)
        return with_struct_fields(docs, severity(sanitize_text()))

    def drop_toxic(
        self, docs: DataFrame, reject_threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that `grade` flags as toxic, leaving the other rows unchanged."""
        wrapped = docs.select("text", struct("*").alias("row"))
        return self.grade(wrapped, reject_threshold).filter("NOT toxic").select("row.*")


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    split_flags: bool = False,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> SeverityModel:
    """Train a model on the `docs` that have `labels` (doc_id, grade), where grade 0 is non-toxic.

    Uses at most `max_rows` labelled documents, sampled by id hash, and the `max_terms` terms most
    associated with the toxic class. Binary labels produce two grades, or three with `split_flags`:
    a flagged text is relabelled as severe if its weighted count of abusive terms under an initial
    fit exceeds the median for flagged texts, and as mild otherwise.

    Labels with a null id or a null or negative grade are ignored, and the highest grade per
    document is used. Duplicate (text, grade) pairs are dropped. With no toxic examples, the model
    never predicts toxic.
    """
    use_small_batches(docs)
    valid_labels = (
        labels.selectExpr("doc_id", "int(grade) AS grade").dropna().filter("grade >= 0")
    )
    sampled_labels = aggregate(valid_labels, ["doc_id"], grade="max(grade)").orderBy(
        xxhash64("doc_id")
    )
    with scratch_scope():
        sampled_labels = broadcast_if_small(materialize(sampled_labels.limit(max_rows)))
        sample = docs.select("doc_id", sanitize_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        sample = materialize(sample.select("text", "grade").distinct())
        terms, log_ratios = _select_discriminative_terms(sample, max_terms)
        if not len(terms):
            return SeverityModel({}, [np.inf])
        counts, lengths, grades = _collect_training_data(sample, terms, max_rows)

    is_clean = grades == 0
    allowances = (
        _BURST * counts.transposed_times(is_clean) / max(lengths[is_clean].sum(), 1)
    )
    features = _log_excess_counts(counts, lengths, allowances)
    # Scale by log ratio (Wang and Manning, 2012) so more discriminative terms are penalised less.
    features = replace(features, values=features.values * log_ratios[features.columns])
    # Most terms merely co-occur with abusive ones. Drop them with a short screening fit.
    screening_weights, _ = fit_cumulative_link(
        features, grades, _LASSO, _RIDGE, _SCREENING_STEPS
    )
    features = features.only(screening_weights > 0)
    weights, thresholds = fit_cumulative_link(features, grades, _LASSO, _RIDGE)
    if split_flags and grades.max() == 1:
        abuse_scores = counts.times(weights * log_ratios)
        grades = grades * (1 + (abuse_scores > np.median(abuse_scores[grades > 0])))
        weights, thresholds = fit_cumulative_link(features, grades, _LASSO, _RIDGE)

    def to_term_dict(values: np.ndarray) -> dict[str, float]:
        is_active = weights > 0
        return dict(
            zip(
                terms.filter(is_active).to_pylist(),
                values[is_active].tolist(),
                strict=True,
            )
        )

    return SeverityModel(
        to_term_dict(weights * log_ratios),
        thresholds.tolist(),
        to_term_dict(allowances),
    )


class _Terms:
    """A batch of texts tokenized into words and stems, with per-text word counts in `lengths`.

    A stem is a fixed-length prefix of a longer word, followed by `*`.
    """

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        words, self.lengths = split_words(pc.utf8_lower(normalized), NOT_ALPHANUMERIC)
        encoded = words.dictionary_encode()
        self._uses = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.cast(pa.large_string())
        self._forms = [vocabulary]
        word_lengths = pc.utf8_length(vocabulary)
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(vocabulary, stem_length, 2**31, "*")
            self._forms.append(
                pc.if_else(pc.greater(word_lengths, stem_length), stems, None)
            )

    def distinct(self) -> pa.Array:
        return pc.unique(pa.concat_arrays(self._forms)).drop_null()

    def counts(self, terms: pa.Array) -> SparseRows:
        """Return the sparse document-term count matrix for `terms`."""
        row_indices = np.arange(len(self.lengths)).repeat(self.lengths)
        packed_indices = []
        for forms in self._forms:
            columns = pc.index_in(forms, terms).fill_null(-1).to_numpy()[self._uses]
            packed_indices.append(
                row_indices[columns >= 0] << 32 | columns[columns >= 0]
            )
        cells, counts = np.unique(np.concatenate(packed_indices), return_counts=True)
        shape = len(self.lengths), len(terms)
        return SparseRows(cells >> 32, cells & 0xFFFF_FFFF, counts, shape)


def _log_excess_counts(
    counts: SparseRows, lengths: np.ndarray, allowances: np.ndarray
) -> SparseRows:
    """Return each count's log-scale excess over its length-scaled allowance, clipped at zero."""
    allowed_counts = lengths[counts.rows] * allowances[counts.columns]
    return replace(
        counts, values=np.maximum(np.log1p(counts.values) - np.log1p(allowed_counts), 0)
    )


def _build_assessment(
    exceedance_probs: np.ndarray, reject_threshold: float
) -> pa.StructArray:
    """Build the prediction structs from `exceedance_probs`, whose column k is P(grade > k)."""
    probabilities = -np.diff(exceedance_probs, prepend=1, append=0)
    offsets = (
        np.arange(len(exceedance_probs) + 1, dtype=np.int32) * probabilities.shape[1]
    )
    return pa.record_batch(
        {
            "grade_probabilities": pa.ListArray.from_arrays(
                offsets, probabilities.ravel()
            ),
            "expected_severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs >= 0.5).sum(axis=1),
            "toxic_probability": exceedance_probs[:, 0],
            "toxic": exceedance_probs[:, 0] >= reject_threshold,
        }
    ).to_struct_array()


def _select_discriminative_terms(
    sample: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms most overrepresented in toxic texts and their log frequency ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            tokenized = _Terms(batch["text"])
            terms = tokenized.distinct()
            counts = tokenized.counts(terms)
            is_toxic = batch["grade"].to_numpy()[counts.rows] > 0
            toxic_counts = np.bincount(counts.columns[is_toxic], minlength=len(terms))
            clean_counts = np.bincount(counts.columns[~is_toxic], minlength=len(terms))
            yield pa.record_batch(
                {
                    "term": terms.cast(pa.string()),
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )

    num_toxic, num_clean = sample.selectExpr(
        "count_if(grade > 0) + 1", "count_if(grade = 0) + 1"
    ).first()
    toxic_prior = num_toxic / (num_toxic + num_clean)
    g_statistic = f"""2 * (
        toxic * ln(toxic / (toxic + clean) / {toxic_prior}D)
        + coalesce(clean * ln(clean / (toxic + clean) / {1 - toxic_prior}D), 0)
    )"""
    log_ratio = f"ln((toxic + {toxic_prior}D) / {num_toxic}) - ln((clean + {1 - toxic_prior}D) / {num_clean})"
    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic long, clean long"
    )
    top_terms = (
        aggregate(partial_counts, ["term"], toxic="sum(toxic)", clean="sum(clean)")
        .selectExpr("term", f"{log_ratio} AS ratio", f"{g_statistic} AS evidence")
        .filter(f"ratio > 0 AND evidence >= {_MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return (
        top_terms["term"].cast(pa.large_string()).combine_chunks(),
        top_terms["ratio"].to_numpy(),
    )


def _collect_training_data(
    sample: DataFrame, terms: pa.Array, max_rows: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect term counts, lengths and grades for at most `max_rows` texts, even if ids repeat."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            tokenized = _Terms(batch["text"])
            counts = tokenized.counts(terms)
            offsets = lengths_to_offsets(
                np.bincount(counts.rows, minlength=len(batch))
            ).astype(np.int32)
            flat_arrays = counts.columns.astype(np.int32), counts.values.astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
            ]
            yield pa.record_batch(
                [batch["lot"], batch["grade"], tokenized.lengths, *list_arrays], names
            )

    names = ["lot", "grade", "words", "columns", "counts"]
    schema = "lot long, grade int, words long, columns array<int>, counts array<int>"
    table = (
        sample.selectExpr("*", "xxhash64(text, grade) AS lot")
        .mapInArrow(count_terms, schema)
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    row_indices = np.arange(len(table)).repeat(
        pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, counts = (pc.list_flatten(table[name]).to_numpy() for name in names[3:])
    matrix = SparseRows(row_indices, columns, counts, (len(table), len(terms)))
    return matrix, table["words"].to_numpy(), table["grade"].to_numpy()
