"""Detect licence notices with a paragraph classifier and confirm them against templates.

A logistic regression on word unigrams and bigrams labels each paragraph with a licence family or
"unknown". The fitted model compiles to a SQL expression, so a scan needs no shuffle or Python UDF.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bridgeflow.functions.literals import literal
from bridgeflow.llm.expressions import complex_literal, create_literal_table, let
from bridgeflow.llm.license_notices import (
    FAMILIES,
    NAME_TEMPLATES,
    STATEMENT_TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from bridgeflow.llm.regression import SparseRows, fit_multinomial, softmax
from bridgeflow.llm.rows import with_struct_fields

NOTICES_PER_FAMILY = 100
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.85

CLASSES = (UNKNOWN, *FAMILIES)

_RIDGE_PENALTY = 0.1
_HOLDOUT_INTERVAL = 7
# An n-gram is pruned from the model if all its absolute weights are below this threshold.
_PRUNING_THRESHOLD = 0.05

# A paragraph ends at a blank line, or at a line break that is not mid-sentence.
_PARAGRAPH_END = literal(r"\n(?:[ \t\r]*\n|(?<![\p{L}\p{N},;]\r?\n))")
_WORD = literal(r"[\p{L}\p{N}]+")


@dataclass(frozen=True)
class LicenseClassifier:
    """A calibrated linear classifier over `CLASSES`, with `intercepts` and per-n-gram `weights`.

    The weights are bucketed into small maps by Spark's hash of the n-gram, because a SQL map lookup
    is a linear scan. `templates` holds the SPDX id and n-grams of each class's templates.
    """

    intercepts: list[float]
    weights: list[dict[str, list[float]]]
    templates: list[list[dict]]

    def probabilities(self, ngrams_col: str) -> str:
        """Return SQL for the class probabilities of the n-gram array named `ngrams_col`."""
        weights_sql = complex_literal(self.weights, "array<map<string, array<double>>>")
        lookup_sql = f"{weights_sql}[pmod(hash(gram), {len(self.weights)})][gram]"
        merge_sql = "(total, more) -> if(more IS NULL, total, zip_with(total, more, (a, b) -> a + b))"
        return let(
            "transform(powers, power -> power / scale)",
            known=f"transform(array_distinct({ngrams_col}), gram -> {lookup_sql})",
            logits=f"aggregate(known, {complex_literal(self.intercepts, 'array<double>')}, {merge_sql})",
            top="array_max(logits)",
            powers="transform(logits, logit -> exp(logit - top))",
            scale="aggregate(powers, 0D, (total, power) -> total + power)",
        )

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = MIN_PROBABILITY,
        min_similarity: float = MIN_SIMILARITY,
    ) -> DataFrame:
        """Add each document's detected `notices` and its overall `license_family` and `spdx_id`.

        A notice records the index of a `paragraph` whose predicted `family` has a `probability` of
        at least `min_probability`. Its `similarity` is the fraction of a template's n-grams found
        in the paragraph. At or above `min_similarity`, the notice is `confirmed` and takes the
        `spdx_id` of the qualifying template with the most matching n-grams. A document's family is
        the most restrictive confirmed one, or "unknown" if there is none.

        Rows are processed independently and long texts are not truncated. Null or empty text has
        no notices. Ties between equally restrictive notices go to the first. The three output
        columns overwrite input columns with the same names.
        """
        match_sql = self._compared(min_similarity)
        notice_sql = let(
            f"if(label > 0 AND chance >= {min_probability}D, {match_sql}, NULL)",
            grams=_ngrams_sql("paragraph"),
            chances=self.probabilities("grams"),
            chance="array_max(chances)",
            label="int(array_position(chances, chance)) - 1",
        )
        rank_sql = f"array_position({literal(list(FAMILIES))}, n.family)"
        result_sql = let(
            f"""named_struct(
                'license_family', coalesce(strictest.family, '{UNKNOWN}'),
                'spdx_id', strictest.spdx_id,
                'notices', found
            )""",
            paragraphs=f"split(coalesce(text, ''), {_PARAGRAPH_END})",
            judged=f"transform(paragraphs, (paragraph, number) -> {notice_sql})",
            found="filter(judged, n -> n IS NOT NULL)",
            sure="filter(found, n -> n.confirmed)",
            strictest=f"array_min(transform(sure, n -> named_struct('rank', {rank_sql}, 'n', n))).n",
        )
        return with_struct_fields(docs, expr(result_sql))

    def _compared(self, min_similarity: float) -> str:
        """Return SQL that builds a notice by matching `grams` to the templates of class `label`."""
        templates_sql = complex_literal(
            self.templates, "array<array<struct<id string, grams array<string>>>>"
        )
        overlap_sql = let(
            f"""named_struct(
                'held', if(share >= {min_similarity}D, shared, 0), 'share', share, 'id', template.id
            )""",
            shared="size(array_intersect(template.grams, grams))",
            share="shared / size(template.grams)",
        )
        return let(
            f"""named_struct(
                'paragraph', number,
                'family', {literal(list(CLASSES))}[label],
                'probability', chance,
                'similarity', best.share,
                'confirmed', best.held > 0,
                'spdx_id', if(best.held > 0, best.id, NULL)
            )""",
            best=f"array_max(transform({templates_sql}[label], template -> {overlap_sql}))",
        )


def train_license_classifier(
    spark: SparkSession, paragraphs: list[tuple[str, str]] | None = None
) -> LicenseClassifier:
    """Train the classifier on (family, paragraph) pairs, generated from templates by default.

    Every seventh pair is held out to calibrate the probabilities.
    """
    families, texts = zip(
        *(paragraphs or generate_labelled_paragraphs(NOTICES_PER_FAMILY)), strict=True
    )
    templates = (*NAME_TEMPLATES, *STATEMENT_TEMPLATES)
    hashed_ngrams = _collect_hashed_ngrams(
        spark, [*texts, *(template.text for template in templates)]
    )
    examples = hashed_ngrams[: len(texts)]
    template_ngrams = hashed_ngrams[len(texts) :]

    labels = np.array([CLASSES.index(family) for family in families])
    is_holdout = np.arange(len(texts)) % _HOLDOUT_INTERVAL == 0
    ngram_hashes = {
        ngram: hash_value
        for example in examples
        for ngram, hash_value in example.items()
    }
    vocabulary = {ngram: column for column, ngram in enumerate(ngram_hashes)}

    def build_features(mask: np.ndarray) -> SparseRows:
        rows = [
            [vocabulary[ngram] for ngram in examples[i]] for i in np.flatnonzero(mask)
        ]
        coords = np.array(
            [(i, column) for i, row in enumerate(rows) for column in row], int
        )
        return SparseRows(
            *coords.reshape(-1, 2).T, np.ones(len(coords)), (len(rows), len(vocabulary))
        )

    model = fit_multinomial(
        build_features(~is_holdout), labels[~is_holdout], len(CLASSES), _RIDGE_PENALTY
    )
    weights, intercepts = _calibrate_model(
        *model, build_features(is_holdout), labels[is_holdout]
    )

    buckets = [{} for _ in range(len(ngram_hashes) + 1)]
    for (ngram, hash_value), ngram_weights in zip(
        ngram_hashes.items(), weights.T, strict=True
    ):
        if np.abs(ngram_weights).max() >= _PRUNING_THRESHOLD:
            buckets[hash_value % len(buckets)][ngram] = ngram_weights.round(2).tolist()
    templates_by_class = [[] for _ in CLASSES]
    for template, ngrams in zip(templates, template_ngrams, strict=True):
        templates_by_class[CLASSES.index(template.family)].append(
            {"id": template.spdx_id, "grams": [*ngrams]}
        )
    return LicenseClassifier(intercepts.tolist(), buckets, templates_by_class)


def _ngrams_sql(text: str) -> str:
    """Return SQL for lowercase word unigrams and bigrams, normalising "licence" to "license"."""
    return let(
        """concat(words, transform(
            slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word)
        ))""",
        words=f"regexp_extract_all(replace(lower({text}), 'licence', 'license'), {_WORD}, 0)",
    )


def _collect_hashed_ngrams(
    spark: SparkSession, texts: list[str]
) -> list[dict[str, int]]:
    """Collect each text's n-grams and their hashes, using the same SQL as at inference time."""
    texts_df = create_literal_table(
        spark, [{"text": text} for text in texts], "text: string"
    )
    ngrams_df = texts_df.selectExpr(f"{_ngrams_sql('text')} AS grams").selectExpr(
        "grams", "transform(grams, gram -> hash(gram))"
    )
    return [dict(zip(*row, strict=True)) for row in ngrams_df.collect()]


def _calibrate_model(
    weights: np.ndarray,
    intercepts: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the temperature and "unknown" class offset that minimise holdout cross-entropy.

    As in Platt scaling, the targets are smoothed to account for the small sample size.
    """
    logits = np.array([features.times(row) for row in weights]) + intercepts[:, None]
    smoothing = 1 / (np.bincount(labels)[labels] + 2)
    is_true_class = np.arange(len(CLASSES))[:, None] == labels
    targets = np.where(is_true_class, 1 - smoothing, smoothing / (len(CLASSES) - 1))
    unknown_one_hot = np.eye(len(CLASSES))[CLASSES.index(UNKNOWN)]

    def compute_loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        probabilities = softmax(
            logits / temperature + offset * unknown_one_hot[:, None]
        )
        return -(targets * np.log(probabilities + 1e-300)).sum()

    temperature, offset = min(
        product(np.geomspace(0.25, 4, 25), np.linspace(-3, 3, 25)), key=compute_loss
    )
    return weights / temperature, intercepts / temperature + offset * unknown_one_hot
