"""Detect benchmark contamination in training documents."""

from pyspark.sql import DataFrame

from bridgeflow.llm.positional_index import WINDOW_WORDS, PositionalIndex
from bridgeflow.llm.rows import exclude_row_keys
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import lookup_join
from bridgeflow.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    allocate_scratch_dir,
)

NEAR_SLOP = 2


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """Build a single-use positional index of `docs` in the shared scratch directory."""
    index = PositionalIndex(docs.sparkSession, allocate_scratch_dir(docs.sparkSession))
    index.add(docs)
    return index


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = NEAR_SLOP,
) -> DataFrame:
    """Measure each indexed row's overlap with benchmark items, using n-grams of `window` words.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by exact matches), `n_items` (items with an
    exact match), `items_sha256` (hash of their ids, sorted as strings and comma-separated),
    `contaminated`, and `n_near` (words covered by matches with up to `slop` inserted words,
    including exact matches).

    Null text counts as zero words. Duplicate rows get identical results. Items are deduplicated by
    id, with null ids treated as empty strings. An empty benchmark flags no rows.
    """
    matches = materialize(index.search(benchmark, window, slop))
    exact_matches = matches.filter("exact")
    matched_items = aggregate(
        exact_matches,
        ["key"],
        items="array_sort(collect_set(coalesce(string(item_id), '')))",
    )
    match_stats = (
        _count_covered_words(matches, "n_near")
        .join(_count_covered_words(exact_matches, "n_hit"), "key", "left")
        .join(matched_items, "key", "left")
    )
    return lookup_join(index.documents(), match_stats, ["key"]).selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "bigint(coalesce(array_size(items), 0)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "n_hit IS NOT NULL AS contaminated",
        "coalesce(n_near, 0) AS n_near",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows of `docs` that share an n-gram of `window` words with a benchmark item.

    All columns are preserved. Rows without words are kept, and duplicate rows are either all kept
    or all dropped.
    """

    def find_contaminated_keys() -> DataFrame:
        return (
            build_temp_index(docs)
            .search(benchmark, window, slop)
            .select("key")
            .distinct()
        )

    return exclude_row_keys(
        docs, materialize_with_cleanup(docs.sparkSession, find_contaminated_keys)
    )


def _count_covered_words(matches: DataFrame, output_col: str) -> DataFrame:
    """Count the words in the union of each document's spans, using the longest span per start."""
    spans = aggregate(matches, ["key", "start"], end="max(end)")
    window_spec = "PARTITION BY key ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    new_words_expr = (
        f"greatest(end - greatest(start, max(end) OVER ({window_spec})), 0) AS fresh"
    )
    return aggregate(
        spans.selectExpr("key", new_words_expr), ["key"], **{output_col: "sum(fresh)"}
    )
