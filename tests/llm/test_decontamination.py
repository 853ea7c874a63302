"""Test index search and contamination counts against a brute-force n-gram scan."""

import hashlib
import random
import re

import numpy as np
import pytest

from bridgeflow.llm import queries
from bridgeflow.llm.corpus import Corpus
from bridgeflow.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temp_index,
)
from bridgeflow.llm.positional_index import PositionalIndex
from bridgeflow.llm.postings import pack_lists, unpack_lists
from tests.compare import values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    documents,
    items,
    make_edge_case_rows,
    generate_text,
)

COUNT_COLUMNS = "* EXCEPT (n_near)"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def extract_ngrams(text: str | None, n: int) -> list[tuple]:
    words = tokenize_words(text)
    return [
        words[start : start + n]
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def compute_reference_counts(docs: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        for ngram in extract_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    result = []
    for doc_id, text, *_ in docs:
        words = tokenize_words(text)
        hit_positions = set()
        hit_ids = set()
        for n in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - n + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + n]):
                    hit_positions |= set(range(start, start + n))
                    hit_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(hit_ids)).encode()).hexdigest()
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(hit_ids),
                digest,
                bool(hit_positions),
            )
        )
    return sorted(result, key=repr)


def find_minimal_spans(words: tuple, ngram: tuple, slop: int) -> list[tuple[int, int]]:
    def has_match(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in ngram)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(ngram) + slop, len(words)) + 1)
        if has_match(start, end)
        and not has_match(start + 1, end)
        and not has_match(start, end - 1)
    ]


@pytest.fixture(scope="module")
def leaky():
    """Return a partly contaminated corpus and its benchmark, both with edge-case rows."""
    words = generate_text(50, 30).split()
    benchmark = [
        (9, " ".join(words)),
        (10, " ".join(words[5:20])),
        (10, "Only THREE words"),
    ]
    benchmark += [
        (None, "nameless item"),
        (3, None),
        (4, "?!"),
        (5, generate_text(1005, 12)),
    ]
    docs = [
        (1, f"{generate_text(1)} {' '.join(words)} {generate_text(2)}"),
        (2, " -- ".join(words[3:13])),
        (3, " ".join(words[:9])),
        (4, "only three, words; only three words. Nameless item"),
        (5, "only three"),
        (6, "words"),
    ]
    return [*docs, *make_edge_case_rows()], benchmark


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    corpus = Corpus(spark, str(input_dir))
    expected = compute_reference_counts(
        corpus.documents.collect(), corpus.benchmark.collect()
    )
    assert any(row[-1] for row in expected)
    assert (
        values(queries.benchmark_contamination(spark, str(input_dir)), COUNT_COLUMNS)
        == expected
    )


def test_counts_match_reference_on_edge_case_rows(spark, leaky):
    docs, benchmark = leaky
    result = measure_contamination(
        build_temp_index(documents(spark, docs)), items(spark, benchmark)
    )
    assert values(result, COUNT_COLUMNS) == compute_reference_counts(docs, benchmark)


def test_drops_only_contaminated_rows(spark, leaky):
    docs, benchmark = leaky
    clean_df = drop_contaminated(documents(spark, docs), items(spark, benchmark))
    assert values(clean_df, "doc_id") == [
        row[:1] for row in compute_reference_counts(*leaky) if not row[-1]
    ]
    assert_preserves_extra_columns(clean_df)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_across_appended_segments_and_multiple_item_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)

    def make_rows(count: int, max_words: int) -> list[tuple]:
        lengths = [rng.randint(0, max_words) for _ in range(count)]
        return [
            (n, " ".join(rng.choices("aaabbcde", k=k))) for n, k in enumerate(lengths)
        ]

    docs = make_rows(30, 40)
    benchmark = make_rows(12, 7)
    index = PositionalIndex(spark, str(tmp_path))
    for batch in (docs[:20], docs[20:]):
        index.add(documents(spark, batch), segment_bytes=200)
    expected = [
        (doc_id, item_id, offset, start, end, end - start == len(ngram))
        for doc_id, text in docs
        for item_id, item_text in benchmark
        for offset, ngram in enumerate(extract_ngrams(item_text, 4))
        for start, end in find_minimal_spans(tokenize_words(text), ngram, slop)
    ]
    matches_df = index.search(
        items(spark, benchmark), window=4, slop=slop, block_bytes=60
    )
    assert values(matches_df, "key.doc_id", "* EXCEPT (key)") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("docs", "benchmark"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_tables(spark, docs, benchmark):
    result = measure_contamination(
        build_temp_index(documents(spark, docs)), items(spark, benchmark)
    )
    assert values(result, COUNT_COLUMNS) == compute_reference_counts(docs, benchmark)


def test_postings_pack_unpack_round_trip():
    positions = np.array([0, 127, 128, 2**14, 2**31, 5, 2**21, 2**28])
    lengths = np.array([5, 1, 2])
    unpacked = unpack_lists(pack_lists(positions, lengths))
    assert [part.tolist() for part in unpacked] == [
        positions.tolist(),
        lengths.tolist(),
    ]
