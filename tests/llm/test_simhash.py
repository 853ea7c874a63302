"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from bridgeflow.llm import queries
from bridgeflow.llm.hamming import find_near_duplicate_links
from bridgeflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes: set, links: list[tuple]) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in links:
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    return components


def find_near_duplicate_pairs(fingerprints: set[int], radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def compute_reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], compute_reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    result = []
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp]
        ]
        min_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        result.append((doc_id, f"{fp:016x}", min_id, len(ids)))
    return sorted(result, key=repr)


def make_near_duplicates(count: int) -> list[tuple]:
    words = generate_text(1, 600).split()
    return [
        (n, " ".join([*words[: 9 * n], "changed", *words[9 * n + 1 :]]))
        for n in range(count)
    ]


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    folder = data_dir / "sf0.001"
    rows = spark.read.parquet(str(folder / "documents.parquet")).collect()
    assert values(
        queries.near_duplicates(spark, str(folder)), "*"
    ) == compute_reference_groups(rows)


def test_groups_match_reference_on_near_duplicates_short_texts_and_edge_cases(spark):
    short_rows = [(100 + n, generate_text(7, n)) for n in range(1, 7)]
    rows = [*make_near_duplicates(40), *short_rows, *make_edge_case_rows()]
    assert values(
        near_duplicate_groups(documents(spark, rows)), "*"
    ) == compute_reference_groups(rows)


@pytest.mark.parametrize(
    ("radius", "bucket_variants"), [(0, 100), (3, 10**6), (4, 20_000)]
)
def test_link_components_match_reference_on_dense_clusters(
    spark, radius, bucket_variants
):
    rng, fingerprints = random.Random(radius), {0, 2**63, 2**64 - 1}
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    links = values(find_near_duplicate_links(df, radius, bucket_variants), "*")
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*make_near_duplicates(10), *make_edge_case_rows()]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    expected = {
        (min_id, fp)
        for doc_id, fp, min_id, _ in compute_reference_groups(rows)
        if doc_id == min_id
    }
    actual = [
        (doc_id, f"{compute_reference_fingerprint(text):016x}")
        for doc_id, text in values(deduplicated, "doc_id", "text")
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_preserves_extra_columns(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
