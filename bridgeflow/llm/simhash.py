"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from bridgeflow.graphs.components import connected_components
from bridgeflow.llm.arrays import (
    WHITE_SPACE,
    lengths_to_offsets,
    flatten_bytes,
    apply_in_chunks,
    concat_ranges,
    split_words,
)
from bridgeflow.llm.hamming import BITS, find_near_duplicate_links
from bridgeflow.llm.rows import (
    filter_by_row_keys,
    deduplicate_by_key,
    row_key,
    use_small_batches,
    exclude_row_keys,
)
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import lookup_join
from bridgeflow.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches Spark's xxhash64 seed, so shingle hashes can be reproduced in SQL.
_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `component_size` for each row.

    Fingerprints within a Hamming distance of `max_distance` are linked, and each connected
    component is identified by its smallest `doc_id`.

    Null, empty or blank text has fingerprint zero, and long texts are not truncated. Duplicate rows
    each produce an output row. `component_id` is null only if all IDs in the component are null.
    Empty input gives empty output, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with ties broken by row hash.
    """

    def find_duplicate_keys() -> DataFrame:
        members = _assign_components(docs, shingle_words, max_distance).filter(
            "component_size > 1"
        )
        key_counts = aggregate(
            members, ["key", "key = keeper AS stays"], rows="count(*)"
        )
        return key_counts.filter("NOT stays OR rows > 1")

    duplicate_keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    unique_df = exclude_row_keys(docs, duplicate_keys.select("key"))
    tied_keys = duplicate_keys.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_df
    return unique_df.union(
        deduplicate_by_key(filter_by_row_keys(docs, tied_keys), row_key())
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text` by a bitwise majority vote over its shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle is `shingle_words`
    consecutive words (or all words of a shorter text), joined by spaces and hashed with XXH64.
    Repeated shingles count once per occurrence.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            partial(_compute_fingerprints, shingle_words=shingle_words), texts
        )

    return simhash(coalesce(text, lit("")))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, fingerprint, component size and canonical key (`keeper`).

    Fingerprints are deduplicated before the similarity search, so duplicates add no search cost.
    """
    use_small_batches(docs)
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialize(docs.select(row_key().alias("key"), fingerprint_col))
    min_key = "min(struct(key.doc_id IS NULL AS nameless, key))"
    vertices = materialize(
        aggregate(hashed_df, ["fingerprint"], first=min_key, size="count(*)")
    )

    components = connected_components(
        materialize(find_near_duplicate_links(vertices, max_distance))
    )
    labeled_df = materialize(
        vertices.join(
            components.toDF("fingerprint", "root"), "fingerprint", "left"
        ).selectExpr(
            "fingerprint", "first", "size", "coalesce(root, fingerprint) AS root"
        )
    )
    groups = aggregate(
        labeled_df, ["root"], keeper="min(first).key", component_size="sum(size)"
    )
    lookup_df = lookup_join(
        labeled_df.select("fingerprint", "root"), groups, ["root"]
    ).drop("root")
    return lookup_join(hashed_df, lookup_df, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    majority_bits = np.zeros(len(starts), np.uint64)
    for bit in range(BITS // 2):
        # Count one bit position from each 32-bit half in a single sum.
        votes = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, starts)
        majority_bits |= (2 * (votes & 0xFFFF_FFFF) > counts[non_empty]).astype(
            np.uint64
        ) << bit
        majority_bits |= (2 * (votes >> 32) > counts[non_empty]).astype(np.uint64) << (
            bit + 32
        )
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[non_empty] = majority_bits
    return pa.array(fingerprints.view(np.int64))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of `texts` and the shingle count per text."""
    words, lengths = split_words(texts, WHITE_SPACE)
    empty, space = (pa.scalar(value, words.type) for value in (b"", b" "))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(words, empty, space))
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    spans = map(
        slice, offsets[starts].data, (offsets[starts + widths.repeat(counts)] - 1).data
    )
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    return np.fromiter(hashes, np.uint64, len(starts)), counts
