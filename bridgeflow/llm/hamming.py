"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Two fingerprints are within a given radius exactly when their Hamming balls of half that radius
intersect. Each fingerprint therefore emits every variant in its ball, and a shuffle brings equal
variants together.

A ball of radius 2 has 2,081 variants. Variants are partitioned by their lowest bits, the `prefix`.
All variants of a fingerprint that share a prefix are shuffled as a single (prefix, fingerprint)
candidate row and expanded by the receiving task. Prefixes are extended until every bucket fits in
memory.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bridgeflow.graphs.components import contract_to_stars
from bridgeflow.llm.expressions import complex_literal
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.sources.scratch import materialize

BITS = 64
MAX_RADIUS = 6
MAX_BUCKET_VARIANTS = 2_000_000

_MIN_PREFIX_BITS = 10
_SPLIT_BITS = 12


def find_near_duplicate_links(
    fingerprints: DataFrame, radius: int, max_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return (`node`, `parent`) links that connect fingerprints within Hamming distance `radius`.

    The links have the same connected components as the full set of matching pairs. `fingerprints`
    must be materialized and have distinct values in its `fingerprint` column.

    Large near-duplicate clusters cause skew. Buckets with more than `max_variants` variants are
    split on additional bits until they fit, so no variant is dropped and no single task has to
    hold a whole cluster.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}, not {radius}")
    max_flips = (radius + 1) // 2
    num_buckets = (
        2 * fingerprints.count() * _hamming_ball_size(BITS, max_flips) // max_variants
    )
    bits = min(max(num_buckets.bit_length(), _MIN_PREFIX_BITS), BITS)
    candidates = _extend_prefixes(
        fingerprints.selectExpr("0L AS prefix", "fingerprint"), 0, bits, max_flips
    )

    links = []
    while (
        oversized := _find_oversized_prefixes(candidates, bits, max_flips, max_variants)
    ) is not None:
        links.append(
            _link_collisions(candidates.join(oversized, "prefix", "anti"), bits, radius)
        )
        skewed = materialize(candidates.join(oversized, "prefix", "semi"))
        next_bits = min(bits + _SPLIT_BITS, BITS)
        candidates = _extend_prefixes(skewed, bits, next_bits, max_flips)
        bits = next_bits
    return union_all([*links, _link_collisions(candidates, bits, radius)]).distinct()


def _hamming_ball_size(bits: int, max_flips: int) -> int:
    return sum(math.comb(bits, count) for count in range(max_flips + 1))


def _flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most `max_flips` bits set in the bit range [`low`, `high`)."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64)


def _bit_range_mask(low: int, high: int) -> str:
    return f"{np.uint64((1 << high) - (1 << low)).astype(np.int64)}L"


def _prefix_distance(bits: int) -> str:
    """Build SQL for the Hamming distance between a row's prefix and its fingerprint's low bits."""
    return f"bit_count((fingerprint & {_bit_range_mask(0, bits)}) ^ prefix)"


def _extend_prefixes(
    candidates: DataFrame, low: int, high: int, max_flips: int
) -> DataFrame:
    """Extend prefixes from `low` to `high` bits, emitting one row per extended prefix."""
    masks = [
        _flip_masks(low, high, max_flips - n).view(np.int64).tolist()
        for n in range(max_flips + 1)
    ]
    flips_expr = f"explode({complex_literal(masks, 'array<array<bigint>>')}[{_prefix_distance(low)}]) AS flips"
    return candidates.selectExpr("*", flips_expr).selectExpr(
        f"prefix | ((fingerprint & {_bit_range_mask(low, high)}) ^ flips) AS prefix",
        "fingerprint",
    )


def _find_oversized_prefixes(
    candidates: DataFrame, bits: int, max_flips: int, limit: int
) -> DataFrame | None:
    """Return the prefixes with more than `limit` variants, or None if there are none.

    Full-length prefixes are not checked, as their buckets are bounded by the Hamming ball size.
    """
    if bits == BITS:
        return None
    sizes = ", ".join(
        str(_hamming_ball_size(BITS - bits, max_flips - n))
        for n in range(max_flips + 1)
    )
    buckets = aggregate(
        candidates,
        ["prefix"],
        variants=f"sum(array({sizes})[{_prefix_distance(bits)}])",
    )
    oversized = materialize(buckets.filter(f"variants > {limit}").select("prefix"))
    return None if oversized.isEmpty() else broadcast_if_small(oversized)


def _link_collisions(candidates: DataFrame, bits: int, radius: int) -> DataFrame:
    max_flips = (radius + 1) // 2
    masks = [
        _flip_masks(bits, BITS, max_flips - prefix_flips)
        for prefix_flips in range(max_flips + 1)
    ]
    expand = partial(
        _expand_variants, prefix_mask=np.uint64((1 << bits) - 1), masks=masks
    )

    def link_bucket(bucket: pa.Table) -> pa.Table:
        node, parent = _find_verified_pairs(*expand(bucket), radius)
        pairs = pa.table({"node": node.view(np.int64), "parent": parent.view(np.int64)})
        return pa.Table.from_batches([contract_to_stars(pairs)])

    return candidates.groupBy("prefix").applyInArrow(
        link_bucket, "node long, parent long"
    )


def _expand_variants(
    bucket: pa.Table, prefix_mask: np.uint64, masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a bucket's rows into parallel arrays of variants and their source fingerprints."""
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    base_variants = (fingerprints & ~prefix_mask) | bucket["prefix"].to_numpy().view(
        np.uint64
    )
    prefix_flips = np.bitwise_count(base_variants ^ fingerprints)
    variants = [
        (base_variants[prefix_flips == n, None] ^ suffix_masks).ravel()
        for n, suffix_masks in enumerate(masks)
    ]
    sources = [
        fingerprints[prefix_flips == n].repeat(len(suffix_masks))
        for n, suffix_masks in enumerate(masks)
    ]
    return np.concatenate(variants), np.concatenate(sources)


def _find_verified_pairs(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each source of a shared variant with the variant's nearest source, if within `radius`.

    If two sources' distances to the variant sum to at most `radius`, both are within `radius` of
    the nearest source, so these pairs give the same connectivity as an all-pairs comparison.
    """
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    if not duplicates.size:
        return duplicates, duplicates
    is_duplicate = pc.is_in(pa.array(variants), pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )
    variants = variants[is_duplicate]
    sources = sources[is_duplicate]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[variants.searchsorted(variants)]
    is_match = (sources != nearest) & (np.bitwise_count(sources ^ nearest) <= radius)
    return sources[is_match], nearest[is_match]
