"""Temperature-based data mixing: compute source weights and sample training documents to match.

A source with a fraction p of the tokens gets a weight proportional to p ** exponent. An exponent
of 1 keeps the natural distribution, and 0 weights all sources equally.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, regexp_count

from bridgeflow.llm.rows import attach, row_key
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.operators.running import BucketedOrder, with_preceding_sum
from bridgeflow.sources.scratch import materialize

BLOCK_TOKENS = 1 << 15
# The default target entropy interpolates by this factor from the natural to the uniform entropy.
DEFAULT_FLATTENING = 0.75

_BISECTION_ITERATIONS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """The token `budget` (default: the corpus size) and target `entropy` of the weights, in bits.

    No source is sampled for more than `max_epochs` epochs. This limit takes precedence over the
    entropy target, so an infinite entropy requests the most uniform mixture within the limit.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    `sources` has one row per `source`, with its `documents`, `tokens`, `weight` and token `quota`.
    `draws` has one row per sampled `key` and `epoch`, with its `n_tokens`, its source's `weight`,
    and a `position` between 0 and 1. When sorted by position, any contiguous range of the mixture
    approximately follows the planned weights.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs`, once per draw, with the columns of `draws` added."""
        return attach(docs, row_key("source"), self.draws, "inner")

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs`, once per draw, with no columns added or changed."""
        return attach(docs, row_key("source"), self.draws.select("key"), "inner")


def plan_mixture(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mixture:
    """Compute a weight for each source in `docs` and sample documents to match the weights.

    `token_count` is the document size and defaults to the word count. Each source's documents are
    hashed into blocks of about `block_tokens` tokens. Each epoch reads the blocks in a new
    permutation until the next document would exceed the quota. Draw counts within a source
    therefore differ by at most one, and the result depends only on the rows and the `seed`.

    A null source is treated as its own source. A null text or size counts as zero tokens, and a
    source with no tokens gets zero weight. Long documents are never truncated. Rows with the same
    id, source and text are sampled together. Empty input produces an empty mixture.
    """
    doc_size = regexp_count("text", lit(r"\S+")) if token_count is None else token_count
    keyed_docs = docs.select(
        row_key("source").alias("key"),
        "source",
        greatest(doc_size.cast("long"), lit(0)).alias("n"),
    )
    unique_docs = materialize(
        aggregate(
            keyed_docs,
            ["key", "source"],
            copies="count(*)",
            size="sum(n)",
            n_tokens="max(n)",
        )
    )
    source_keys = ["source", "key.source_hash AS stream"]
    source_totals = materialize(
        aggregate(unique_docs, source_keys, documents="sum(copies)", tokens="sum(size)")
    )
    exponent, sources = _compute_source_weights(source_totals, target)
    draws = materialize(_sample_documents(unique_docs, sources, block_tokens, seed))
    return Mixture(exponent, sources.drop("stream"), draws)


def choose_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Find the exponent that meets `target`, given positive source `sizes` and their `counts`."""
    total_tokens = sizes @ counts
    budget = total_tokens if target.budget is None else target.budget
    if not 0 <= budget <= target.max_epochs * total_tokens:
        raise ValueError(
            f"{target.max_epochs} epochs of {total_tokens:.0f} tokens cannot give {budget}"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def compute_entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent))) @ counts
        )

    def compute_max_epochs(exponent: float) -> float:
        return (budget * compute_weights(exponent) / sizes).max()

    target_entropy = target.entropy
    if target_entropy is None:
        target_entropy = compute_entropy(1) + DEFAULT_FLATTENING * (
            compute_entropy(0) - compute_entropy(1)
        )
    entropy_bound = _bisect(
        lambda exponent: compute_entropy(exponent) >= target_entropy - _TOLERANCE,
        0.0,
        1.0,
    )
    epoch_bound = _bisect(
        lambda exponent: compute_max_epochs(exponent) <= target.max_epochs, 1.0, 0.0
    )
    return max(entropy_bound, epoch_bound)


def _bisect(predicate: Callable[[float], bool], start: float, limit: float) -> float:
    """Return the value closest to `limit` that satisfies a monotone predicate, else `start`."""
    if predicate(limit):
        return limit
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (start + limit) / 2
        start, limit = (midpoint, limit) if predicate(midpoint) else (start, midpoint)
    return start


def _compute_source_weights(
    source_totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    """Return the exponent and `source_totals` with each source's weight and quota added.

    Only a histogram of source sizes is collected to the driver. With n tokens in total there are
    fewer than sqrt(2n) distinct sizes, regardless of the number of sources.
    """
    histogram = aggregate(
        source_totals.filter("tokens > 0"), ["tokens"], sources="count(*)"
    ).toArrow()
    if not histogram.num_rows:
        return 1.0, source_totals.selectExpr("*", "0D AS weight", "0L AS quota")
    sizes, counts = (
        c.to_numpy().astype(float) for c in histogram.sort_by("tokens").columns
    )
    exponent = choose_exponent(sizes, counts, target)
    budget = int(sizes @ counts) if target.budget is None else target.budget
    weight_sql = (
        f"if(tokens > 0, pow(tokens, {exponent}D) / {sizes**exponent @ counts}D, 0)"
    )
    quota_sql = f"bigint(round({budget} * {weight_sql}))"
    return exponent, source_totals.selectExpr(
        "*", f"{weight_sql} AS weight", f"{quota_sql} AS quota"
    )


def _sample_documents(
    unique_docs: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Sample documents from each source's token stream, up to its quota.

    A document's stream offset is its block's offset plus its offset within the block. Documents
    are sorted only within a block, and block offsets come from a bucketed running sum, so this
    scales to sources of any size.
    """
    # Include the document count so that zero-token documents cannot create oversized blocks.
    num_blocks_sql = f"(tokens + documents) DIV {block_tokens} + 1 AS blocks"
    streams = broadcast_if_small(
        sources.filter("quota > 0").selectExpr(
            "stream", "tokens", "weight", "quota", num_blocks_sql
        )
    )
    docs_with_block = (
        unique_docs.selectExpr("key", "key.source_hash AS stream", "size", "n_tokens")
        .join(streams, "stream")
        .selectExpr("*", f"pmod(xxhash64({seed}, key), blocks) AS block")
    )
    epoch_blocks = (
        aggregate(
            docs_with_block, ["stream", "block", "tokens", "quota"], size="sum(size)"
        )
        .selectExpr("*", "explode(sequence(0, int((quota - 1) DIV tokens))) AS epoch")
        .selectExpr("*", f"xxhash64({seed}, stream, epoch, block) AS turn")
    )
    permutation = BucketedOrder(["turn", "block"], bucket="shiftright(turn, 54)")
    block_offsets = with_preceding_sum(
        epoch_blocks, ["stream", "epoch"], permutation, "size"
    ).selectExpr("stream", "block", "epoch", "epoch * tokens + before AS block_start")
    block_window = f"PARTITION BY stream, block ORDER BY xxhash64(key, {seed}), key"
    midpoint_sql = "(block_start + reached - size / 2)"
    return (
        docs_with_block.selectExpr("*", f"sum(size) OVER ({block_window}) AS reached")
        .join(block_offsets, ["stream", "block"])
        .filter("block_start + reached <= quota")
        .selectExpr(
            "key", "epoch", "n_tokens", "weight", f"{midpoint_sql} / quota AS position"
        )
    )
