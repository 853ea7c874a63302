"""A distributed positional inverted index, with phrase and proximity search.

The corpus is split into segments of a few megabytes. Each segment numbers its words consecutively
and has one row per `term`, with its positions packed in `postings`. The row for the empty term
holds the segment's `directory`: the key and word count of each document. Posting lists are bounded
by the segment size, so frequent terms cause no skew, and new segments are simply appended.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from bridgeflow.llm.arrays import (
    NOT_ALPHANUMERIC,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    split_words,
)
from bridgeflow.llm.postings import PostingLists, pack_lists, unpack_lists
from bridgeflow.llm.rows import row_key, use_small_batches
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.sources.scratch import materialize

SEGMENT_BYTES = 6 << 20
QUERY_BLOCK_BYTES = 2 << 20
WINDOW_WORDS = 10


class PositionalIndex:
    """A positional inverted index stored as a Parquet table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> None:
        """Index every word of `docs`, without a shuffle.

        Null text is treated as empty. A text longer than `segment_bytes` is indexed in full, in an
        oversized segment. Null and duplicate ids are allowed, and other columns are ignored.
        """
        _build_segments(docs, row_key(), segment_bytes).write.parquet(
            self.path, mode="append"
        )

    def documents(self) -> DataFrame:
        """Return the `key` and `n_words` of every indexed row."""
        directories = self.spark.read.parquet(self.path).select("directory")
        return directories.selectExpr("inline(directory)")

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of `window` consecutive words from query `items` (item_id, text).

        An item shorter than `window` forms a single window, and a null or empty item has none. A
        match may contain up to `slop` intervening words. Each match has the document `key`, the
        `item_id`, the window's `item_start`, the document word offsets `start` (inclusive) and
        `end` (exclusive), and an `exact` flag. Duplicate rows produce duplicate matches.

        The items are indexed like the corpus, in blocks of `block_bytes`. A task receives the
        posting lists shared by one segment and one block, and intersects them rarest term first.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "the window needs at least one word, and the slop cannot be negative"
            )
        items = items.select("item_id", "text")
        (total_bytes,) = items.selectExpr(
            "coalesce(sum(octet_length(text)), 0)"
        ).first()
        repartitioned_items = items.repartition(total_bytes // block_bytes + 1)
        query_blocks = _build_segments(repartitioned_items, col("item_id"), block_bytes)
        query_blocks = materialize(query_blocks).toDF(
            "block", "term", "item_postings", "item_directory"
        )
        index_df = self.spark.read.parquet(self.path)

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _find_matches(pa.Table.from_batches(list(batches)), window, slop)

        schema = f"""
            key {index_df.schema["directory"].dataType.elementType["key"].dataType.simpleString()},
            item_id {items.schema["item_id"].dataType.simpleString()},
            item_start long, start long, end long, exact boolean
        """
        shared_terms = index_df.join(broadcast_if_small(query_blocks), "term")
        return shared_terms.groupBy("segment", "block").applyInArrow(
            search_segment, schema
        )


def _build_segments(texts: DataFrame, key: Column, segment_bytes: int) -> DataFrame:
    use_small_batches(texts)
    keyed_texts = texts.select(
        key.alias("key"), coalesce("text", lit("")).alias("text")
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _build_inverted_index, rebatch_by_size(batches, "text", segment_bytes)
        )

    entry_type = f"struct<key: {keyed_texts.schema['key'].dataType.simpleString()}, n_words: bigint>"
    return keyed_texts.mapInArrow(
        index_batches,
        f"segment long, term binary, postings binary, directory array<{entry_type}>",
    )


def _build_inverted_index(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Build the index rows for one segment, starting with its directory row.

    The segment id is random to avoid collisions between jobs. Segments are persisted before their
    ids are referenced, so a retried task can safely generate a different id.
    """
    words, word_counts = split_words(texts["text"], NOT_ALPHANUMERIC)
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    term_position_keys = np.sort(
        (term_ids.astype(np.int64) << 32) | np.arange(len(term_ids))
    )
    postings = pack_lists(term_position_keys & 0xFFFF_FFFF, np.bincount(term_ids))

    entries = pa.StructArray.from_arrays(
        [texts["key"], pa.array(word_counts)], ["key", "n_words"]
    )
    offsets = np.full(len(postings) + 2, len(entries), np.int32)
    offsets[0] = 0
    empty_value = pa.array([b""])
    return pa.record_batch(
        {
            "segment": np.full(len(postings) + 1, uuid.uuid4().int % (1 << 62)),
            "term": pa.concat_arrays(
                [empty_value, encoded.dictionary.cast(pa.binary())]
            ),
            "postings": pa.concat_arrays([empty_value, postings]),
            "directory": pa.ListArray.from_arrays(offsets, entries),
        }
    )


def _find_matches(
    shared_terms: pa.Table, window: int, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches of one query block in one segment, given their rows joined on term."""
    doc_keys, doc_offsets = _read_directory(shared_terms["directory"])
    item_ids, item_offsets = _read_directory(shared_terms["item_directory"])
    posting_lists = PostingLists(shared_terms["postings"])

    # Encode the items as term ids; -1 marks a word that is missing from the segment.
    item_terms = np.full(item_offsets[-1], -1)
    positions, counts = unpack_lists(shared_terms["item_postings"])
    item_terms[positions] = np.arange(len(counts)).repeat(counts)
    missing_prefix_sum = lengths_to_offsets(item_terms < 0)

    item_lengths = np.diff(item_offsets)
    widths = np.minimum(item_lengths, window)
    for width in np.unique(widths[widths > 0]):
        width_mask = widths == width
        starts = concat_ranges(
            item_offsets[:-1][width_mask], item_lengths[width_mask] - width + 1
        )
        starts = starts[
            missing_prefix_sum[starts + width] == missing_prefix_sum[starts]
        ]
        for matches in posting_lists.matches(
            item_terms[starts[:, None] + np.arange(width)], slop
        ):
            doc_idx = doc_offsets.searchsorted(matches[:, 1], "right") - 1
            within_doc = matches[:, 2] < doc_offsets[doc_idx + 1]
            (phrase_idx, first, last), doc_idx = (
                matches[within_doc].T,
                doc_idx[within_doc],
            )
            item_idx = item_offsets.searchsorted(starts[phrase_idx], "right") - 1
            yield pa.record_batch(
                {
                    "key": doc_keys.take(doc_idx),
                    "item_id": item_ids.take(item_idx),
                    "item_start": starts[phrase_idx] - item_offsets[item_idx],
                    "start": first - doc_offsets[doc_idx],
                    "end": last + 1 - doc_offsets[doc_idx],
                    "exact": last + 1 - first == width,
                }
            )


def _read_directory(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a segment's document keys and the word offsets of the document boundaries."""
    entries = pc.list_flatten(column).combine_chunks()
    return entries.field("key"), lengths_to_offsets(entries.field("n_words").to_numpy())
