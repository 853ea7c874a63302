"""Posting lists with variable-byte delta encoding and batched intersection for phrase search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bridgeflow.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    runs,
)

# Number of candidate positions to evaluate per batch.
_MAX_CANDIDATES = 1 << 20
_POSITION_MASK = (1 << 32) - 1


def pack_lists(positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode concatenated posting lists, each ascending and non-empty, as one binary value each.

    Deltas are stored as varints: seven bits per byte, least significant first, with the high bit
    as the continuation flag.
    """
    list_offsets = lengths_to_offsets(lengths)
    deltas = np.diff(positions, prepend=0)
    deltas[list_offsets[:-1]] = positions[list_offsets[:-1]]
    byte_widths = np.ones(len(deltas), np.uint8)
    for bits in range(7, 32, 7):
        byte_widths += deltas >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    write_offsets = byte_offsets[:-1]
    while deltas.size:
        has_more = deltas > 127
        packed[write_offsets] = (deltas.astype(np.uint8) & 127) | (
            has_more.view(np.uint8) << 7
        )
        deltas = deltas[has_more] >> 7
        write_offsets = write_offsets[has_more] + 1
    return binary_array(packed, byte_offsets[list_offsets]).cast(pa.binary())


def unpack_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_lists` into positions and list lengths."""
    packed, byte_offsets = flatten_bytes(values)
    varint_ends = np.flatnonzero(packed < 128)
    byte_widths = np.diff(varint_ends, prepend=-1)
    deltas = packed[varint_ends].astype(np.int64)
    for i in range(1, byte_widths.max(initial=0)):
        pending_idx = np.flatnonzero(byte_widths > i)
        deltas[pending_idx] = (deltas[pending_idx] << 7) | (
            packed[varint_ends[pending_idx] - i] & 127
        )
    list_offsets = varint_ends.searchsorted(byte_offsets)
    prefix_sums = lengths_to_offsets(deltas)
    lengths = np.diff(list_offsets)
    return prefix_sums[1:] - prefix_sums[list_offsets[:-1]].repeat(lengths), lengths


class PostingLists:
    """Decoded posting lists, with term ids assigned in input order."""

    def __init__(self, packed: pa.Array | pa.ChunkedArray):
        self._positions, self._lengths = unpack_lists(packed)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        # Pack (term id, position) into a sorted key so that one binary search covers all lists.
        keys = (np.arange(len(self._lengths)) << 32).repeat(
            self._lengths
        ) | self._positions
        self._keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])

    def matches(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield arrays with one (phrase index, first position, last position) row per match.

        `phrases` has one row of term ids per phrase. A match is a minimal span that contains the
        terms in order, with at most `slop` intervening words.
        """
        rarest_first = np.argsort(self._lengths[phrases], axis=1, kind="stable")
        rarest_terms = np.take_along_axis(phrases, rarest_first[:, :1], axis=1).ravel()
        for start, stop in runs(self._lengths[rarest_terms], _MAX_CANDIDATES):
            terms = rarest_terms[start:stop]
            phrase_idx = np.arange(start, stop).repeat(self._lengths[terms])
            anchors = self._positions[
                concat_ranges(self._starts[terms], self._lengths[terms])
            ]
            for offsets in rarest_first.T[1:]:
                relative_offsets = offsets[phrase_idx] - rarest_first[phrase_idx, 0]
                min_positions = (
                    anchors + relative_offsets - slop * (relative_offsets < 0)
                )
                in_range = (
                    self._next(phrases[phrase_idx, offsets[phrase_idx]], min_positions)
                    <= min_positions + slop
                )
                phrase_idx = phrase_idx[in_range]
                anchors = anchors[in_range]
            first, last = self._tightest(
                phrases, phrase_idx, anchors, rarest_first[phrase_idx, 0]
            )
            is_match = (
                (first >= 0)
                & (last < _POSITION_MASK)
                & (last - first < phrases.shape[1] + slop)
            )
            yield np.unique(
                np.column_stack([phrase_idx, first, last])[is_match], axis=0
            )

    def _tightest(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        anchors: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last positions of the minimal span for each anchor.

        Scans backward from the anchor to the first term, forward to the last, then backward again.
        """
        width = phrases.shape[1]
        start = anchors
        for i in reversed(range(width - 1)):
            start = np.where(
                i < anchor_offsets,
                self._previous(phrases[phrase_idx, i], start - 1),
                start,
            )
        last = start
        for i in range(1, width):
            last = self._next(phrases[phrase_idx, i], last + 1)
        first = last
        for i in reversed(range(width - 1)):
            first = self._previous(phrases[phrase_idx, i], first - 1)
        return np.where(start < 0, -1, first), last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, else `_POSITION_MASK`."""
        next_keys = self._keys[
            self._keys.searchsorted((terms << 32) + positions.clip(0, _POSITION_MASK))
        ]
        return np.minimum(next_keys - (terms << 32), _POSITION_MASK)

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before its position, else -1."""
        previous_keys = self._keys[
            self._keys.searchsorted((terms << 32) + positions, "right") - 1
        ]
        return np.maximum(previous_keys - (terms << 32), -1)
