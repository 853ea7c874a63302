"""Flat array representations of strings and ragged lists for vectorized batch processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Its working memory is roughly 20 times this size.
CHUNK_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Safe as a sentinel because this byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into index ranges that each sum to less than `limit`, excluding their last item."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary `values`, which must be non-null."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `values` between consecutive `offsets`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of the ASCII-lowercased words in `texts` and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + bytes([_SEPARATOR_BYTE]) * len(separators),
    )
    translated = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(translated, np.uint8) != _SEPARATOR_BYTE
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(
        translated.translate(None, bytes([_SEPARATOR_BYTE])), np.uint8
    )
    return binary_array(word_bytes, lengths_to_offsets(ends - starts)), np.diff(
        starts.searchsorted(offsets)
    )


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to `texts` in chunks of about `CHUNK_BYTES` and concatenate the results."""
    chunks = list(runs(pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES)) or [(0, 0)]
    return pa.concat_arrays([func(texts[start:stop]) for start, stop in chunks])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` of `column` data, preserving order."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        # Add per-row overhead, since a row uses memory even when its value is empty.
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    offsets.searchsorted(offsets[start] + target_bytes - buffered_bytes)
                ),
                len(batch),
            )
            buffered.append(batch[start:stop])
            buffered_bytes += offsets[stop] - offsets[start]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            start = stop
    if buffered:
        yield pa.concat_batches(buffered)
