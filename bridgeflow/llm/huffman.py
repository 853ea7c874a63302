"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from typing import Self

import numpy as np

# A code must fit in a 32-bit word regardless of its bit offset within the first byte.
MAX_CODE_LENGTH = 24


class HuffmanCode:
    """A canonical Huffman code where symbol `n` uses `lengths[n]` bits (0 means it has no code).

    Codes are ordered by length and then by symbol, so only the lengths need to be stored.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self.width = int(self.lengths.max(initial=1))
        symbols = np.flatnonzero(self.lengths)
        self._symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        # Each code covers all `width`-bit patterns that have it as a prefix.
        self._spans = 1 << (self.width - self.lengths[self._symbols].astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal code for the symbol frequencies in `counts`, limited to `max_bits`.

        Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Frequency ties are broken
        by giving the smaller symbol the longer code.
        """
        symbols = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
            raise ValueError(
                f"cannot code {len(symbols)} symbols in up to {max_bits} bits"
            )
        symbols = symbols[np.argsort(counts[symbols], kind="stable")]
        weights = counts[symbols]
        merged = counts[:0]
        levels = []
        for _ in range(max_bits):
            combined = np.concatenate([weights, merged[:-1:2] + merged[1::2]])
            order = np.argsort(combined, kind="stable")
            merged = combined[order]
            levels.append(order < len(symbols))

        lengths = np.zeros(len(counts), np.uint8)
        num_items = max(2 * len(symbols) - 2, len(symbols))
        for is_symbol in reversed(levels):
            num_symbols = is_symbol[:num_items].sum()
            lengths[symbols[:num_symbols]] += 1
            num_items = 2 * (num_items - num_symbols)
        return cls(lengths)

    def encode(self, symbols: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode `symbols`, most significant bit first.

        Returns the payload and its checkpoints: the bit offset of every `interval`-th symbol.
        """
        if not symbols.size:
            return b"", np.empty(0, np.int64)
        left_aligned_codes = np.zeros(len(self.lengths), np.uint64)
        left_aligned_codes[self._symbols] = np.cumsum(self._spans) - self._spans
        left_aligned_codes <<= 64 - self.width

        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Sum codes by the 32-bit word they start in; each sum's low half goes into the next word.
        word_ids = bit_offsets >> 5
        last_in_word = np.append(
            np.flatnonzero(word_ids[1:] != word_ids[:-1]), len(word_ids) - 1
        )
        prefix_sums = np.cumsum(left_aligned_codes.take(symbols) >> (bit_offsets & 31))[
            last_in_word
        ]
        word_sums = np.diff(prefix_sums, prepend=np.uint64(0))
        packed = np.zeros(len(word_sums) + 1, np.uint32)
        packed[:-1] = word_sums >> 32
        packed[1:] |= word_sums.astype(np.uint32)
        num_bytes = (int(bit_offsets[-1]) + int(lengths[-1]) + 7) // 8
        return packed.astype(">u4").tobytes()[:num_bytes], bit_offsets[
            ::interval
        ].astype(np.int64)

    def decode(
        self,
        payload: bytes,
        checkpoints: np.ndarray,
        interval: int,
        start: int,
        stop: int,
    ) -> np.ndarray:
        """Decode the symbols in the index range [`start`, `stop`).

        Checkpoints divide the payload into blocks. Only blocks overlapping the range are decoded,
        in lockstep: one vectorized table lookup gives each block's next symbol and code length.
        """
        first_block = start // interval
        cursors = checkpoints[first_block : -(-stop // interval)].astype(np.int64)
        entries = (self._symbols << 5 | self.lengths[self._symbols]).astype(np.uint32)
        lookup_table = entries.repeat(self._spans)
        padded = payload + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        decoded = np.empty(
            (min(interval, stop - first_block * interval), len(cursors)), np.uint32
        )
        for row in decoded:
            bits = windows.take(cursors >> 3, mode="clip") << (cursors & 7).astype(
                np.uint32
            )
            lookup_table.take(bits >> (32 - self.width), out=row, mode="clip")
            cursors += row & 31
        return (decoded.T.ravel() >> 5)[
            start - first_block * interval : stop - first_block * interval
        ]
