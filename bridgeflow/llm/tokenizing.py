"""Text tokenization with the `tokenizers` library."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from bridgeflow.llm.arrays import (
    WHITE_SPACE,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    apply_in_chunks,
)
from bridgeflow.llm.rows import use_small_batches, sanitize_text

# Token IDs are packed into a binary value, which Spark transfers much faster than a numeric array.
UINT16_ID_DTYPE = "<u2"
UINT32_ID_DTYPE = "<u4"

# Memory budget per Python worker for caching the token IDs of text pieces.
CACHE_BYTES = 48 << 20

_PIECES_PER_CALL = 512
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = b".,;:!?#$%&*"


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_id: int | None = None
) -> DataFrame:
    """Add an `ids` column with each text's token IDs, followed by `eos_id` if given.

    IDs are packed as integers of the result's `id_type`. No other special tokens are added. Null
    text is treated as empty, and long texts are never truncated. The tokenizer file is broadcast,
    so executors do not need a local copy. An existing `ids` column is overwritten.
    """
    use_small_batches(docs)
    definition = Path(tokenizer_file).read_text("utf-8")
    suffix_ids = [] if eos_id is None else [eos_id]
    max_id = max([*Tokenizer.from_str(definition).get_vocab().values(), *suffix_ids])
    dtype = (
        UINT16_ID_DTYPE if max_id <= np.iinfo(UINT16_ID_DTYPE).max else UINT32_ID_DTYPE
    )
    # A broadcast value lives as long as its Python worker, so later tasks reuse the cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        if "encoder" not in worker_state.value:
            # Each task has one core, and every extra thread would allocate its own heap.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["encoder"] = TextEncoder(
                worker_state.value["definition"], dtype
            )
        return apply_in_chunks(worker_state.value["encoder"].encode, texts)

    ids = concat(encode(sanitize_text()), lit(np.array(suffix_ids, dtype).tobytes()))
    return docs.drop("ids").select("*", ids.alias("ids", metadata={"id_type": dtype}))


def id_type(tokens: DataFrame) -> np.dtype:
    """Read the dtype for unpacking `ids` with `numpy.frombuffer` from the column's metadata."""
    return np.dtype(tokens.schema["ids"].metadata.get("id_type", UINT32_ID_DTYPE))


class TextEncoder:
    """A tokenizer wrapper that caches the token IDs of repeated words without changing the output.

    Byte-level BPE never merges across pre-tokenizer boundaries. Texts are therefore split into
    pieces wherever the pre-tokenizer regex is guaranteed to split, and only uncached pieces are
    encoded. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(
        self,
        definition: str,
        dtype: str = UINT32_ID_DTYPE,
        memo_bytes: int = CACHE_BYTES,
    ):
        self._packing = dtype
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._by_pieces = _is_plain_byte_level_bpe(config)
        self._memo_bytes = memo_bytes
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # Whitespace before an added token ends its text segment, so the regex does not split it.
        ambiguous = _UNICODE_SPACE_LEAD_BYTES + bytes(
            token[0] for token in added_tokens
        )
        self._opens_visible = _byte_mask_table(
            bytes(range(0x21, 0x100)).translate(None, ambiguous)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        if not self._by_pieces:
            return binary_array(*self._tokenized(texts.to_pylist())).cast(pa.binary())
        data, bounds = flatten_bytes(texts)
        split_offsets = self._cuts(data, bounds)
        pieces = binary_array(data, split_offsets).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return binary_array(ids, offsets[split_offsets.searchsorted(bounds)]).cast(
            pa.binary()
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and context-independent regex splits."""
        raw = data.tobytes()

        def byte_mask(table: bytes) -> np.ndarray:
            return np.frombuffer(raw.translate(table), bool)

        is_whitespace = byte_mask(_byte_mask_table(WHITE_SPACE))
        is_alnum = byte_mask(
            _byte_mask_table(bytes(b for b in range(128) if chr(b).isalnum()))
        )
        # The last byte of a whitespace run is its own piece, except a space joins the next word.
        is_last_whitespace = is_whitespace[:-1] & byte_mask(self._opens_visible)[1:]
        is_last_whitespace[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = is_alnum[:-1] & byte_mask(_byte_mask_table(_PUNCTUATION))[1:]
        split_mask[1:-1] |= is_last_whitespace & (data[:-1] != ord(" "))
        split_mask[:-2] |= is_last_whitespace
        split_mask[bounds] = True
        return np.flatnonzero(split_mask)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token IDs for distinct `pieces`, tokenizing only cache misses."""
        if self._pieces.nbytes + self._piece_ids.nbytes > self._memo_bytes:
            # Frequent pieces tend to appear early, so evict the newer half of the cache.
            half = len(self._pieces) // 2
            self._pieces, self._piece_ids = self._pieces[:half], self._piece_ids[:half]
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = pieces.take(misses)
        self._pieces, self._piece_ids = (
            pa.concat_arrays([self._pieces, uncached_pieces]),
            pa.concat_arrays([self._piece_ids, self._encoded(uncached_pieces)]),
        )
        return self._piece_ids.take(cache_indices)

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """Tokenize `pieces` in batches, using token byte lengths to recover piece boundaries."""
        words = pieces.cast(pa.large_string()).to_pylist()
        batches = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids, _ = self._tokenized(batches, is_pretokenized=True)
        _, offsets = flatten_bytes(pieces)
        return binary_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _tokenized(
        self, inputs: list, **options: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of `inputs` and the offsets delimiting each input."""
        results = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        ids = np.fromiter(
            chain.from_iterable(result.ids for result in results), self._packing
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, results), np.int64))


def _byte_mask_table(byte_values: bytes) -> bytes:
    """Build a translation table that maps `byte_values` to 1 and all other bytes to 0."""
    return bytes(byte in byte_values for byte in range(256))


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no split points in added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    delimiters = set((WHITE_SPACE + _PUNCTUATION).decode())
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and delimiters.isdisjoint(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
