"""Test tokenizer parity, Huffman codes against brute force, and token file round trips."""

import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from bridgeflow.llm import queries
from bridgeflow.llm.corpus import TOKENIZER, round_trip_token_files
from bridgeflow.llm.huffman import HuffmanCode
from bridgeflow.llm.token_files import TokenFiles
from bridgeflow.llm.tokenizing import TextEncoder, tokenize
from tests.compare import values
from tests.llm.samples import documents, make_edge_case_rows, generate_text

FRAGMENTS = [*" \n\t\r\x0b\x1c\x00.,!*'s9Aé<€\u00a0\u0085\u2003\u3000\u1680中"]
FRAGMENTS += ["the", "<|endoftext|>"]
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file) -> TextEncoder:
    return TextEncoder(tokenizer_file.read_text("utf-8"), memo_bytes=2000)


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8)
)
def test_piecewise_encoding_matches_reference_tokenizer(
    forgetful_encoder, plain_ids, texts
):
    encoded = forgetful_encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpacked, encoded)) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer_json = tokenizer_file.with_name("word_bpe_49k.json").read_text("utf-8")
    (encoded,) = (
        TextEncoder(tokenizer_json).encode(pa.array([generate_text(1)])).to_pylist()
    )
    expected = Tokenizer.from_str(tokenizer_json).encode(
        generate_text(1), add_special_tokens=False
    )
    assert unpacked(encoded) == expected.ids


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits).lengths
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.tolist() in decodable.tolist()
    assert lengths @ np.array(counts) == (decodable @ counts).min()


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode([3, 1, 0, 3, 2]).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert payload == bytes([0b0_10_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 39), max_size=200), st.integers(1, 20), st.data())
def test_decodes_any_range_from_checkpoints(symbols, interval, data):
    code = HuffmanCode.from_counts(2 ** np.arange(40), 24)
    start, stop = sorted(data.draw(st.integers(0, len(symbols))) for _ in range(2))
    encoded = code.encode(np.array(symbols, int), interval)
    assert code.decode(*encoded, interval, start, stop).tolist() == symbols[start:stop]


def test_query_matches_reference_on_sample_documents(spark, data_dir, plain_ids):
    folder = data_dir / "sf0.001"
    expected = []
    start = 0
    for row in (
        pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(values(queries.token_checksums(spark, str(folder)), "*")) == expected


def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(
    spark, configure, tmp_path, tokenizer_file, plain_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, generate_text(n)) for n in range(60)] + make_edge_case_rows()
    files = TokenFiles(spark, str(tmp_path))
    tokens = tokenize(documents(spark, rows), str(tokenizer_file))
    files.write(tokens, max_bits=9, block_tokens=500, checkpoint_tokens=16)
    assert len(list(tmp_path.glob("blocks/*.parquet"))) > 1

    stored = files.read().orderBy("start", "n_tokens").collect()
    actual = [(row.doc_id, unpacked(row.ids)) for row in stored]
    assert sorted(actual, key=repr) == sorted(
        ((r[0], plain_ids(r[1])) for r in rows), key=repr
    )
    assert [row.start for row in stored[1:]] == [
        row.start + row.n_tokens for row in stored[:-1]
    ]
    sort_keys = [(row.doc_id is None, row.doc_id) for row in stored if row.n_tokens]
    assert sort_keys == sorted(sort_keys)

    rows_in_range = files.read(1000, 3000).orderBy("start").collect()
    assert rows_in_range == [row for row in stored if 1000 <= row.start < 3000]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input_and_empty_text(spark, rows):
    expected = [
        (doc_id, doc_id - 1, 1, zlib.crc32(bytes([2, 0, 0, 0]))) for doc_id, _ in rows
    ]
    assert values(round_trip_token_files(documents(spark, rows)), "*") == expected


def test_token_files_reject_overwrite_and_detect_corruption(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    tokens = spark.sql("SELECT 1 AS doc_id, X'0100000070110100' AS ids")
    files.write(tokens)
    assert unpacked(files.read().first().ids) == [1, 70_000]
    with pytest.raises(FileExistsError):
        files.write(tokens)

    # Write a block with a deliberately corrupted payload.
    block = pq.read_table(tmp_path / "blocks").drop_columns("payload")
    pq.write_table(
        block.append_column("payload", [[b"\xff"]]), tmp_path / "blocks/bad.parquet"
    )
    with pytest.raises(PythonException, match="damaged"):
        files.read().collect()
