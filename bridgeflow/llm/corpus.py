"""Corpus tables and setup shared by the queries and the pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.llm.token_files import TokenFiles
from bridgeflow.llm.tokenizing import tokenize
from bridgeflow.llm.toxicity import SeverityModel, train_severity
from bridgeflow.sources.scratch import allocate_scratch_dir

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
TOKEN_FILES_SETTING = "spark.bridgeflow.tokens.dir"


@dataclass(frozen=True)
class Corpus:
    """Reader for corpus tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table, with doc_id, text, source and any additional columns."""
        return self._table("documents")

    @property
    def pages(self) -> DataFrame:
        """The pages table, with page_id, url and html columns."""
        return self._table("pages")

    @property
    def benchmark(self) -> DataFrame:
        """The benchmark items (item_id, text) that must be excluded from training data."""
        return self._table("benchmark")

    def severity_model(self) -> SeverityModel:
        """Train a three-grade severity model on documents with binary toxicity flags in `labels`."""
        labels = self._table("labels").selectExpr("doc_id", "toxic AS grade")
        return train_severity(self.documents, labels, split_flags=True)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def round_trip_token_files(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` to token files, read them back and return a summary row per document.

    Files are written to the directory configured by `TOKEN_FILES_SETTING`, or else to a scratch
    directory that lasts for the application's lifetime. `tokenizer_dir` defaults to the
    TOKENIZER_DIR environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_files = TokenFiles(
        spark, spark.conf.get(TOKEN_FILES_SETTING, None) or allocate_scratch_dir(spark)
    )
    token_files.write(
        tokenize(docs.select("doc_id", "text"), tokenizer_path, END_OF_DOCUMENT)
    )
    return token_files.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
