"""Exact deduplication against a persistent index of text digests."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bridgeflow.functions.literals import literal
from bridgeflow.llm.rows import attach, deduplicate_by_key
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import lookup_join
from bridgeflow.sources.folders import Folder
from bridgeflow.sources.scratch import materialize

_BUCKETS_FILE = "_buckets"
_MAX_DOC_ID = 2**63 - 1

# In Java, \s matches only the space character and U+0009 to U+000D.
_DIGEST = r"unhex(sha2(regexp_replace(coalesce(text, ''), '\\s+', ' '), 256))"
_RANK = f"coalesce(doc_id, {_MAX_DOC_ID})"


class DigestIndex:
    """Persistent index mapping each text's SHA-256 `digest` to its first document's `keep_id`.

    Stored at `path` as a Parquet table bucketed and sorted by digest. Each batch is shuffled into
    matching buckets for a sort-merge join, so the index itself is never shuffled or rewritten.
    `buckets` defaults to the session's shuffle partition count and is fixed when the index is
    created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        folder = Folder(spark, path)
        self.path = folder.path
        if not folder.has(_BUCKETS_FILE):
            if folder.entries():
                raise FileExistsError(
                    f"{path} holds something other than a digest index"
                )
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            folder.write_text(_BUCKETS_FILE, str(num_buckets))
        self.buckets = int(folder.read_text(_BUCKETS_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(f"{path} has {self.buckets} buckets, not {buckets}")

    def add(self, docs: DataFrame, loads: int = 1) -> DataFrame:
        """Append new digests from `docs` and return the deduplication result for each row.

        Texts are compared after collapsing each run of ASCII whitespace to one space. Returns
        `doc_id`, `keep_id` (the document retained for this text, possibly from an earlier batch),
        `group_size` (occurrences in this batch), `kept` and `text_sha256`. For each new text, the
        smallest id is retained. Idempotent: re-adding a batch appends nothing and returns the same
        result.

        Use `loads` to split a large batch into ascending id ranges. Each range is committed
        separately, so an interrupted job keeps its progress.

        Null text is treated as empty, and text is never truncated before hashing. Null ids sort
        last. Rows with the same id and text are deduplicated too. Empty input returns an empty
        result, and other columns are ignored.
        """
        digests = materialize(
            docs.selectExpr(
                "cast(doc_id AS long) AS doc_id",
                f"{_DIGEST} AS digest",
                "monotonically_increasing_id() AS line",
            )
        )
        with self.registered() as table:
            for chunk in _split_by_id_range(digests, loads):
                self.unseen(chunk, table).write.insertInto(table)
            groups = aggregate(
                digests,
                ["digest"],
                group_size="count(*)",
                first=f"min(struct({_RANK}, line)).line",
            )
            groups = materialize(self._merged(materialize(groups), table, "inner"))
        return lookup_join(digests, groups, ["digest"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "line = first AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def drop_copies(self, docs: DataFrame, loads: int = 1) -> DataFrame:
        """Add `docs` to the index and return the deduplicated rows with all their columns."""
        retained = self.add(docs, loads).filter("kept")
        retained_keys = retained.selectExpr(
            "struct(doc_id, unhex(text_sha256) AS digest) AS key"
        )
        key = expr(f"struct(cast(doc_id AS long) AS doc_id, {_DIGEST} AS digest)")
        return deduplicate_by_key(attach(docs, key, retained_keys, "inner"), key)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to the new directory `path`, with one sorted file per bucket.

        Every load adds a file to each bucket, and an index may outgrow its initial bucket count.
        The source index is not modified, so it remains usable during compaction.
        """
        if Folder(self.spark, path).entries():
            raise FileExistsError(f"{path} is not empty")
        target = DigestIndex(self.spark, path, buckets or self.buckets)
        with target.registered() as table:
            self.entries().repartition(target.buckets, "digest").write.insertInto(table)
        return target

    def unseen(self, digests: DataFrame, table: str) -> DataFrame:
        """Return one index entry for each digest that is missing from the registered `table`.

        Digests are deduplicated and materialized first. Otherwise Spark would push the anti-join
        below the aggregation and send every duplicate of a text to one task, causing skew.
        """
        unique_digests = materialize(
            aggregate(digests, ["digest"], keep_id="min(doc_id)")
        )
        return self._merged(unique_digests, table, "anti")

    def entries(self) -> DataFrame:
        """Read all index entries."""
        return self.spark.read.schema("digest binary, keep_id long").parquet(self.path)

    def _merged(self, groups: DataFrame, table: str, how: str) -> DataFrame:
        return groups.join(self.spark.table(table).hint("merge"), "digest", how)

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield the table name.

        This is required because Spark only reads bucketing metadata from the catalog.
        """
        table = f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id long) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {literal(Folder(self.spark, self.path).uri)}
        """)
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _split_by_id_range(digests: DataFrame, loads: int) -> list[DataFrame]:
    """Split `digests` into contiguous id ranges with roughly equal row counts."""
    if loads <= 1:
        return [digests]
    quantiles = ", ".join(f"{i / loads}D" for i in range(1, loads))
    (bounds,) = digests.selectExpr(
        f"percentile_approx({_RANK}, array({quantiles}))"
    ).first()
    predicates = [
        "false",
        *(f"{_RANK} <= {bound}" for bound in sorted(set(bounds or ()))),
        "true",
    ]
    return [
        digests.filter(f"NOT ({lower}) AND {upper}")
        for lower, upper in pairwise(predicates)
    ]
