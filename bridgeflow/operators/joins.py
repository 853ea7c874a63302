"""Join helpers that broadcast only after a size check and otherwise let Spark handle key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from bridgeflow.operators.frames import aggregate
from bridgeflow.sources.scratch import materialize

BROADCAST_LIMIT_ROWS = 200_000
BROADCAST_LIMIT_BYTES = 16 << 20
BROADCAST_LIMIT_HASHES = 5_000_000
KEY_HASH = "_key_hash"

# Measure rows as strings, because compressed file size is a poor estimate of memory usage.
SIZE_AGGREGATES = ("count(*)", "coalesce(sum(octet_length(string(struct(*)))), 0)")


def fits_broadcast(rows: int, size: int) -> bool:
    """Return whether the row count and byte size (`SIZE_AGGREGATES`) fit the broadcast limits."""
    return rows <= BROADCAST_LIMIT_ROWS and size <= BROADCAST_LIMIT_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` can be broadcast. This evaluates `df`, so it should be cheap to read."""
    return fits_broadcast(*df.selectExpr(*SIZE_AGGREGATES).first())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough, otherwise a sort-merge join hint."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` aggregated to one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, and a lookup just grouped by `keys` would not be shuffled again. Adding a key hash to
    the join keys forces that shuffle. It also exposes the aggregated size to Spark, so a lookup
    that turns out to be small is broadcast instead.
    """
    joined = with_key_hash(rows, keys).join(
        with_key_hash(lookup, keys), [KEY_HASH, *keys], how
    )
    return joined.drop(KEY_HASH)


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({', '.join(keys)}) AS {KEY_HASH}")


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize distinct `keys` for reuse in semi- and anti-joins, broadcasting them if small."""
    return broadcast_if_small(materialize(keys.distinct()))


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` of a large table that have a match in `keys`."""
    return rows.join(materialize_keys(keys), keys.columns, "left_semi")


def anti_join_large(
    rows: DataFrame, large_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose `key` is absent from a much larger table. Reads `rows` twice."""
    existing_keys = HashedKeys(rows.selectExpr(*key)).rows_in(large_df.selectExpr(*key))
    return rows.join(materialize_keys(existing_keys), list(key), "left_anti")


def prepare_join_keys(keys: DataFrame, large_df: DataFrame) -> DataFrame:
    """Prepare `keys`, which should be cheap to read, for semi- and anti-joins with `large_df`.

    Keys too large to broadcast are filtered to those in `large_df`, which may then be small enough.
    """
    if is_broadcastable(keys):
        return broadcast(keys)
    candidates = HashedKeys(keys).rows_in(large_df.selectExpr(*keys.columns))
    return materialize_keys(
        candidates.join(keys.hint("merge"), keys.columns, "left_semi")
    )


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps all rows matching `keys`, allowing false positives.

    It broadcasts the distinct 64-bit key hashes, or keeps every row if they exceed the limit.
    """
    key_hash = xxhash64(*keys.columns)
    hashes = materialize(keys.select(key_hash.alias(KEY_HASH)).distinct())
    if hashes.count() > BROADCAST_LIMIT_HASHES:
        return lambda rows: rows
    return lambda rows: rows.join(
        broadcast(hashes), key_hash == col(KEY_HASH), "left_semi"
    )


class HashedKeys:
    """64-bit hashes of the non-null `keys`, for filtering where false positives are acceptable.

    On a hash collision, all rows of the colliding key are returned as well.
    """

    def __init__(self, keys: DataFrame):
        self._columns = keys.columns
        self._hashes = materialize(_distinct_hashes(keys.dropna(), keys.columns))
        self._are_few = self._hashes.count() <= BROADCAST_LIMIT_ROWS

    def rows_in(self, table: DataFrame, *columns: str) -> DataFrame:
        """Semi-join `table` on the hash of `columns`, which default to the original key columns.

        A large key set is first reduced to the keys present in `table` by shuffling only hashes.
        The table itself is shuffled only if the remaining hashes are too many to broadcast.
        """
        columns = columns or self._columns
        hashes = self._hashes
        can_broadcast = self._are_few
        if not can_broadcast:
            table_hashes = _distinct_hashes(table, columns).hint("merge")
            hashes = materialize(hashes.join(table_hashes, KEY_HASH, "left_semi"))
            can_broadcast = hashes.count() <= BROADCAST_LIMIT_HASHES
        hashes = broadcast(hashes) if can_broadcast else hashes.hint("merge")
        return table.join(hashes, xxhash64(*columns) == col(KEY_HASH), "left_semi")


def drop_unchanged_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return `old` and `new` without the rows that are identical in both.

    Both must be unique on `key` and should be cheap to read. Only key hashes and SHA-256 row
    digests are shuffled. If too many keys differ to broadcast their hashes, all rows are kept.
    """
    json_options = (
        "map('timeZone', 'UTC', 'timestampFormat', 'G yyyy-MM-dd HH:mm:ss.SSSSSS')"
    )
    digest = (
        f"unhex(sha2(to_json(struct({', '.join(new.columns)}), {json_options}), 256))"
    )
    left, right = (
        with_key_hash(df, key).selectExpr(
            KEY_HASH, f"{digest} AS _digest", f"{sign} AS _sign"
        )
        for df, sign in ((old, -1), (new, 1))
    )
    net_counts = aggregate(left.union(right), [KEY_HASH, "_digest"], _sign="sum(_sign)")
    hashes = materialize(net_counts.filter("_sign != 0").select(KEY_HASH).distinct())
    if hashes.count() > BROADCAST_LIMIT_HASHES:
        return old, new
    hashes = broadcast(hashes)
    condition = xxhash64(*key) == col(KEY_HASH)
    return old.join(hashes, condition, "left_semi"), new.join(
        hashes, condition, "left_semi"
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those known to be unique on `key` and potential duplicates.

    Only hashes are shuffled. If there are too many repeated hashes to broadcast, all rows are
    treated as potential duplicates. Reads `rows` three times.
    """
    counts = aggregate(with_key_hash(rows, key), [KEY_HASH], _rows="count(*)")
    hashes = materialize(counts.filter("_rows > 1").select(KEY_HASH))
    if hashes.count() > BROADCAST_LIMIT_HASHES:
        return rows.limit(0), rows
    hashes = broadcast(hashes)
    condition = xxhash64(*key) == col(KEY_HASH)
    return rows.join(hashes, condition, "left_anti"), rows.join(
        hashes, condition, "left_semi"
    )


def _distinct_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return with_key_hash(rows, key).select(KEY_HASH).distinct()
