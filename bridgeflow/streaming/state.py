"""Keyed state that tracks which date partitions of a stored table a micro-batch must read."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import utc_day
from bridgeflow.operators.frames import aggregate, union_all


def extract_key_days(
    kind: str, df: DataFrame, key_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Select each row's key hash and UTC date. Hash collisions only add extra dates to read."""
    return df.selectExpr(
        f"{literal(kind)} AS kind",
        f"xxhash64({', '.join(key_cols)}) AS key",
        f"{utc_day(timestamp_col)} AS day",
    )


def track_key_days(*streams: DataFrame) -> DataFrame:
    """Emit `kind` and all `days` seen so far for each key in a batch of `extract_key_days` rows."""
    return aggregate(union_all(streams), ["kind", "key"], days="collect_set(day)").drop(
        "key"
    )


def collect_days_by_kind(batch_df: DataFrame) -> dict[str, list[date]]:
    """Collect the distinct dates per kind from a micro-batch of `track_key_days` output."""
    days_df = batch_df.selectExpr("kind", "explode(days) AS day")
    return dict(aggregate(days_df, ["kind"], days="collect_set(day)").collect())
