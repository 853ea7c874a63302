"""Read raw data stored as one table per chain, as in public blockchain datasets."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct
from pyspark.sql.types import StructType

from bridgeflow.operators.frames import union_all
from bridgeflow.schemas import conform_to_schema
from bridgeflow.sources.inputs import INPUT_SCHEMAS


class ChainSource(NamedTuple):
    """Paths to one chain's Parquet tables."""

    chain: str
    raw_logs: str
    raw_transactions: str


def read_chains(
    spark: SparkSession, sources: Sequence[ChainSource]
) -> dict[str, DataFrame]:
    """Read `sources` with the declared schemas and return both raw tables, keyed by name."""

    def read_table(name: str) -> DataFrame:
        reader = spark.read.schema(INPUT_SCHEMAS[name])
        tables_by_chain = {
            source.chain: reader.parquet(getattr(source, name)) for source in sources
        }
        return (
            combine_chains(name, tables_by_chain)
            if tables_by_chain
            else reader.parquet()
        )

    return {name: read_table(name) for name in ("raw_logs", "raw_transactions")}


def combine_chains(name: str, tables_by_chain: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-chain tables into the input table `name` ("raw_logs" or "raw_transactions").

    A missing or null `ingested_at` defaults to the block timestamp. A transaction's `value` may
    be a number or string instead of a struct.
    """
    return union_all(
        conform_to_schema(
            _fill_default_columns(df, chain), INPUT_SCHEMAS[name], f"{name} of {chain}"
        )
        for chain, df in tables_by_chain.items()
    )


def _fill_default_columns(df: DataFrame, chain: str) -> DataFrame:
    timestamp_columns = [
        name for name in ("ingested_at", "block_timestamp") if name in df.columns
    ]
    columns = {"chain": lit(chain), "ingested_at": coalesce(*timestamp_columns)}
    if "value" in df.columns and not isinstance(
        df.schema["value"].dataType, StructType
    ):
        value_str = regexp_replace(col("value").cast("string"), r"\.0+$", "")
        columns["value"] = struct(
            value_str.alias("string_value"), value_str.alias("bignumeric_value")
        )
    return df.withColumns(columns)
