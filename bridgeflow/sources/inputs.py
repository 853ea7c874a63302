"""Read the input tables with their declared schemas."""

from copy import copy
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from bridgeflow import schemas
from bridgeflow.functions.literals import literal
from bridgeflow.session import LEDGER_SETTINGS, apply_default_settings
from bridgeflow.settings import START_DATE
from bridgeflow.sources.chain_config import CONFIG_TABLES, ChainConfig

INPUT_SCHEMAS = {
    "raw_logs": schemas.RAW_LOG,
    "raw_transactions": schemas.RAW_TRANSACTION,
    "feed_deposits": schemas.FEED_DEPOSIT,
    "feed_fills": schemas.FEED_FILL,
    "coin_quotes": schemas.COIN_QUOTE,
    "bridge_registry": schemas.REGISTRY_ENTRY,
    "bridge_contracts": schemas.CHAIN_CONTRACTS,
    "event_signatures": schemas.EVENT_SIGNATURE,
    "dim_tokens": schemas.TOKEN,
    "pool_overrides": schemas.TOKEN,
}

# In a table appended in ingestion order, late rows are stored among rows from other block dates.
LATE_ARRIVAL_CONDITION = "ingested_at > block_timestamp + INTERVAL 24 HOURS"


class Inputs:
    """What a job reads: `inputs["raw_logs"]` is the table `<folder>/raw_logs.parquet`.

    `start_date` is the first moment of chain history that the ledger covers. `tables` supplies
    DataFrames from any other source in place of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        start_date: datetime = START_DATE,
        **tables: DataFrame,
    ):
        apply_default_settings(spark, LEDGER_SETTINGS)
        self.spark = spark
        self.folder = str(base_path)
        self.start_date = start_date
        self.config = ChainConfig(self.__getitem__)
        self._tables = tables
        self._delivered_before: datetime | None = None

    def __getitem__(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        if name in self._tables:
            df = schemas.conform_to_schema(self._tables[name], schema, name)
        else:
            df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        if self._delivered_before and "ingested_at" in schema.names:
            return df.filter(f"ingested_at < {literal(self._delivered_before)}")
        return df

    def since_start(self, name: str) -> DataFrame:
        """Return a table's rows with a block timestamp at or after the start date."""
        return self[name].filter(f"block_timestamp >= {literal(self.start_date)}")

    def verify(self, name: str) -> None:
        """Raise on a schema mismatch; a normal read silently fills missing columns with nulls."""
        df = self._tables.get(name)
        if df is None:
            df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        schemas.conform_to_schema(df, INPUT_SCHEMAS[name], name)

    def as_of(self, cutoff: datetime) -> Self:
        """Return a copy limited to rows ingested before `cutoff`, to reproduce a past run."""
        snapshot = copy(self)
        snapshot._delivered_before = cutoff
        return snapshot

    def starting(self, start_date: datetime) -> Self:
        """Return a copy with a different start date."""
        updated = copy(self)
        updated.start_date = start_date
        return updated

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy with the named tables overridden by the given DataFrames."""
        updated = copy(self)
        updated._tables = {**self._tables, **tables}
        if CONFIG_TABLES & tables.keys():
            updated.config = ChainConfig(updated.__getitem__)
        return updated
