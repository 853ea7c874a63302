"""Definitions of the ledger's warehouse tables, stored under a single root directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bridgeflow import schemas
from bridgeflow.bridges.definitions import Bridge
from bridgeflow.functions.literals import literal
from bridgeflow.operators.frames import union_all
from bridgeflow.schemas import (
    AMOUNT,
    BOOLEAN,
    FLOW_KEY,
    LOG_KEY,
    LONG,
    STRING,
    TIMESTAMP,
)
from bridgeflow.session import run_concurrently
from bridgeflow.sources.folders import Folder
from bridgeflow.sources.scratch import allocate_scratch_dir
from bridgeflow.sources.stored import DayPartition, TableLayout, StoredTable

BLOCK_DAY = DayPartition("block_day", "block_timestamp")
DEPOSIT_DAY = DayPartition("deposit_day", "deposit_timestamp")
FLOW_KEY_FIELDS = schemas.build_struct(**dict.fromkeys(FLOW_KEY, STRING))
_ROUTE_CLUSTER_COLUMNS = ("status", "bridge_name", "source_chain", "destination_chain")

STAGED_LOGS = TableLayout(
    schemas.STAGED_LOG,
    LOG_KEY,
    BLOCK_DAY,
    partition_by=["chain"],
    cluster_by=["address", "topic0"],
)
FLOWS = TableLayout(
    schemas.FLOW, FLOW_KEY, DEPOSIT_DAY, cluster_by=_ROUTE_CLUSTER_COLUMNS
)
TRANSACTION_FLOWS = TableLayout(
    schemas.FLOW,
    ["deposit_tx_hash"],
    DEPOSIT_DAY,
    cluster_by=["source_chain", "destination_chain", "status"],
)
ENRICHED_FLOWS = TableLayout(
    schemas.ENRICHED_FLOW, FLOW_KEY, DEPOSIT_DAY, cluster_by=_ROUTE_CLUSTER_COLUMNS
)
FEED_FLOWS = TableLayout(
    schemas.FEED_FLOW, FLOW_KEY, DEPOSIT_DAY, cluster_by=_ROUTE_CLUSTER_COLUMNS
)
FEED_LEDGER = TableLayout(
    schemas.build_struct(schemas.FEED_FLOW, changed_at=TIMESTAMP),
    FLOW_KEY,
    DEPOSIT_DAY,
    cluster_by=_ROUTE_CLUSTER_COLUMNS,
)
EXACT_LEDGER = TableLayout(
    schemas.build_struct(schemas.FLOW, changed_at=TIMESTAMP),
    FLOW_KEY,
    DEPOSIT_DAY,
    cluster_by=_ROUTE_CLUSTER_COLUMNS,
)
STATED_IDS = TableLayout(
    schemas.build_struct(
        transaction_hash=STRING,
        chain=STRING,
        block_timestamp=TIMESTAMP,
        bridge_name=STRING,
        correlation_id=STRING,
    ),
    partition_by=["chain"],
    cluster_by=["block_timestamp"],
)
TOKENS = TableLayout(
    schemas.DIMENSION_TOKEN, partition_by=["origin"], cluster_by=["token_address"]
)
STUCK_FLOWS = TableLayout(
    schemas.build_struct(
        FLOW_KEY_FIELDS,
        destination_chain=STRING,
        deposit_timestamp=TIMESTAMP,
        user_address=STRING,
        deposit_tx_hash=STRING,
        token_deposited=STRING,
        amount_deposited=AMOUNT,
        age_days=LONG,
        recheck_expired=BOOLEAN,
    ),
    partition_by=["bridge_name"],
    cluster_by=["deposit_timestamp"],
)
STATUS_HISTORY = TableLayout(
    schemas.build_struct(
        FLOW_KEY_FIELDS,
        status=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    partition_by=["status"],
    cluster_by=["valid_from"],
)
QUARANTINE = TableLayout(
    schemas.build_struct(
        record_id=STRING, reason=STRING, block_timestamp=TIMESTAMP, record=STRING
    ),
    ["record_id"],
    partition_by=["reason"],
    cluster_by=["block_timestamp"],
)


class Warehouse:
    """Catalog of the tables stored under `root`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or allocate_scratch_dir(spark)).rstrip("/")

    def table(self, name: str, layout: TableLayout) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", layout)

    @property
    def runs(self) -> Folder:
        """The directory where jobs checkpoint their progress."""
        return Folder(self.spark, f"{self.root}/runs")

    @property
    def staged_logs(self) -> StoredTable:
        return self.table("staged_logs", STAGED_LOGS)

    @property
    def stated_ids(self) -> StoredTable:
        return self.table("stated_ids", STATED_IDS)

    def flows(self, bridge: Bridge) -> StoredTable:
        layout = TRANSACTION_FLOWS if bridge.flow_per_transaction else FLOWS
        return self.table(f"flows/{bridge.slug}", layout)

    def read_flows(self, bridges: Iterable[Bridge]) -> DataFrame:
        """Read and union the flow tables of the given bridges."""
        return union_all(
            run_concurrently(
                self.spark, [self.flows(bridge).read for bridge in bridges]
            )
        )

    @property
    def ledger(self) -> StoredTable:
        return self.table("ledger", FLOWS)

    @property
    def exact_ledger(self) -> StoredTable:
        return self.table("exact_ledger", EXACT_LEDGER)

    @property
    def tokens(self) -> StoredTable:
        return self.table("tokens", TOKENS)

    @property
    def enriched(self) -> StoredTable:
        return self.table("enriched_ledger", ENRICHED_FLOWS)

    @property
    def stuck_flows(self) -> StoredTable:
        return self.table("stuck_flows", STUCK_FLOWS)

    @property
    def feed_flows(self) -> StoredTable:
        return self.table("feed_flows", FEED_FLOWS)

    @property
    def feed_ledger(self) -> StoredTable:
        return self.table("feed_ledger", FEED_LEDGER)

    @property
    def status_history(self) -> StoredTable:
        return self.table("status_history", STATUS_HISTORY)

    def quarantine(self, kind: str) -> StoredTable:
        return self.table(f"quarantine/{kind}", QUARANTINE)

    def set_aside(
        self, kind: str, df: DataFrame, reason: str, timestamp_col: str
    ) -> None:
        """Quarantine invalid rows as JSON. Idempotent: rows already quarantined are skipped."""
        json_expr = "to_json(struct(*), map('timeZone', 'UTC'))"
        records = df.selectExpr(
            f"{timestamp_col} AS block_timestamp", f"{json_expr} AS record"
        )
        self.quarantine(kind).insert_new(
            records.distinct().selectExpr(
                "sha2(record, 256) AS record_id", f"{literal(reason)} AS reason", "*"
            )
        )
