"""Schema definitions for the input tables and all persisted layers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(38, 0)
STRINGS = ArrayType(STRING)

PENDING = "PENDING"
COMPLETED = "COMPLETED"

# The hash comes first because Spark sorts much faster with a high-cardinality leading column.
TRANSACTION_KEY = ("transaction_hash", "chain")
LOG_KEY = (*TRANSACTION_KEY, "log_index")
FLOW_KEY = ("bridge_name", "correlation_id", "source_chain")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a DataFrame or has the wrong type."""


def build_struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of `schema` by name, without casting.

    Raises `SchemaMismatchError` if a column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema.fields
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


RAW_LOG = build_struct(
    transaction_hash=STRING,
    log_index=LONG,
    chain=STRING,
    block_timestamp=TIMESTAMP,
    block_number=LONG,
    address=STRING,
    topics=STRINGS,
    data=STRING,
    ingested_at=TIMESTAMP,
)

RAW_TRANSACTION = build_struct(
    transaction_hash=STRING,
    chain=STRING,
    block_timestamp=TIMESTAMP,
    block_number=LONG,
    from_address=STRING,
    to_address=STRING,
    value=build_struct(string_value=STRING, bignumeric_value=STRING),
    ingested_at=TIMESTAMP,
)

FEED_FILL = build_struct(
    transaction_hash=STRING,
    bridge_name=STRING,
    correlation_id=STRING,
    block_timestamp=TIMESTAMP,
    destination_chain=STRING,
    user_address=STRING,
    token_address=STRING,
    raw_amount=AMOUNT,
    ingested_at=TIMESTAMP,
)

FEED_DEPOSIT = build_struct(FEED_FILL, source_chain=STRING)

COIN_QUOTE = build_struct(
    coin_id=STRING, quoted_at=TIMESTAMP, symbol=STRING, decimals=INT, price=DOUBLE
)

REGISTRY_ENTRY = build_struct(chain=STRING, kind=STRING, entry=STRING)

CONTRACT_ROLES = (
    "across_spoke",
    "debridge_source",
    "debridge_destination",
    "debridge_router",
    "mayan_source",
    "mayan_destination",
    "wormhole_core",
    "wormhole_portal",
    "stargate_v1_bridge",
    "stargate_v2_router",
    "allbridge_cctp",
    "allbridge_core",
    "allbridge_oft",
)

CHAIN_CONTRACTS = build_struct(
    chain=STRING, **dict.fromkeys(CONTRACT_ROLES, STRING), stargate_v2_pools=STRINGS
)

EVENT_SIGNATURE = build_struct(topic0=STRING, event_name=STRING)

TOKEN = build_struct(
    token_address=STRING, blockchain=STRING, symbol=STRING, decimals=INT
)

DIMENSION_TOKEN = build_struct(TOKEN, origin=STRING)

STAGED_LOG = build_struct(
    chain=STRING,
    transaction_hash=STRING,
    log_index=LONG,
    block_timestamp=TIMESTAMP,
    block_number=LONG,
    address=STRING,
    topic0=STRING,
    topic1=STRING,
    topic2=STRING,
    topic3=STRING,
    topics=STRINGS,
    data=STRING,
    ingested_at=TIMESTAMP,
)

# One leg of a transfer (deposit or fill), normalized across bridges. Fills join to deposits on
# bridge_name, correlation_id and scope. The two pending_ columns supply the destination chain and
# received token while a deposit is unmatched.
LEG = build_struct(
    bridge_name=STRING,
    side=STRING,
    correlation_id=STRING,
    scope=STRING,
    chain=STRING,
    tx_hash=STRING,
    log_index=LONG,
    block_time=TIMESTAMP,
    wallet=STRING,
    token=STRING,
    amount=AMOUNT,
    pending_chain=STRING,
    pending_token=STRING,
)

FLOW = build_struct(
    bridge_name=STRING,
    correlation_id=STRING,
    source_chain=STRING,
    destination_chain=STRING,
    deposit_timestamp=TIMESTAMP,
    fill_timestamp=TIMESTAMP,
    time_to_fill_seconds=LONG,
    status=STRING,
    user_address=STRING,
    deposit_tx_hash=STRING,
    destination_tx_hash=STRING,
    token_deposited=STRING,
    token_received=STRING,
    amount_deposited=AMOUNT,
    amount_received=AMOUNT,
)

FEED_FLOW = build_struct(FLOW, recipient_address=STRING)

ENRICHED_FLOW = build_struct(
    bridge_name=STRING,
    correlation_id=STRING,
    status=STRING,
    source_chain=STRING,
    destination_chain=STRING,
    deposit_timestamp=TIMESTAMP,
    fill_timestamp=TIMESTAMP,
    time_to_fill_seconds=LONG,
    user_address=STRING,
    deposit_tx_hash=STRING,
    destination_tx_hash=STRING,
    token_deposited_address=STRING,
    token_deposited_symbol=STRING,
    token_deposited_decimals=LONG,
    amount_deposited_raw=AMOUNT,
    amount_deposited_normalized=DOUBLE,
    token_received_address=STRING,
    token_received_symbol=STRING,
    token_received_decimals=LONG,
    amount_received_raw=AMOUNT,
    amount_received_normalized=DOUBLE,
)
