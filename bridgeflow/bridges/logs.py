"""Bridge-agnostic log deduplication, normalization, and decoding of Transfers and payloads."""

from pyspark.sql import DataFrame

from bridgeflow.bridges.definitions import TRANSFER_TO, TRANSFER_FROM, TRANSFER_EVENTS
from bridgeflow.functions import abi
from bridgeflow.functions.literals import is_in
from bridgeflow.functions.times import latest_first
from bridgeflow.operators.frames import aggregate, first_per_group
from bridgeflow.operators.joins import materialize_keys
from bridgeflow.schemas import LOG_KEY, TRANSACTION_KEY
from bridgeflow.sources.inputs import Inputs

HAS_KEY = "transaction_hash IS NOT NULL AND log_index IS NOT NULL"

# A chain reorg moves a log to a later block, and the stale version may be ingested last,
# so sort by block time before ingestion time.
NEWEST_FIRST = (latest_first("block_timestamp"), latest_first("ingested_at"))

_LOG_KEY = ("chain", "transaction_hash", "log_index")
_IS_TRANSFER = is_in("event_name", TRANSFER_EVENTS)


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Keep the latest version of each log, dropping rows with no transaction hash or log index."""
    return first_per_group(logs.filter(HAS_KEY), LOG_KEY, NEWEST_FIRST)


def normalize_logs(raw_logs: DataFrame, *extra_columns: str) -> DataFrame:
    """Lower-case address, topics and data, add four topic columns, and retain `extra_columns`."""
    return raw_logs.selectExpr(
        *_LOG_KEY,
        "block_timestamp",
        "block_number",
        "lower(address) AS address",
        *(f"lower(get(topics, {index})) AS topic{index}" for index in range(4)),
        "transform(topics, topic -> lower(topic)) AS topics",
        "lower(data) AS data",
        "ingested_at",
        *extra_columns,
    )


def read_annotated_logs(inputs: Inputs) -> DataFrame:
    """Read and normalize raw logs from the start date on, adding `registered` and `event_name`."""
    flagged = inputs.config.with_registered_flag(
        inputs.since_start("raw_logs").filter(HAS_KEY)
    )
    return inputs.config.with_event_names(normalize_logs(flagged, "registered"))


def decode_transfers(inputs: Inputs) -> DataFrame:
    """Decode one row per token Transfer log, without filtering by date or emitting contract."""
    logs = inputs.config.with_event_names(normalize_logs(inputs["raw_logs"]))
    return deduplicate_logs(logs.filter(_IS_TRANSFER)).selectExpr(
        *_LOG_KEY,
        "block_timestamp",
        "address AS token_address",
        f"{TRANSFER_FROM} AS payer",
        f"{TRANSFER_TO} AS payee",
        f"{abi.amount(abi.word(0))} AS amount",
    )


def decode_words(logs: DataFrame) -> DataFrame:
    """Explode payloads into one row per ABI word, decoded as an amount, integers and an address."""
    return logs.selectExpr(
        *_LOG_KEY, f"posexplode({abi.words()}) AS (word_index, word)"
    ).selectExpr(
        "*",
        f"{abi.amount('word')} AS word_amount",
        f"{abi.hex_to_bigint('word')} AS word_integer",
        f"{abi.low_integer('word')} AS low_integer",
        f"{abi.word_address('word')} AS word_address",
    )


def summarize_transactions(inputs: Inputs) -> DataFrame:
    """Return the sender, value, log counts and first Transfer per transaction with a staged log."""
    join_keys = list(TRANSACTION_KEY)
    transfer_struct = (
        f"struct(log_index, {', '.join(NEWEST_FIRST)}, address, {abi.word(0)} AS word)"
    )
    log_versions = read_annotated_logs(inputs).selectExpr(
        *LOG_KEY,
        "registered",
        f"if({_IS_TRANSFER}, {transfer_struct}, NULL) AS transfer",
    )
    staged_tx_keys = materialize_keys(
        log_versions.filter("registered").select(*join_keys)
    )
    logs = aggregate(
        log_versions.join(staged_tx_keys, join_keys, "left_semi"),
        LOG_KEY,
        is_staged="bool_or(registered)",
        transfer="min(transfer)",
    )
    counts = aggregate(
        logs,
        TRANSACTION_KEY,
        staged_logs="count_if(is_staged)",
        all_logs="count(*)",
        transfer_logs="count(transfer)",
        transfer="min(transfer)",
    )
    tx_versions = inputs.since_start("raw_transactions").join(
        staged_tx_keys, join_keys, "left_semi"
    )
    return counts.join(
        first_per_group(tx_versions, join_keys, NEWEST_FIRST), join_keys, "left"
    ).selectExpr(
        "chain",
        "transaction_hash",
        "block_timestamp IS NOT NULL AS has_transaction",
        "lower(from_address) AS sender",
        f"{abi.decimal_amount(abi.native_text('value'))} AS native_value",
        "staged_logs",
        "all_logs",
        "transfer_logs",
        "transfer.address AS first_token",
        f"{abi.amount('transfer.word')} AS first_amount",
    )
