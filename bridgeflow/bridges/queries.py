"""Predefined decoding queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.bridges import (
    across,
    allbridge,
    debridge,
    mayan,
    stargate_v1,
    stargate_v2,
    wormhole,
)
from bridgeflow.bridges.decoding import decode
from bridgeflow.bridges.definitions import Decoder
from bridgeflow.bridges.logs import (
    decode_transfers,
    decode_words,
    summarize_transactions,
)
from bridgeflow.ledger.staging import staged_logs
from bridgeflow.sources.inputs import Inputs


def _run_decoder(spark: SparkSession, data_dir: str, decoder: Decoder) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return decode(inputs, staged_logs(inputs), decoder)


def across_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Across deposits with their id, addresses, tokens, amounts and deadlines."""
    return _run_decoder(spark, data_dir, across.DEPOSITS)


def across_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Across fills with their deposit id, relayer, tokens, amounts and deadlines."""
    return _run_decoder(spark, data_dir, across.FILLS)


def debridge_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deBridge orders with their sender and the token and amount deposited."""
    return _run_decoder(spark, data_dir, debridge.CREATED)


def debridge_fulfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deBridge fills with the token received through a swap or Transfer."""
    return _run_decoder(spark, data_dir, debridge.FULFILLED)


def mayan_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Mayan orders with sender and payment, deduplicated by transaction and order key."""
    return _run_decoder(spark, data_dir, mayan.SENT)


def mayan_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Mayan fills that have a token payout from the contract."""
    return _run_decoder(spark, data_dir, mayan.RECEIVED)


def portal_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Wormhole Portal messages with their sender, token and amount."""
    return _run_decoder(spark, data_dir, wormhole.SENT)


def portal_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Wormhole redemptions, one row per transaction and payout token."""
    return _run_decoder(spark, data_dir, wormhole.RECEIVED)


def stargate_v1_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's highest-priority Stargate V1 send, one row per packet nonce."""
    return _run_decoder(spark, data_dir, stargate_v1.SENT)


def stargate_v1_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received Stargate V1 packets with payout details from their sibling logs."""
    return _run_decoder(spark, data_dir, stargate_v1.RECEIVED)


def stargate_v2_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single and batched Stargate V2 sends with their GUID, sender, token and amount."""
    return _run_decoder(spark, data_dir, stargate_v2.SENT)


def stargate_v2_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Stargate V2 transfers received at a known pool or through the messaging router."""
    return _run_decoder(spark, data_dir, stargate_v2.RECEIVED)


def allbridge_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Allbridge send events from all three transports in a common schema."""
    return _run_decoder(spark, data_dir, allbridge.SENT)


def allbridge_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Allbridge receive events from all three transports in a common schema."""
    return _run_decoder(spark, data_dir, allbridge.RECEIVED)


def token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all token Transfers on all chains, whether or not a bridge is involved."""
    return decode_transfers(Inputs(spark, data_dir))


def payload_word_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each staged payload word as every supported type, to help infer unknown layouts."""
    return decode_words(staged_logs(Inputs(spark, data_dir)))


def bridge_transaction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bridge transaction and flag whether it exists in `raw_transactions`."""
    return summarize_transactions(Inputs(spark, data_dir))
