"""Across V3 decoders. Spoke pool logs are self-contained and need no transaction context."""

from dataclasses import replace

from bridgeflow.bridges.definitions import Amount, Bridge, Decoder, BridgeSide
from bridgeflow.functions.abi import (
    hex_to_bigint,
    low_integer,
    topic_address,
    word,
    word_address,
)
from bridgeflow.functions.chains import CHAIN_IDS, UNKNOWN_CHAIN, chain_name
from bridgeflow.functions.literals import literal, translate

# Most ids are counters, but some are hashes that overflow a bigint and are kept as hex strings.
_DEPOSIT_ID = f"coalesce(cast({hex_to_bigint('topic2')} AS string), trim(topic2))"
_COUNTERPARTY_CHAIN_ID = low_integer("topic1")

_COMMON_FIELDS = {
    "input_token": word_address(word(0)),
    "output_token": word_address(word(1)),
    "input_amount": Amount(word(2)),
    "output_amount": Amount(word(3)),
}

DEPOSITS = Decoder(
    name="across_deposits",
    events=("AcrossDeposit",),
    where="address = across_spoke",
    fields={
        "destination_chain_id": _COUNTERPARTY_CHAIN_ID,
        "deposit_id": _DEPOSIT_ID,
        "depositor": topic_address("topic3"),
        **_COMMON_FIELDS,
        "quote_timestamp": low_integer(word(4)),
        "fill_deadline": low_integer(word(5)),
        "exclusivity_deadline": low_integer(word(6)),
        "recipient": word_address(word(7)),
        "exclusive_relayer": word_address(word(8)),
    },
)

FILLS = Decoder(
    name="across_fills",
    events=("AcrossFill",),
    where="address = across_spoke",
    fields={
        "origin_chain_id": _COUNTERPARTY_CHAIN_ID,
        "deposit_id": _DEPOSIT_ID,
        "relayer": topic_address("topic3"),
        **_COMMON_FIELDS,
        "repayment_chain_id": low_integer(word(4)),
        "fill_deadline": low_integer(word(5)),
        "exclusivity_deadline": low_integer(word(6)),
        "exclusive_relayer": word_address(word(7)),
        "depositor": word_address(word(8)),
        "recipient": word_address(word(9)),
    },
)

ACROSS = Bridge(
    name="Across V3",
    slug="across",
    deposits=BridgeSide(
        DEPOSITS,
        id="deposit_id",
        wallet="depositor",
        token="input_token",
        amount="input_amount",
        pending_chain=f"coalesce({chain_name(_COUNTERPARTY_CHAIN_ID)}, {literal(UNKNOWN_CHAIN)})",
    ),
    fills=BridgeSide(
        FILLS, id="deposit_id", token="output_token", amount="output_amount"
    ),
)

# Each origin chain has its own deposit counter, so ids can collide across chains.
# This variant adds the origin chain id to the key used to join deposits to fills.
_ORIGIN_CHAIN_FIELDS = {"origin_chain_id": translate("chain", CHAIN_IDS)}
ACROSS_BY_ORIGIN = replace(
    ACROSS,
    deposits=replace(
        ACROSS.deposits,
        decoder=replace(DEPOSITS, fields={**DEPOSITS.fields, **_ORIGIN_CHAIN_FIELDS}),
        scope=("origin_chain_id",),
    ),
    fills=replace(ACROSS.fills, scope=("origin_chain_id",)),
)
