"""Allbridge decoders for the CCTP, Core and OFT transports, each with its own payload layout."""

from collections.abc import Mapping

from bridgeflow.bridges.definitions import (
    TRANSFER_EVENTS,
    Amount,
    Bridge,
    Decoder,
    SiblingLog,
    BridgeSide,
)
from bridgeflow.functions.abi import (
    hex_to_bigint,
    low_integer,
    add_hex_prefix,
    topic_address,
    word,
    word_address,
)
from bridgeflow.functions.chains import UNKNOWN_CHAIN
from bridgeflow.functions.literals import case_when, literal

_CONTRACTS = "(allbridge_cctp, allbridge_core, allbridge_oft)"

# Only Transfers of registered tokens are staged, so the token is null for most Allbridge events.
_TRANSFER = SiblingLog("staged_transfer", TRANSFER_EVENTS, staged_only=True)

_COMMON_SEND_LAYOUT = {
    "id": add_hex_prefix(word(4)),
    "wallet": word_address(word(1)),
    "amount": word(0),
}
_SEND_LAYOUTS = {
    "CctpSent": {**_COMMON_SEND_LAYOUT, "chain": low_integer(word(3))},
    "CoreSent": {**_COMMON_SEND_LAYOUT, "chain": low_integer(word(2))},
    "OFTSent": {
        "id": "topic1",
        "wallet": topic_address("topic2"),
        "amount": word(1),
        "chain": hex_to_bigint(word(0)),
    },
}
_RECEIVE_LAYOUTS = {
    "CctpReceived": {
        "id": topic_address("topic2"),
        "wallet": word_address(word(5)),
        "amount": word(6),
    },
    "CoreReceived": {
        "id": add_hex_prefix(word(2)),
        "wallet": word_address(word(1)),
        "amount": word(0),
    },
    "OFTReceived": {
        "id": "topic1",
        "wallet": topic_address("topic2"),
        "amount": word(1),
    },
}


def _field_by_event(layouts: Mapping[str, Mapping[str, str]], field: str) -> str:
    return case_when(
        "event_name", {event: layout[field] for event, layout in layouts.items()}
    )


def _raw_amount(layouts: Mapping[str, Mapping[str, str]]) -> Amount:
    return Amount(_TRANSFER.word(0), _field_by_event(layouts, "amount"))


SENT = Decoder(
    name="allbridge_sent",
    events=tuple(_SEND_LAYOUTS),
    where=f"address IN {_CONTRACTS} OR {topic_address('topic2')} = allbridge_oft",
    siblings=(_TRANSFER,),
    fields={
        "correlation_id": _field_by_event(_SEND_LAYOUTS, "id"),
        "depositor": _field_by_event(_SEND_LAYOUTS, "wallet"),
        "recipient": add_hex_prefix(word(2)),
        "token_address": _TRANSFER.emitter,
        "raw_amount": _raw_amount(_SEND_LAYOUTS),
        "destination_chain_id": _field_by_event(_SEND_LAYOUTS, "chain"),
    },
)

RECEIVED = Decoder(
    name="allbridge_received",
    events=tuple(_RECEIVE_LAYOUTS),
    where=f"address IN {_CONTRACTS} OR {topic_address('topic1')} IN {_CONTRACTS}",
    siblings=(_TRANSFER,),
    fields={
        "correlation_id": _field_by_event(_RECEIVE_LAYOUTS, "id"),
        "recipient": _field_by_event(_RECEIVE_LAYOUTS, "wallet"),
        "token_address": _TRANSFER.emitter,
        "raw_amount": _raw_amount(_RECEIVE_LAYOUTS),
    },
)

ALLBRIDGE = Bridge(
    name="Allbridge",
    slug="allbridge",
    deposits=BridgeSide(
        SENT,
        id="correlation_id",
        wallet="depositor",
        token="token_address",
        amount="raw_amount",
        pending_chain=literal(UNKNOWN_CHAIN),
        pending_token=_TRANSFER.emitter,
    ),
    fills=BridgeSide(
        RECEIVED, id="correlation_id", token="token_address", amount="raw_amount"
    ),
    flow_per_transaction=True,
)
