"""Stargate V2: single and batched ("bus") sends, matched to their fills by message GUID."""

from bridgeflow.bridges.definitions import (
    FIRST_TRANSFER,
    NATIVE_TOKEN_SQL,
    TX_SENDER,
    Amount,
    Bridge,
    Decoder,
    SiblingLog,
    BridgeSide,
)
from bridgeflow.functions.abi import hex_to_bigint, topic_address, word

_FROM_POOL = "array_contains(stargate_v2_pools, address)"
_FROM_ROUTER = "address = stargate_v2_router"
_ROUTER_LOG = SiblingLog("router_log", where=_FROM_ROUTER, words=0)

# Batched sends store the GUID in the payload, without the 0x prefix it has in receive events.
_SENT_GUID = f"coalesce(topic1, {word(3)})"
_EVENT_AMOUNT = f"CASE WHEN event_name = 'OFTSent' THEN {word(1)} END"

SENT = Decoder(
    name="stargate_v2_sent",
    events=("OFTSent", "BusDriven", "BusRode"),
    where=f"{_FROM_ROUTER} OR {_FROM_POOL}",
    siblings=(FIRST_TRANSFER,),
    needs_transaction=True,
    once_per=_SENT_GUID,
    fields={
        "guid": _SENT_GUID,
        "event_type": "event_name",
        "pool_address": "address",
        "sender": f"coalesce({topic_address('topic2')}, {TX_SENDER})",
        "destination_endpoint_id": hex_to_bigint(word(0)),
        "token_sent_address": f"coalesce({FIRST_TRANSFER.emitter}, address)",
        "amount_sent": Amount(
            _EVENT_AMOUNT, FIRST_TRANSFER.word(0), or_native_value=True
        ),
    },
)

RECEIVED = Decoder(
    name="stargate_v2_received",
    events=("OFTReceived",),
    siblings=(FIRST_TRANSFER, _ROUTER_LOG),
    needs_transaction=True,
    requires=f"{_FROM_POOL} OR {_ROUTER_LOG.present}",
    once_per="topic1",
    fields={
        "guid": "topic1",
        "pool_address": "address",
        "receiver": topic_address("topic3"),
        "source_endpoint_id": hex_to_bigint(word(0)),
        "token_received_address": f"coalesce({FIRST_TRANSFER.emitter}, address, {NATIVE_TOKEN_SQL})",
        "amount_received": Amount(word(1)),
    },
)

STARGATE_V2 = Bridge(
    name="Stargate V2",
    slug="stargate_v2",
    deposits=BridgeSide(
        SENT,
        id="guid",
        wallet="sender",
        token="token_sent_address",
        amount="amount_sent",
    ),
    fills=BridgeSide(
        RECEIVED, id="guid", token="token_received_address", amount="amount_received"
    ),
)
