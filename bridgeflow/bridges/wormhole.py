"""Wormhole token portal: messages are keyed by sequence number and emitting portal address."""

from bridgeflow.bridges.definitions import (
    FIRST_TRANSFER,
    TRANSFER_TO,
    TX_SENDER,
    TRANSFER_EVENTS,
    Amount,
    Bridge,
    Decoder,
    SiblingExpansion,
    SiblingLog,
    BridgeSide,
    token_or_native,
    payee,
)
from bridgeflow.functions.abi import low_integer, topic_address, word
from bridgeflow.functions.chains import ZERO_ADDRESS
from bridgeflow.functions.literals import literal

_SEQUENCE = low_integer(word(0))

# A Transfer to the zero address is a burn, not a payout.
_PAYOUT = SiblingLog(
    "portal_payout", TRANSFER_EVENTS, f"{TRANSFER_TO} != {literal(ZERO_ADDRESS)}"
)

# The core contract publishes messages for many applications; only portal messages transfer tokens.
SENT = Decoder(
    name="portal_sent",
    events=("LogMessagePublished",),
    where=f"address = wormhole_core AND {topic_address('topic1')} = wormhole_portal",
    siblings=(FIRST_TRANSFER,),
    needs_transaction=True,
    once_per=_SEQUENCE,
    fields={
        "portal_bridge_address": "wormhole_portal",
        "sender": TX_SENDER,
        "sequence": _SEQUENCE,
        "nonce": low_integer(word(1)),
        "token_sent_address": token_or_native(FIRST_TRANSFER),
        "amount_sent": Amount(FIRST_TRANSFER.word(0), or_native_value=True),
    },
)

RECEIVED = Decoder(
    name="portal_received",
    events=("TransferRedeemed",),
    where="address = wormhole_portal",
    repeat=SiblingExpansion(_PAYOUT, _PAYOUT.emitter),
    requires=_PAYOUT.present,
    fields={
        "transfer_log_index": _PAYOUT.log_index,
        "emitter_chain_id": low_integer("topic1"),
        "emitter_address": topic_address("topic2"),
        "sequence": low_integer("topic3"),
        "recipient": payee(_PAYOUT),
        "token_received_address": _PAYOUT.emitter,
        "amount_received": Amount(_PAYOUT.word(0)),
    },
)

WORMHOLE = Bridge(
    name="Wormhole",
    slug="wormhole",
    deposits=BridgeSide(
        SENT,
        id="sequence",
        scope=("portal_bridge_address",),
        wallet="sender",
        token="token_sent_address",
        amount="amount_sent",
    ),
    fills=BridgeSide(
        RECEIVED,
        id="sequence",
        scope=("emitter_address",),
        token="token_received_address",
        amount="amount_received",
        position=_PAYOUT.log_index,
    ),
)
