"""Stargate V1 decoders. Transfers are message packets with a nonce per source chain and bridge."""

from bridgeflow.bridges.definitions import (
    FIRST_TRANSFER,
    NATIVE_TOKEN_SQL,
    TX_SENDER,
    Amount,
    Bridge,
    Decoder,
    SiblingExpansion,
    SiblingLog,
    BridgeSide,
    payee,
)
from bridgeflow.functions.abi import (
    hex_to_bigint,
    add_hex_prefix,
    topic_address,
    word,
    word_address,
)
from bridgeflow.functions.literals import case_when, coalesce_sql, literal, translate

# Chain ids assigned by the messaging layer.
MESSAGING_CHAIN_IDS = {
    "ethereum": 101,
    "avalanche": 106,
    "arbitrum": 110,
    "optimism": 111,
}

# Send events, highest priority first, with the payload word index of each field.
_SEND_WORD_INDEXES = {
    "Swap": {"chain": 0, "pool": 1, "amount": 3},
    "RedeemRemote": {"chain": 0, "pool": 1, "amount": 4},
    "RedeemLocal": {"chain": 3, "pool": 4, "amount": 2},
    "SendToChain": {"chain": 0, "amount": 2},
    "SendCredits": {"chain": 0, "pool": 1, "amount": 2},
}

_IS_SUPPORTED_CHAIN = "stargate_v1_bridge IS NOT NULL"
_PACKET = SiblingLog("packet", ("Packet",), words=3)
_SENT_NONCE = f"coalesce({hex_to_bigint(f'substr({_PACKET.word(2)}, 1, 16)')}, 0)"


def _send_word(field: str) -> str:
    """Return SQL that selects the payload word for `field` based on the send event type."""
    word_by_event = {
        event: word(indexes[field])
        for event, indexes in _SEND_WORD_INDEXES.items()
        if field in indexes
    }
    return case_when("event_name", word_by_event)


SENT = Decoder(
    name="stargate_v1_sent",
    events=tuple(_SEND_WORD_INDEXES),
    where=_IS_SUPPORTED_CHAIN,
    siblings=(FIRST_TRANSFER,),
    needs_transaction=True,
    rank=translate(
        "event_name", {event: rank for rank, event in enumerate(_SEND_WORD_INDEXES)}
    ),
    repeat=SiblingExpansion(_PACKET, _SENT_NONCE),
    fields={
        "nonce": _SENT_NONCE,
        "event_type": "event_name",
        "source_chain_id": f"cast({translate('chain', MESSAGING_CHAIN_IDS)} AS bigint)",
        "source_bridge_address": "stargate_v1_bridge",
        "depositor": TX_SENDER,
        "pool_address": "address",
        "token_sent_address": f"coalesce({FIRST_TRANSFER.emitter}, address, {NATIVE_TOKEN_SQL})",
        "destination_chain_id": hex_to_bigint(_send_word("chain")),
        "destination_pool_id": hex_to_bigint(_send_word("pool")),
        "amount_sent": Amount(_send_word("amount")),
    },
)

# Pool events that report the payout for a received packet, highest priority first.
_RECEIVE = SiblingLog("receive", ("Receive",))
_FROM_CHAIN = SiblingLog("receive_from_chain", ("ReceiveFromChain",), words=3)
_TOKEN = SiblingLog("receive_token", ("ReceiveToken",), words=3)
_SWAP = SiblingLog("swap_remote", ("SwapRemote",), words=2)
_REDEEM_REMOTE = SiblingLog("redeem_remote", ("RedeemRemoteCallback",), words=4)
_REDEEM_LOCAL = SiblingLog("redeem_local", ("RedeemLocalCallback",), words=5)
_DELIVERY_SIBLINGS = (
    _RECEIVE,
    _FROM_CHAIN,
    _TOKEN,
    _SWAP,
    _REDEEM_REMOTE,
    _REDEEM_LOCAL,
)

RECEIVED = Decoder(
    name="stargate_v1_received",
    events=("PacketReceived",),
    where=_IS_SUPPORTED_CHAIN,
    siblings=(FIRST_TRANSFER, *_DELIVERY_SIBLINGS),
    requires=" OR ".join(sibling.present for sibling in _DELIVERY_SIBLINGS),
    once_per=hex_to_bigint(word(1)),
    fields={
        "nonce": hex_to_bigint(word(1)),
        "event_type": coalesce_sql(
            *(
                f"if({sibling.present}, {literal(sibling.events[0])}, NULL)"
                for sibling in _DELIVERY_SIBLINGS
            )
        ),
        "source_chain_id": hex_to_bigint(topic_address("topic1")),
        "source_bridge_address": add_hex_prefix(f"substr({word(4)}, 1, 40)"),
        "recipient": coalesce_sql(
            _RECEIVE.topic_address(2),
            _FROM_CHAIN.topic_address(2),
            payee(FIRST_TRANSFER),
            word_address(_TOKEN.word(1)),
            word_address(_SWAP.word(0)),
            word_address(_REDEEM_REMOTE.word(2)),
            word_address(_REDEEM_LOCAL.word(3)),
        ),
        "pool_address": coalesce_sql(
            *(sibling.emitter for sibling in _DELIVERY_SIBLINGS)
        ),
        "token_received_address": coalesce_sql(
            _RECEIVE.topic_address(1),
            _FROM_CHAIN.emitter,
            word_address(_TOKEN.word(0)),
            *(
                sibling.emitter
                for sibling in (FIRST_TRANSFER, _SWAP, _REDEEM_REMOTE, _REDEEM_LOCAL)
            ),
            NATIVE_TOKEN_SQL,
        ),
        "amount_received": Amount(
            _RECEIVE.word(0),
            _FROM_CHAIN.word(0),
            _FROM_CHAIN.word(2),
            _TOKEN.word(2),
            _SWAP.word(1),
            _REDEEM_REMOTE.word(3),
            _REDEEM_LOCAL.word(4),
        ),
    },
)

_ORIGIN_FIELDS = ("source_chain_id", "source_bridge_address")

STARGATE_V1 = Bridge(
    name="Stargate V1",
    slug="stargate_v1",
    deposits=BridgeSide(
        SENT,
        id="nonce",
        id_in_log=False,
        scope=_ORIGIN_FIELDS,
        wallet="depositor",
        token="token_sent_address",
        amount="amount_sent",
    ),
    fills=BridgeSide(
        RECEIVED,
        id="nonce",
        scope=_ORIGIN_FIELDS,
        token="token_received_address",
        amount="amount_received",
    ),
)
