"""Mayan Swift decoders. Order logs hold the key; transfers to or from the contract the amount."""

from bridgeflow.bridges.definitions import (
    TRANSFER_TO,
    TRANSFER_FROM,
    TX_SENDER,
    TRANSFER_EVENTS,
    Amount,
    Bridge,
    Decoder,
    SiblingLog,
    BridgeSide,
    token_or_native,
    payee,
)
from bridgeflow.functions.abi import word

_ORDER_KEY = word(0)
_PAYMENT = SiblingLog("mayan_payment", TRANSFER_EVENTS, f"{TRANSFER_TO} = mayan_source")
_PAYOUT = SiblingLog(
    "mayan_payout", TRANSFER_EVENTS, f"{TRANSFER_FROM} = mayan_destination"
)

SENT = Decoder(
    name="mayan_sent",
    events=("OrderCreated",),
    where="address = mayan_source",
    siblings=(_PAYMENT,),
    needs_transaction=True,
    once_per=_ORDER_KEY,
    fields={
        "order_key": _ORDER_KEY,
        "sender": TX_SENDER,
        "token_sent_address": token_or_native(_PAYMENT),
        "amount_sent": Amount(_PAYMENT.word(0), or_native_value=True),
    },
)

# A fill requires a payout Transfer, so orders filled in the native token stay pending.
RECEIVED = Decoder(
    name="mayan_received",
    events=("OrderFulfilled",),
    where="address = mayan_destination",
    siblings=(_PAYOUT,),
    needs_transaction=True,
    requires=_PAYOUT.present,
    once_per=_ORDER_KEY,
    fields={
        "order_key": _ORDER_KEY,
        "recipient": payee(_PAYOUT),
        "token_received_address": token_or_native(_PAYOUT),
        "amount_received": Amount(_PAYOUT.word(0), or_native_value=True),
    },
)

MAYAN = Bridge(
    name="Mayan Swift",
    slug="mayan",
    deposits=BridgeSide(
        SENT,
        id="order_key",
        wallet="sender",
        token="token_sent_address",
        amount="amount_sent",
    ),
    fills=BridgeSide(
        RECEIVED,
        id="order_key",
        token="token_received_address",
        amount="amount_received",
    ),
)
