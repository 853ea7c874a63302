"""deBridge DLN decoders. Ids come from the order logs and tokens from their sibling logs."""

from bridgeflow.bridges.definitions import (
    FIRST_TRANSFER,
    TRANSFER_TO,
    TX_SENDER,
    TRANSFER_EVENTS,
    Amount,
    Bridge,
    Decoder,
    SiblingLog,
    BridgeSide,
    token_or_native,
)
from bridgeflow.functions.abi import add_hex_prefix, word
from bridgeflow.functions.chains import NATIVE_TOKEN, ZERO_ADDRESS
from bridgeflow.functions.literals import translate

_ORDER_ID = add_hex_prefix(word(1))
_PAYMENT = SiblingLog(
    "debridge_payment", TRANSFER_EVENTS, f"{TRANSFER_TO} = debridge_source"
)

# A fulfiller may first swap into the requested token. The router logs the native token as the
# zero address.
_SWAP = SiblingLog("router_swap", ("RouterSwap",), "address = debridge_router", words=4)
_SWAP_OUTPUT = add_hex_prefix(f"substr({_SWAP.word(3)}, -40)")
_SWAPPED_TOKEN = translate(
    _SWAP_OUTPUT, {ZERO_ADDRESS: NATIVE_TOKEN}, otherwise=_SWAP_OUTPUT
)

CREATED = Decoder(
    name="debridge_created",
    events=("CreatedOrder",),
    where="address = debridge_source",
    siblings=(_PAYMENT,),
    needs_transaction=True,
    fields={
        "order_id": _ORDER_ID,
        "sender": TX_SENDER,
        "token_sent_address": token_or_native(_PAYMENT),
        "amount_sent": Amount(_PAYMENT.word(0), or_native_value=True),
    },
)

FULFILLED = Decoder(
    name="debridge_fulfilled",
    events=("FulfilledOrder",),
    where="address = debridge_destination",
    siblings=(_SWAP, FIRST_TRANSFER),
    needs_transaction=True,
    fields={
        "order_id": _ORDER_ID,
        "fulfiller": TX_SENDER,
        "token_received_address": f"coalesce({_SWAPPED_TOKEN}, {token_or_native(FIRST_TRANSFER)})",
        "amount_received": Amount(word(2), word(1)),
    },
)

DEBRIDGE = Bridge(
    name="deBridge DLN",
    slug="debridge",
    deposits=BridgeSide(
        CREATED,
        id="order_id",
        wallet="sender",
        token="token_sent_address",
        amount="amount_sent",
    ),
    fills=BridgeSide(
        FULFILLED,
        id="order_id",
        token="token_received_address",
        amount="amount_received",
    ),
)
