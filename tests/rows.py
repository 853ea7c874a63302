"""Builders for small input tables. All addresses, hashes and malformed ABI words are synthetic."""

import hashlib
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bridgeflow.bridges import BRIDGES
from bridgeflow.schemas import CONTRACT_ROLES
from bridgeflow.settings import START_DATE
from bridgeflow.sources.inputs import INPUT_SCHEMAS

CHAINS = ("ethereum", "arbitrum", "avalanche", "polygon")
DECODERS = [decoder for bridge in BRIDGES for decoder in bridge.decoders]
BRIDGE_EVENTS = sorted({event for decoder in DECODERS for event in decoder.events})
SIBLING_EVENTS = sorted(
    {e for d in DECODERS for sibling in d.raw_siblings for e in sibling.events}
)


def day(days: float, **timedelta_kwargs: float) -> datetime:
    """Return `START_DATE` plus the given offset. The previous run is on day 50; now is day 60."""
    return START_DATE + timedelta(days=days, **timedelta_kwargs)


def make_event_signature(event: str) -> str:
    return "0x" + hashlib.sha256(event.encode()).hexdigest()


def address(name: str) -> str:
    return make_event_signature(name)[:42]


def word(value: int | str) -> str:
    """Encode an integer or address as a 64-digit hex ABI word; return other strings unchanged."""
    if isinstance(value, int):
        return f"{value:064x}"
    return value[2:].rjust(64, "0") if len(value) == 42 else value


def log(
    event: str,
    emitter: str | None,
    topics: Iterable[int | str] = (),
    words: Iterable[int | str] | None = (),
    *,
    tx: str | None = "0xt1",
    index: int | None = 0,
    chain: str = "ethereum",
    at: datetime = day(1),
    delivered: datetime | None = None,
) -> dict:
    """Build a raw log row for `event`, deriving the contract address from the name `emitter`."""
    return {
        "transaction_hash": tx,
        "log_index": index,
        "chain": chain,
        "block_timestamp": at,
        "block_number": int(at.timestamp()) // 12,
        "address": emitter and address(emitter),
        "topics": [
            make_event_signature(event),
            *("0x" + word(topic) for topic in topics),
        ],
        "data": None if words is None else "0x" + "".join(map(word, words)),
        "ingested_at": delivered or at + timedelta(minutes=1),
    }


def transfer(
    token: str | None, sender: str, recipient: str, amount: int | str, **place
) -> dict:
    return log(
        "Transfer", token, [address(sender), address(recipient)], [amount], **place
    )


def across_deposit(deposit_id: int, token: str = "usd", **place) -> dict:
    words = [address(token), address(token), 2_000_000, 1_900_000]
    place = {"tx": f"0xd{deposit_id}", **place}
    return log(
        "AcrossDeposit",
        "across_spoke",
        [42161, deposit_id, address("ann")],
        words,
        **place,
    )


def across_fill(deposit_id: int, origin: int = 1, **place) -> dict:
    words = [address("usd"), address("usd"), 2_000_000, 1_900_000]
    place = {"tx": f"0xf{deposit_id}", "chain": "arbitrum", **place}
    return log(
        "AcrossFill",
        "across_spoke",
        [origin, deposit_id, address("bot")],
        words,
        **place,
    )


def transaction(
    tx: str = "0xt1",
    value: str | None = "7",
    *,
    sender: str = "sender",
    chain: str = "ethereum",
    at: datetime = day(1),
    delivered: datetime | None = None,
) -> dict:
    return {
        "transaction_hash": tx,
        "chain": chain,
        "block_timestamp": at,
        "block_number": int(at.timestamp()) // 12,
        "from_address": address(sender),
        "value": {"string_value": value, "bignumeric_value": None},
        "ingested_at": delivered or at + timedelta(minutes=1),
    }


def feed_event(
    transfer_id: str | None, at: datetime, wallet: str | None = "ann", **overrides
) -> dict:
    """Build a row compatible with both feed schemas; the fill schema omits `source_chain`."""
    return {
        "transaction_hash": f"0x{transfer_id}-{at.timestamp()}",
        "bridge_name": "Testway",
        "correlation_id": transfer_id,
        "block_timestamp": at,
        "source_chain": "ethereum",
        "destination_chain": "arbitrum",
        "user_address": wallet and address(wallet),
        "token_address": address("usd"),
        "raw_amount": Decimal(1_000_000),
        "ingested_at": at + timedelta(minutes=1),
        **overrides,
    }


def token(name: str, chain: str, symbol: str | None, decimals: int | None) -> dict:
    return {
        "token_address": address(name),
        "blockchain": chain,
        "symbol": symbol,
        "decimals": decimals,
    }


def default_tables() -> dict[str, list[dict]]:
    """Return the default lookup tables.

    Each chain has every contract role (at an address derived from the role name), all bridge
    events registered, and one token.
    """
    roles = {role: address(role) for role in CONTRACT_ROLES}
    return {
        "bridge_contracts": [
            {"chain": chain, **roles, "stargate_v2_pools": [address("pool")]}
            for chain in CHAINS
        ],
        "bridge_registry": [
            {"chain": chain, "kind": "topic", "entry": make_event_signature(event)}
            for chain in CHAINS
            for event in BRIDGE_EVENTS
        ],
        "event_signatures": [
            {"topic0": make_event_signature(event), "event_name": event}
            for event in BRIDGE_EVENTS + SIBLING_EVENTS
        ],
        "dim_tokens": [token("usd", chain, "USD", 6) for chain in CHAINS],
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path.

    Tables that are not provided use their default rows, or are empty if they have no defaults.
    """
    tables = {**default_tables(), **tables}
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
