"""Random, deliberately corrupted input tables, made up for the tests.

Ids, hashes, wallets and moments come from small pools, so that they collide all the time, and
versions of one log may differ in anything. That reaches ties which realistic tables never have.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from bridgeflow.functions.chains import NATIVE_TOKEN, ZERO_ADDRESS
from tests import rows
from tests.rows import CHAINS, address, day

EMITTERS = {
    "AcrossDeposit": ["across_spoke"],
    "AcrossFill": ["across_spoke"],
    "CreatedOrder": ["debridge_source"],
    "FulfilledOrder": ["debridge_destination"],
    "RouterSwap": ["debridge_router"],
    "OrderCreated": ["mayan_source"],
    "OrderFulfilled": ["mayan_destination"],
    "LogMessagePublished": ["wormhole_core"],
    "TransferRedeemed": ["wormhole_portal"],
    "Transfer": ["usd", "gold", "junk", "listed"],
}
OTHER_EMITTERS = ["pool", "stargate_v2_router", "allbridge_core", "allbridge_oft"]
PARTIES = [
    "debridge_source",
    "mayan_source",
    "mayan_destination",
    "wormhole_portal",
    "allbridge_oft",
    "ann",
]
EDGE_CASE_ABI_WORDS = [
    2**63 - 1,
    2**63,
    2**64,
    10**38 - 1,
    10**38,
    2**256 - 1,
    "z" * 64,
    "1f".center(64),
    "0X" + "A".rjust(62, "0"),
    "-1".rjust(64, "0"),
    "1\n".rjust(64, "0"),
    "é".rjust(64, "0"),
    "0abc",
]
FEED_TOKENS = [
    None,
    NATIVE_TOKEN,
    *map(address, ["usd", "usd", "gold", "junk", "pool"]),
]
EXTRA_REGISTRY_ENTRIES = [
    ("contract", "listed"),
    ("contract", "across_spoke"),
    ("note", "usd"),
]
DAYS = [-4, -2, 0, 10, 29, 30, 31, 45, 46, 47, 49, 50, 53, 55, 57, 59]
OFFSETS = [0, 0, 0.5, 1, 1800, 1800.5, 3600, 3601, 7200, 7200]
DELAYS = [0.01] * 12 + [-0.01, 2, 4, 9, 25]


class AdversarialDataGenerator(random.Random):
    """Generator of adversarial input data. `tables()` is deterministic for a given seed."""

    def tables(self) -> dict[str, list[dict]]:
        self._deliveries = count()
        logs, transactions = [], []
        for _ in range(2500):
            tx_key = {"tx": f"0x{self.randrange(2500):x}", "chain": self.choice(CHAINS)}
            at = self.moment()
            bridge_event = self.choice(rows.BRIDGE_EVENTS)
            events = [
                bridge_event,
                bridge_event,
                "Packet",
                *["Transfer"] * 8,
                *rows.SIBLING_EVENTS,
            ]
            for event in [bridge_event, *self.choices(events, k=self.randrange(6))]:
                logs.append(self.log(event, self.rarely(self.moment(), at), tx_key))
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2])):
                transactions.append(
                    self.transaction(self.rarely(self.moment(), at), tx_key)
                )
        deposits, fills = self.feeds()
        generated_tables = {
            "raw_logs": logs,
            "raw_transactions": transactions,
            "feed_deposits": deposits,
            "feed_fills": fills,
            "coin_quotes": [self.quote() for _ in range(60)],
        }
        for table in generated_tables.values():
            table += self.sample(table, len(table) // 20)
            self.shuffle(table)
        return self.configuration() | generated_tables

    def rarely(self, rare_value, default):
        return rare_value if self.random() < 0.06 else default

    def any_case(self, text: str | None) -> str | None:
        return text and self.rarely(text.upper(), text)

    def moment(self) -> datetime:
        return day(self.choice(DAYS), seconds=self.choice(OFFSETS))

    def delivery(self, at: datetime) -> datetime:
        """Return a unique ingestion timestamp, since only exact duplicates may share one."""
        return at + timedelta(
            days=self.choice(DELAYS), microseconds=next(self._deliveries)
        )

    def value(self) -> int | str:
        token = address(self.choice(EMITTERS["Transfer"]))
        typical_value = self.choice([self.randrange(60)] * 4 + [token, ZERO_ADDRESS])
        return self.rarely(self.choice(EDGE_CASE_ABI_WORDS), typical_value)

    def log(self, event: str, at: datetime, tx_key: dict) -> dict:
        words = [self.value() for _ in range(10)]
        parties = [
            self.rarely(ZERO_ADDRESS, address(name))
            for name in self.choices(PARTIES, k=3)
        ]
        topics = [self.rarely(party, self.value()) for party in parties]
        match event:
            case "Transfer":
                topics = parties[:2]
            case "AcrossDeposit" | "AcrossFill":
                topics[0] = self.choice([1, 42161, 43114, 999])
                words[:2] = (address(f"asset{self.randrange(25)}") for _ in range(2))
                words[5:7] = (int(self.moment().timestamp()) for _ in range(2))
            case "LogMessagePublished" | "TransferRedeemed":
                topics[:2] = (
                    self.rarely(p, address("wormhole_portal")) for p in parties[:2]
                )
            case "Packet":
                words[2] = self.rarely(words[2], self.randrange(60) << 192)
            case "PacketReceived":
                topics[0] = self.choice([101, 106, 110])
                words[4] = address("stargate_v1_bridge")[2:].ljust(64, "0")
            case "BusDriven":
                topics = []
        emitters = EMITTERS.get(event, OTHER_EMITTERS)
        row = rows.log(
            event,
            self.rarely(self.choice([None, "junk"]), self.choice(emitters)),
            self.rarely(topics[: self.randrange(3)], topics),
            self.rarely(self.choice([None, words[: self.randrange(5)]]), words),
            index=self.rarely(self.choice([None, 0]), self.randrange(12)),
            at=at,
            delivered=self.delivery(at),
            **tx_key,
        )
        return row | {
            "transaction_hash": self.rarely(
                self.rarely(None, tx_key["tx"].upper()), tx_key["tx"]
            ),
            "address": self.any_case(row["address"]),
            "topics": (
                None
                if self.random() < 0.02
                else list(map(self.any_case, row["topics"]))
            ),
            "data": self.any_case(row["data"]),
        }

    def transaction(self, at: datetime, tx_key: dict) -> dict:
        amounts = [
            None,
            None,
            "12",
            "007",
            "",
            " 5",
            "5\n",
            "-5",
            "1e3",
            "9" * 38,
            "1" + "0" * 38,
        ]
        sender = self.choice(PARTIES)
        row = rows.transaction(
            sender=sender, at=at, delivered=self.delivery(at), **tx_key
        )
        value = dict(zip(row["value"], self.choices(amounts, k=2), strict=True))
        return row | {
            "value": self.rarely(None, value),
            "from_address": self.any_case(row["from_address"]),
        }

    def feeds(self) -> tuple[list[dict], list[dict]]:
        deposits, fills = [], []
        for _ in range(2500):
            transfer_id = str(self.randrange(2500))
            at = self.moment()
            wallet, other_wallet = (
                f"w{int(self.paretovariate(0.25)) % 900}" for _ in range(2)
            )
            route = {
                "bridge_name": self.choice(["Testway", "Other bridge", "o'span/2"]),
                "destination_chain": self.choice(CHAINS[:3]),
            }
            deposit = self.feed_event(transfer_id, at, wallet) | route
            deposits.append(self.rarely(deposit | {"destination_chain": None}, deposit))
            for _ in range(self.choice([0, 1, 1, 1, 1, 2])):
                delay = self.choice(
                    [*OFFSETS, -0.5, -1800, 86400, 86401, 604800, 604801]
                )
                payee = self.choice([wallet, other_wallet])
                fills.append(
                    self.feed_event(transfer_id, at + timedelta(0, delay), payee)
                    | route
                )
        return deposits, fills

    def feed_event(self, transfer_id: str, at: datetime, wallet: str) -> dict:
        token = self.choice(FEED_TOKENS)
        boundary_amount = self.choice([0, 10**38 - 1])
        amount = self.rarely(
            boundary_amount, self.randrange(10 ** self.randrange(1, 20))
        )
        return rows.feed_event(
            self.rarely(None, transfer_id),
            at,
            transaction_hash=f"0x{self.randrange(50):x}",
            source_chain=self.choice(CHAINS[:3]),
            user_address=self.rarely(None, self.any_case(address(wallet))),
            token_address=self.any_case(token),
            raw_amount=self.rarely(None, Decimal(amount)),
            ingested_at=self.delivery(at),
        )

    def quote(self) -> dict:
        seq_num = next(self._deliveries)
        coin = self.choice(["usd", "junk", "pool"])
        return {
            "coin_id": f"{self.choice(['ethereum', 'avax', 'avalanche'])}:{address(coin)}",
            "quoted_at": day(DAYS[seq_num % len(DAYS)], seconds=seq_num % 5 * 1800),
            "symbol": self.choice([None, "UNKNOWN", "QUO", "QUO2"]),
            "decimals": self.choice([None, 6, 18]),
            "price": self.choice(
                [None, 0.0, -1.0, float("nan"), float("inf"), 1.5, 2.5, 0.25]
            ),
        }

    def configuration(self) -> dict[str, list[dict]]:
        tables = rows.default_tables()
        tables["bridge_contracts"][1]["mayan_source"] = address("mayan_source").upper()
        tables["bridge_contracts"][2] |= {
            "stargate_v1_bridge": None,
            "stargate_v2_pools": None,
        }
        tables["bridge_contracts"][3] |= {
            "allbridge_oft": None,
            "stargate_v2_pools": [None],
        }
        tables["bridge_registry"] += [
            {"chain": chain, "kind": kind, "entry": address(name).upper()}
            for chain in ("ethereum", "arbitrum", "no'logs")
            for kind, name in EXTRA_REGISTRY_ENTRIES
        ]
        tables["dim_tokens"] += [
            rows.token("usd", "Ethereum", "USD", 4),
            rows.token("usd", "ethereum", None, 2),
            rows.token("gold", "ethereum", ' "Gold", \\ coin\r\n₮ ', None),
            rows.token("gold", "arbitrum", None, 8),
            rows.token("gold", "avalanche", "", 8),
            dict.fromkeys(["token_address", "blockchain", "symbol", "decimals"]),
        ]
        return tables | {"pool_overrides": [rows.token("pool", "ethereum", "POOL", 6)]}
