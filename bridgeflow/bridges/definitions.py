"""Classes and SQL helpers for defining bridges declaratively.

Conditions and fields are SQL expressions over one lower-cased log. They can reference `address`,
`topic0` to `topic3`, `data`, `event_name`, and the chain's contract role columns (`across_spoke`,
...). A decoder can also reference its declared sibling logs, and its transaction as `tx`.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from bridgeflow.functions import abi
from bridgeflow.functions.chains import NATIVE_TOKEN
from bridgeflow.functions.literals import coalesce_sql, literal, is_in

DEPOSIT = "deposit"
FILL = "fill"


@dataclass(frozen=True, eq=False)
class LogPattern:
    """A filter for logs whose event is in `events` (any, if empty) and that satisfy `where`."""

    name: str
    events: tuple[str, ...] = ()
    where: str = "true"

    @property
    def condition(self) -> str:
        event_filter = is_in("event_name", self.events) if self.events else "true"
        return f"({event_filter} AND ({self.where}))"


@dataclass(frozen=True, eq=False)
class SiblingLog(LogPattern):
    """The first log in the same transaction that matches a pattern, or null if none matches.

    Siblings are looked up in the raw logs, or in the staged logs if `staged_only` is set. The
    payload passed to the decoder is truncated to the number of ABI words given by `words`.
    """

    staged_only: bool = False
    words: int = 1

    @property
    def present(self) -> str:
        return f"{self.name} IS NOT NULL"

    @property
    def log_index(self) -> str:
        return f"{self.name}.log_index"

    @property
    def emitter(self) -> str:
        return f"{self.name}.address"

    def topic_address(self, index: int) -> str:
        """Return SQL for the address in topic 1 or 2. Siblings do not retain other topics."""
        return f"{self.name}.party{index}"

    def word(self, index: int) -> str:
        if index >= self.words:
            raise ValueError(f"the sibling {self.name} carries only {self.words} words")
        return abi.word(index, f"{self.name}.data")


class Amount:
    """An amount parsed from the first valid hex word, optionally falling back to `tx.value`."""

    def __init__(self, *words: str, or_native_value: bool = False):
        self.words = words
        self.native_text = "tx.value" if or_native_value else "cast(NULL AS string)"

    def __str__(self) -> str:
        return coalesce_sql(
            *map(abi.amount, self.words), abi.decimal_amount(self.native_text)
        )


@dataclass(frozen=True, eq=False)
class SiblingExpansion:
    """A rule that emits one decoded row per distinct `value` among logs matching `sibling`."""

    sibling: SiblingLog
    value: str


@dataclass(frozen=True, eq=False, kw_only=True)
class Decoder(LogPattern):
    """Decodes staged logs that match a pattern into rows of `fields`.

    A log is dropped if `needs_transaction` is set and its transaction is missing, or if it fails
    the `requires` predicate, which may reference `siblings`. Logs within a transaction are
    deduplicated on `once_per`, keeping the lowest `rank` and breaking ties by log index. If
    `repeat` is set, one log per transaction is selected this way and expanded to multiple rows.
    """

    fields: Mapping[str, str | Amount]
    siblings: tuple[SiblingLog, ...] = ()
    needs_transaction: bool = False
    requires: str = "true"
    once_per: str | None = None
    rank: str = "0"
    repeat: SiblingExpansion | None = None

    @property
    def requirement(self) -> str:
        return f"({self.requires})" + (
            " AND tx IS NOT NULL" if self.needs_transaction else ""
        )

    @property
    def identity(self) -> str:
        """The SQL expression for the deduplication key within a transaction."""
        return (
            self.repeat.sibling.log_index
            if self.repeat
            else self.once_per or "log_index"
        )

    @property
    def staged_siblings(self) -> list[SiblingLog]:
        return [sibling for sibling in self.siblings if sibling.staged_only]

    @property
    def raw_siblings(self) -> list[SiblingLog]:
        expansion_siblings = [self.repeat.sibling] if self.repeat else []
        return [
            sibling for sibling in self.siblings if not sibling.staged_only
        ] + expansion_siblings

    @property
    def reads_raw_tables(self) -> bool:
        return self.needs_transaction or bool(self.raw_siblings)

    @property
    def reads_log_alone(self) -> bool:
        return not (self.reads_raw_tables or self.siblings or self.once_per)

    def reads_parties(self, outputs: Iterable[str | Amount]) -> bool:
        """Return whether the decoder's rules or `outputs` reference a sibling's topic address."""
        rules = [self.requires, self.identity, self.rank]
        return any(".party" in str(sql) for sql in (*rules, *outputs))

    def first_row_only(self) -> Self:
        """Return a decoder that emits only the first row of each transaction's expansion."""
        if not self.repeat:
            return self
        siblings = (*self.siblings, self.repeat.sibling)
        return replace(self, siblings=siblings, once_per="''", repeat=None)


@dataclass(frozen=True, eq=False)
class BridgeSide:
    """Maps decoder fields to the id, wallet, token and amount of a deposit or fill.

    `scope` lists additional join keys for matching deposits to fills. `pending_chain` and
    `pending_token` are SQL expressions for the destination chain and token of an unfilled deposit.
    `position` orders rows within a transaction. `id_in_log` is false if the id comes from the
    decoder's sibling expansion (`repeat.value`).
    """

    decoder: Decoder
    id: str
    token: str
    amount: str
    wallet: str | None = None
    scope: tuple[str, ...] = ()
    pending_chain: str = "NULL"
    pending_token: str = "NULL"
    position: str = "log_index"
    id_in_log: bool = True


@dataclass(frozen=True, eq=False)
class Bridge:
    """A bridge definition. `name` identifies it in the ledger and `slug` names its stored table.

    By default, a flow is the earliest deposit per id and chain. With `flow_per_transaction`, it
    is the earliest deposit per transaction hash, and ids need not be unique.
    """

    name: str
    slug: str
    deposits: BridgeSide
    fills: BridgeSide
    flow_per_transaction: bool = False

    @property
    def decoders(self) -> tuple[Decoder, Decoder]:
        return self.deposits.decoder, self.fills.decoder


NATIVE_TOKEN_SQL = literal(NATIVE_TOKEN)
TX_SENDER = "lower(tx.from_address)"

# A Transfer is emitted by the token contract, with the sender and recipient in its topics and the
# amount in its payload.
TRANSFER_EVENTS = ("Transfer",)
TRANSFER_FROM = abi.topic_address("topic1")
TRANSFER_TO = abi.topic_address("topic2")
FIRST_TRANSFER = SiblingLog("transfer", TRANSFER_EVENTS)


def payee(transfer: SiblingLog) -> str:
    return transfer.topic_address(2)


def token_or_native(transfer: SiblingLog) -> str:
    """Return SQL for the Transfer's token address, or the native token if there is no Transfer."""
    return f"coalesce({transfer.emitter}, {NATIVE_TOKEN_SQL})"
