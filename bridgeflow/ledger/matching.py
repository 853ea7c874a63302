"""Match deposits to fills.

Ids can be reused and fills can be duplicated. Both sides are deduplicated to the earliest row per
key before the join, so it stays many-to-one even when the data is heavily skewed to a single id.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from bridgeflow.bridges import BRIDGES
from bridgeflow.bridges.decoding import decode_legs
from bridgeflow.bridges.definitions import DEPOSIT, FILL, Bridge
from bridgeflow.functions.literals import literal, is_in
from bridgeflow.functions.times import seconds_between
from bridgeflow.ledger.staging import staged_logs
from bridgeflow.operators.frames import first_per_group, union_all
from bridgeflow.operators.joins import lookup_join
from bridgeflow.schemas import COMPLETED, FLOW, PENDING, conform_to_schema
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize

LEG_SORT_COLUMNS = ("block_time", "tx_hash", "chain", "log_index")
MATCH_KEY = ("correlation_id", "bridge_name", "scope")
DEPOSIT_KEY = ("correlation_id", "bridge_name", "chain")

IS_DEPOSIT = f"side = {literal(DEPOSIT)}"
IS_FILL = f"side = {literal(FILL)}"
HAS_ID = "correlation_id IS NOT NULL"
IS_PENDING = f"status = {literal(PENDING)}"
IS_COMPLETED = f"status = {literal(COMPLETED)}"


def status(fill_hash: str) -> str:
    """Return a SQL expression for transfer status: pending if `fill_hash` is null, else completed."""
    return f"if({fill_hash} IS NULL, {literal(PENDING)}, {literal(COMPLETED)})"


def build_legs(
    inputs: Inputs, bridges: Iterable[Bridge] = BRIDGES, *, every_fill: bool = False
) -> DataFrame:
    """Stage and decode the raw tables. Legs are read more than once, so they are materialized."""
    return materialize(
        decode_legs(inputs, staged_logs(inputs), bridges, every_fill=every_fill)
    )


def build_ledger(inputs: Inputs) -> DataFrame:
    """Build the ledger for all bridges directly from the raw tables, without storing any layer."""
    return build_ledger_flows(build_legs(inputs))


def filter_matchable_legs(
    legs: DataFrame, bridges: Iterable[Bridge] = BRIDGES
) -> DataFrame:
    """Return legs that have an id, keeping one deposit per transaction for transaction-grain bridges."""
    return union_all(
        [
            *_split_deposits_by_grain(legs, bridges),
            legs.filter(f"{IS_FILL} AND {HAS_ID}"),
        ]
    )


def deduplicate_deposits(
    legs: DataFrame, bridges: Iterable[Bridge] = BRIDGES
) -> DataFrame:
    """Return the earliest matchable deposit for each ledger key."""
    by_id, by_transaction = _split_deposits_by_grain(legs, bridges)
    return first_per_group(
        by_id.unionByName(by_transaction), DEPOSIT_KEY, LEG_SORT_COLUMNS
    )


def build_ledger_flows(
    legs: DataFrame,
    bridges: Iterable[Bridge] = BRIDGES,
    default_destination: str | None = None,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger with one row per (bridge_name, correlation_id, source_chain).

    Most deposits do not specify a destination, so pending rows fall back to `default_destination`.
    Pass the output of `build_bridge_flows` for these legs as `matched` to reuse it. Only
    transaction-grain bridges are then rematched, since the others are already at the ledger's grain.
    """
    reused_flows = []
    if matched is not None:
        reused_flows.append(matched.filter(f"NOT {has_transaction_grain(bridges)}"))
        legs = legs.filter(has_transaction_grain(bridges))
    new_flows = match_deposits_to_fills(
        deduplicate_deposits(legs, bridges), legs.filter(IS_FILL), hot_ids=False
    )
    flows = union_all([*reused_flows, new_flows])
    return (
        flows.fillna(default_destination, "destination_chain")
        if default_destination
        else flows
    )


def build_bridge_flows(
    legs: DataFrame, bridges: Iterable[Bridge] = BRIDGES
) -> DataFrame:
    """Build flows at each bridge's own grain: per id and chain, or per deposit transaction."""
    by_id, by_transaction = _split_deposits_by_grain(legs, bridges)
    deposits = first_per_group(by_id, DEPOSIT_KEY, LEG_SORT_COLUMNS)
    fills = legs.filter(IS_FILL)
    is_transaction_grain = has_transaction_grain(bridges)
    flows = match_deposits_to_fills(
        deposits, fills.filter(f"NOT {is_transaction_grain}"), hot_ids=False
    )
    return flows.unionByName(
        match_deposits_to_fills(by_transaction, fills.filter(is_transaction_grain))
    )


def match_deposits_to_fills(
    deposits: DataFrame, fills: DataFrame, *, hot_ids: bool = True
) -> DataFrame:
    """Return one flow per deposit leg, joined to its earliest fill regardless of chain or time.

    Pass `hot_ids=False` if deposits are already deduplicated by id and chain. The join then needs
    no skew handling, which avoids a second shuffle of the fills.
    """
    fill_struct = "struct(chain, tx_hash, log_index, block_time, token, amount) AS fill"
    earliest_fills = first_per_group(
        fills.selectExpr(*MATCH_KEY, fill_struct),
        MATCH_KEY,
        [f"fill.{name}" for name in LEG_SORT_COLUMNS],
    )
    if hot_ids:
        joined = lookup_join(deposits, earliest_fills, MATCH_KEY)
    else:
        joined = deposits.join(earliest_fills, list(MATCH_KEY), "left")
    flows = joined.selectExpr(
        "bridge_name",
        "correlation_id",
        "chain AS source_chain",
        "coalesce(fill.chain, pending_chain) AS destination_chain",
        "block_time AS deposit_timestamp",
        "fill.block_time AS fill_timestamp",
        f"{seconds_between('block_time', 'fill.block_time')} AS time_to_fill_seconds",
        f"{status('fill.tx_hash')} AS status",
        "wallet AS user_address",
        "tx_hash AS deposit_tx_hash",
        "fill.tx_hash AS destination_tx_hash",
        "token AS token_deposited",
        "coalesce(fill.token, pending_token) AS token_received",
        "amount AS amount_deposited",
        "fill.amount AS amount_received",
    )
    return conform_to_schema(flows, FLOW, "matched flows")


def has_transaction_grain(bridges: Iterable[Bridge]) -> str:
    """Return a SQL predicate matching legs or flows of `bridges` with one flow per transaction."""
    return is_in("bridge_name", [b.name for b in bridges if b.flow_per_transaction])


def _split_deposits_by_grain(
    legs: DataFrame, bridges: Iterable[Bridge]
) -> tuple[DataFrame, DataFrame]:
    """Split deposits with an id by grain, keeping the earliest per transaction at transaction grain."""
    is_transaction_grain = has_transaction_grain(bridges)
    deposits = legs.filter(f"{IS_DEPOSIT} AND {HAS_ID}")
    return (
        deposits.filter(f"NOT {is_transaction_grain}"),
        first_per_group(
            deposits.filter(is_transaction_grain),
            ["tx_hash", "bridge_name"],
            LEG_SORT_COLUMNS,
        ),
    )
