"""Reports on bridged volume, in tokens and USD, and on transfer costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from bridgeflow.functions.chains import UNKNOWN_CHAIN, coin_id
from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import latest_first, utc_day
from bridgeflow.ledger.matching import IS_COMPLETED
from bridgeflow.ledger.tokens import (
    UNKNOWN_SYMBOL,
    scale_by_decimals,
    with_flow_token_metadata,
    with_token_metadata,
)
from bridgeflow.operators.asof import asof_join
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.operators.quantiles import quantile, ranked_values
from bridgeflow.schemas import FLOW_KEY
from bridgeflow.sources.scratch import materialize

_ROUTE_COLUMNS = ("bridge_name", "source_chain", "destination_chain")
_COALESCED_ROUTE_COLUMNS = (
    "bridge_name",
    "source_chain",
    f"coalesce(destination_chain, {literal(UNKNOWN_CHAIN)}) AS destination_chain",
)
_HAS_POSITIVE_AMOUNTS = "amount_deposited > 0 AND amount_received > 0"


def route_volumes(enriched_flows: DataFrame) -> DataFrame:
    """Aggregate transfer counts and normalized deposit volume per bridge, route and symbol."""
    volume_expr = "sum(amount_deposited_normalized)"
    return aggregate(
        enriched_flows,
        [*_COALESCED_ROUTE_COLUMNS, "token_deposited_symbol"],
        flow_count="count(*)",
        completed_count=f"count_if({IS_COMPLETED})",
        volume=f"coalesce({volume_expr}, 0)",
        completed_volume=f"coalesce({volume_expr} FILTER (WHERE {IS_COMPLETED}), 0)",
    )


def usd_values(enriched_flows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value each deposit in USD using the latest valid quote at or before its timestamp.

    Unknown tokens get a price but a null USD value, since their decimals are assumed.
    """
    is_known_token = f"token_deposited_symbol != {UNKNOWN_SYMBOL}"
    deposits = enriched_flows.selectExpr(
        *FLOW_KEY,
        "destination_chain",
        "deposit_timestamp",
        f"{coin_id('source_chain', 'token_deposited_address')} AS coin_id",
        f"if({is_known_token}, amount_deposited_normalized, NULL) AS tokens",
    )
    prices = quotes.filter("price > 0 AND price < double('infinity')").selectExpr(
        "coin_id",
        "quoted_at AS deposit_timestamp",
        f"struct({latest_first('quoted_at')}, quoted_at, price) AS offer",
    )
    priced_deposits = asof_join(
        materialize(deposits),
        prices,
        ["coin_id"],
        ["deposit_timestamp"],
        inclusive=True,
    )
    return priced_deposits.selectExpr(
        *FLOW_KEY,
        "destination_chain",
        "deposit_timestamp",
        "offer.quoted_at",
        "offer.price",
        "tokens * offer.price AS usd_value",
    )


def usd_cube(priced_deposits: DataFrame) -> DataFrame:
    """Compute USD volume with all subtotals, pre-aggregating by route to shrink the cube input."""
    route_totals = aggregate(
        priced_deposits,
        _COALESCED_ROUTE_COLUMNS,
        flows="count(*)",
        priced="count(usd_value)",
        usd="sum(usd_value)",
    )
    cube = route_totals.cube(*_ROUTE_COLUMNS).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("flows").alias("flow_count"),
        F.sum("priced").alias("priced_count"),
        F.sum("usd").alias("usd"),
    )
    return cube.selectExpr(
        "total_level",
        *(f"coalesce({name}, 'ALL') AS {name}" for name in _ROUTE_COLUMNS),
        "flow_count",
        "priced_count",
        "coalesce(usd, 0) AS usd_volume",
    )


def chain_balances(flows: DataFrame, token_dim: DataFrame) -> DataFrame:
    """Compute normalized daily inflow, outflow and running balance per chain and symbol."""
    movements = flows.selectExpr("""stack(2,
            false, source_chain, token_deposited, amount_deposited, deposit_timestamp,
            true, destination_chain, token_received, amount_received, fill_timestamp
        ) AS (enters, chain, address, amount, moved_at)""").filter(
        "chain IS NOT NULL AND amount IS NOT NULL"
    )
    known_token_movements = with_token_metadata(
        movements, token_dim, "token", "address", "chain"
    ).filter(f"token.symbol != {UNKNOWN_SYMBOL}")
    normalized_amount = scale_by_decimals("amount", "token")
    daily_totals = aggregate(
        known_token_movements,
        ["chain", "token.symbol AS symbol", f"{utc_day('moved_at')} AS report_day"],
        inflow=f"sum(if(enters, {normalized_amount}, 0))",
        outflow=f"sum(if(enters, 0, {normalized_amount}))",
    )
    return daily_totals.selectExpr("*", "inflow - outflow AS net").selectExpr(
        "*",
        "sum(net) OVER (PARTITION BY chain, symbol ORDER BY report_day) AS cumulative_net",
    )


def payout_ratios(flows: DataFrame, token_dim: DataFrame) -> DataFrame:
    """Summarize received-to-deposited ratios per route, symbol and bridge, excluding swaps."""
    keys = ["source_chain", "destination_chain", "symbol", "bridge_name"]
    same_symbol_flows = (
        with_flow_token_metadata(flows.filter(_HAS_POSITIVE_AMOUNTS), token_dim)
        .filter(
            f"deposited.symbol = received.symbol AND deposited.symbol != {UNKNOWN_SYMBOL}"
        )
        .selectExpr(
            *_ROUTE_COLUMNS,
            "deposited.symbol",
            f"{scale_by_decimals('amount_deposited', 'deposited')} AS sent",
            f"{scale_by_decimals('amount_received', 'received')} AS arrived",
        )
        .selectExpr("*", "try_divide(arrived, sent) AS payout")
    )
    return aggregate(
        ranked_values(
            same_symbol_flows, keys, "payout", sent="sum(sent)", arrived="sum(arrived)"
        ),
        keys,
        flow_count="sum(copies)",
        median_payout=quantile(50),
        worst_payout="min(value)",
        weighted_payout="sum(arrived) / sum(sent)",
    )


def infer_decimals(flows: DataFrame, token_dim: DataFrame) -> DataFrame:
    """Infer decimals for unmapped tokens by majority vote over transfers with one mapped token.

    Both legs of a transfer have roughly the same normalized amount, so the ratio of the raw
    amounts indicates the difference in decimals.
    """
    comparable_flows = flows.filter(_HAS_POSITIVE_AMOUNTS).dropna(
        subset=["token_deposited", "token_received", "destination_chain"]
    )
    decimals_diff = "cast(rint(log10(double(amount_received) / double(amount_deposited))) AS bigint)"
    vote_expr = f"if(deposited.mapped, deposited.decimals + {decimals_diff}, received.decimals - {decimals_diff})"
    votes = (
        with_flow_token_metadata(comparable_flows, token_dim)
        .filter("deposited.mapped != received.mapped")
        .selectExpr(
            "if(deposited.mapped, token_received, token_deposited) AS token_address",
            "lower(if(deposited.mapped, destination_chain, source_chain)) AS blockchain",
            f"{vote_expr} AS vote",
        )
    )
    return aggregate(
        aggregate(votes, votes.columns, count="count(*)"),
        ["token_address", "blockchain"],
        inferred_decimals="min_by(vote, struct(-count, vote))",
        votes="sum(count)",
        agreeing_votes="max(count)",
    )


def contract_liquidity(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and balance per token for `contracts` (chain, address).

    Amounts are exact raw token units. A sum that overflows 38 digits is null, as is every balance
    from that day on.
    """
    account_keys = ["chain", "contract_address", "token_address"]
    movements = transfers.filter("token_address IS NOT NULL").selectExpr(
        "chain",
        "token_address",
        "amount",
        f"{utc_day('block_timestamp')} AS report_day",
        "stack(2, payee, true, payer, false) AS (contract_address, enters)",
    )
    tracked_contracts = broadcast_if_small(contracts.toDF("chain", "contract_address"))
    daily_totals = aggregate(
        movements.join(tracked_contracts, tracked_contracts.columns, "left_semi"),
        [*account_keys, "report_day"],
        movements="count(amount)",
        inflow="try_sum(if(enters, coalesce(amount, 0), 0))",
        outflow="try_sum(if(enters, 0, coalesce(amount, 0)))",
    ).filter("movements > 0")
    running_window = (
        f"OVER (PARTITION BY {', '.join(account_keys)} ORDER BY report_day)"
    )
    has_overflow = f"bool_or(inflow IS NULL OR outflow IS NULL) {running_window}"
    balance = f"try_sum(inflow) {running_window} - try_sum(outflow) {running_window}"
    return daily_totals.selectExpr(
        "* EXCEPT (movements)", f"if({has_overflow}, NULL, {balance}) AS balance"
    )
