"""Across relayer reports: market share and compliance with deadline and exclusivity terms."""

from datetime import datetime

from pyspark.sql import DataFrame

from bridgeflow.functions.chains import CHAIN_IDS, ZERO_ADDRESS
from bridgeflow.functions.literals import literal, translate
from bridgeflow.functions.times import week_start
from bridgeflow.ledger.matching import LEG_SORT_COLUMNS
from bridgeflow.operators.frames import aggregate, first_per_group
from bridgeflow.operators.joins import lookup_join


def market_shares(fills: DataFrame) -> DataFrame:
    """Compute each relayer's share and rank, and the Herfindahl index, per chain and week.

    Relayers with the same fill count have identical metrics, so the window functions run over
    distinct counts. This bounds a window partition covering n fills to sqrt(2n) rows.
    """
    relayer_counts = aggregate(
        fills.filter("relayer IS NOT NULL"),
        ["chain", f"{week_start('block_time')} AS week_start", "relayer"],
        fill_count="count(*)",
    )
    key_cols = ["chain", "week_start", "fill_count"]
    window_spec = "PARTITION BY chain, week_start"
    total_fills = f"sum(fill_count * relayers) OVER ({window_spec})"
    sum_of_squares = f"sum(pow(fill_count, 2) * relayers) OVER ({window_spec})"
    metrics_by_count = aggregate(
        relayer_counts, key_cols, relayers="count(*)"
    ).selectExpr(
        *key_cols,
        f"fill_count / {total_fills} AS share",
        f"sum(relayers) OVER ({window_spec} ORDER BY fill_count DESC) - relayers + 1 AS share_rank",
        f"{sum_of_squares} / pow({total_fills}, 2) AS concentration",
    )
    return lookup_join(relayer_counts, metrics_by_count, key_cols, "inner").selectExpr(
        *relayer_counts.columns, "share", "share_rank", "concentration"
    )


def deadline_outcomes(
    deposits: DataFrame, fills: DataFrame, now: datetime
) -> DataFrame:
    """Classify each deposit by whether it was filled on time and by an eligible relayer."""
    join_keys = ["deposit_id", "origin_chain_id"]
    first_fills = first_per_group(fills, join_keys, LEG_SORT_COLUMNS).selectExpr(
        *join_keys, "block_time AS fill_time", "relayer"
    )
    outcome_expr = f"""CASE
        WHEN fill_time IS NULL
            THEN if(fill_deadline < unix_seconds({literal(now)}), 'expired', 'open')
        WHEN unix_seconds(fill_time) > fill_deadline THEN 'late'
        WHEN exclusive_relayer NOT IN ({literal(ZERO_ADDRESS)}, relayer)
            AND unix_seconds(fill_time) <= exclusivity_deadline THEN 'exclusivity_breach'
        ELSE 'on_time'
    END"""
    origin_chain_expr = f"bigint({translate('chain', CHAIN_IDS)}) AS origin_chain_id"
    joined = lookup_join(
        deposits.selectExpr("*", origin_chain_expr), first_fills, join_keys
    )
    output_cols = [
        "chain",
        "tx_hash",
        "log_index",
        "deposit_id",
        "fill_time",
        "relayer",
    ]
    return joined.selectExpr(*output_cols, f"{outcome_expr} AS outcome")
