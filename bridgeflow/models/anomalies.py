"""Anomaly scoring of transfers against their peer groups by size, payout, timing and route.

Baselines use quartiles, which are robust to outliers, so no labelled examples are needed. Every
score is on a scale comparable to a z-score.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from bridgeflow.functions.literals import alias_expressions
from bridgeflow.ledger.tokens import (
    UNKNOWN_SYMBOL,
    scale_by_decimals,
    with_flow_token_metadata,
)
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.schemas import FLOW_KEY

# Smaller peer groups give unreliable baselines, so they fall back to the wider peer group.
MIN_PEERS = 20
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class AnomalyFeature:
    """A feature's SQL expression, its peer group keys, and a lower bound on its spread."""

    value: str
    close_peers: str
    wider_peers: str
    min_spread: float


def _asset_expr(side: str) -> str:
    return f"coalesce(nullif({side}.symbol, {UNKNOWN_SYMBOL}), token_{side})"


def _peer_group_key(*key_exprs: str) -> str:
    return f"xxhash64({', '.join(key_exprs)})"


_DEPOSITED_AMOUNT = scale_by_decimals("amount_deposited", "deposited")
# Clamp zero payouts to one base unit so that the logarithm is defined.
_RECEIVED_AMOUNT = scale_by_decimals(
    "if(amount_received < 1, 1, amount_received)", "received"
)
_ASSETS = (_asset_expr("deposited"), _asset_expr("received"))

ANOMALY_FEATURES = {
    "size": AnomalyFeature(
        f"ln({_DEPOSITED_AMOUNT})",
        _peer_group_key(_ASSETS[0]),
        _peer_group_key("deposited.mapped"),
        0.5,
    ),
    "payout": AnomalyFeature(
        f"ln({_RECEIVED_AMOUNT}) - ln({_DEPOSITED_AMOUNT})",
        _peer_group_key(*_ASSETS),
        _peer_group_key(" = ".join(_ASSETS), "deposited.decimals - received.decimals"),
        0.05,
    ),
    "timing": AnomalyFeature(
        "asinh(time_to_fill_seconds)",
        _peer_group_key("bridge_name", "source_chain"),
        _peer_group_key("bridge_name"),
        0.25,
    ),
}
# Routes have no numeric value; they are scored by their rarity among the bridge's transfers.
_ROUTE_FEATURE = AnomalyFeature(
    "0D",
    _peer_group_key("bridge_name", "source_chain", "destination_chain"),
    _peer_group_key("bridge_name"),
    0,
)
_ALL_FEATURES = {**ANOMALY_FEATURES, "route": _ROUTE_FEATURE}
_PEER_GROUPS = {
    f"{name}_{scope}": name for name in _ALL_FEATURES for scope in ("close", "wider")
}


def extract_flow_features(flows: DataFrame, dim_tokens: DataFrame) -> DataFrame:
    """Return each flow's key with the value and peer group keys of every feature."""
    columns = {}
    for name, feature in _ALL_FEATURES.items():
        columns[name] = feature.value
        columns[f"{name}_close"] = feature.close_peers
        columns[f"{name}_wider"] = feature.wider_peers
    return with_flow_token_metadata(flows, dim_tokens).selectExpr(
        *FLOW_KEY, *alias_expressions(columns)
    )


def compute_peer_baselines(features: DataFrame) -> DataFrame:
    """Compute the size, median and spread of every peer group in one pass."""
    stack_args = ", ".join(
        f"'{kind}', {kind}, {feature_name}"
        for kind, feature_name in _PEER_GROUPS.items()
    )
    unpivoted = features.selectExpr(
        f"stack({len(_PEER_GROUPS)}, {stack_args}) AS (kind, peers, value)"
    )
    quartiles = "percentile_approx(value, array(0.25, 0.5, 0.75), 1000)"
    return aggregate(
        unpivoted.filter("value IS NOT NULL"),
        ["kind", "peers"],
        flows="count(*)",
        median=f"{quartiles}[1]",
        spread=f"({quartiles}[2] - {quartiles}[0]) / {_IQR_PER_STDDEV}",
    )


def score_flows(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return per-feature scores, their L2 norm as `anomaly_score`, and the top-scoring feature."""
    for kind in _PEER_GROUPS:
        group_baselines = baselines.filter(f"kind = '{kind}'").selectExpr(
            f"peers AS {kind}", f"struct(flows, median, spread) AS {kind}_norm"
        )
        features = features.join(broadcast_if_small(group_baselines), kind, "left")

    scores = {}
    for name, feature in ANOMALY_FEATURES.items():
        baseline = f"if({name}_close_norm.flows >= {MIN_PEERS}, {name}_close_norm, {name}_wider_norm)"
        z_score = f"abs({name} - {baseline}.median) / greatest({baseline}.spread, {feature.min_spread})"
        scores[f"{name}_score"] = f"coalesce({z_score}, 0)"
    rarity = (
        "coalesce(route_wider_norm.flows, 1) / coalesce(route_close_norm.flows, 0.5)"
    )
    scores["route_score"] = f"sqrt(2 * ln({rarity}))"

    score_structs = ", ".join(
        f"({name}_score AS score, '{name}' AS name)" for name in _ALL_FEATURES
    )
    return features.selectExpr(*FLOW_KEY, *alias_expressions(scores)).selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({score}, 2)' for score in scores)}) AS anomaly_score",
        f"greatest({score_structs}).name AS main_reason",
    )
