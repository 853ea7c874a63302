"""Build and analyze wallet, token and flow graphs from transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame

from bridgeflow.functions.abi import is_hex
from bridgeflow.functions.chains import ZERO_ADDRESS, chain_name
from bridgeflow.functions.literals import literal
from bridgeflow.functions.times import latest_first, seconds_between, shift_timestamp
from bridgeflow.graphs.components import connected_components
from bridgeflow.graphs.forests import find_roots
from bridgeflow.graphs.pagerank import pagerank
from bridgeflow.graphs.reachability import find_earliest_arrivals
from bridgeflow.ledger.matching import IS_COMPLETED
from bridgeflow.operators.asof import asof_join
from bridgeflow.operators.frames import aggregate, first_per_group, top_n_per_group
from bridgeflow.operators.joins import lookup_join
from bridgeflow.schemas import FLOW_KEY
from bridgeflow.sources.scratch import materialize

MAX_HOP_GAP = timedelta(hours=1)
MAX_ROUND_TRIP_GAP = timedelta(hours=24)

_MOVEMENT_COLUMNS = (
    *FLOW_KEY,
    "destination_chain",
    "status",
    "user_address",
    "recipient_address",
    "deposit_timestamp",
    "fill_timestamp",
)
# A fill can be timestamped before its deposit, so a flow settles at the later of the two.
_SETTLED_AT = "greatest(deposit_timestamp, fill_timestamp)"


def cluster_wallets(flows: DataFrame) -> DataFrame:
    """Cluster wallets that are connected, directly or transitively, by bridge transfers."""
    edges = materialize(flows.selectExpr("user_address", "recipient_address"))
    wallets = materialize(connected_components(edges).toDF("wallet", "cluster_id"))
    sizes = aggregate(wallets, ["cluster_id"], cluster_size="count(*)")
    return lookup_join(wallets, sizes, ["cluster_id"]).selectExpr(
        *wallets.columns, "cluster_size"
    )


def group_tokens(deposits: DataFrame) -> DataFrame:
    """Group tokens into families connected by the input/output pairs of decoded Across deposits."""
    has_valid_tokens = " AND ".join(
        f"{is_hex(token, 40)} AND {token} != {literal(ZERO_ADDRESS)}"
        for token in ("input_token", "output_token")
    )
    pairs = deposits.filter(has_valid_tokens).selectExpr(
        "concat(chain, ':', input_token) AS offered",
        f"concat({chain_name('destination_chain_id')}, ':', output_token) AS requested",
    )
    address_length = len(ZERO_ADDRESS)
    tokens = connected_components(materialize(pairs.dropna().distinct())).selectExpr(
        f"left(node, length(node) - {address_length + 1}) AS blockchain",
        f"right(node, {address_length}) AS token_address",
        "component AS family_id",
    )
    family_stats = aggregate(
        tokens,
        ["family_id"],
        family_size="count(*)",
        chain_count="count(DISTINCT blockchain)",
    )
    tokens_with_stats = lookup_join(tokens, family_stats, ["family_id"])
    return tokens_with_stats.selectExpr(*tokens.columns, "family_size", "chain_count")


def build_journeys(flows: DataFrame, max_gap: timedelta = MAX_HOP_GAP) -> DataFrame:
    """Assign each flow to a journey and return its root flow, hop number and journey size.

    A flow's parent is the latest flow that paid its depositor on its source chain, provided that
    fill occurred at most `max_gap` before the deposit.
    """
    flows = materialize(flows.selectExpr(*_MOVEMENT_COLUMNS))
    flow_key = f"struct({', '.join(FLOW_KEY)})"
    deposits = flows.selectExpr(
        f"{flow_key} AS node",
        "user_address AS wallet",
        "source_chain AS chain",
        "deposit_timestamp AS at",
    )
    fills = flows.filter(IS_COMPLETED).selectExpr(
        "recipient_address AS wallet",
        "destination_chain AS chain",
        f"{_SETTLED_AT} AS at",
        f"struct({latest_first('fill_timestamp')}, {flow_key} AS flow, fill_timestamp) AS offer",
    )
    parents = (
        asof_join(deposits, fills, ["wallet", "chain"], ["at"])
        .filter(f"at <= {shift_timestamp('offer.fill_timestamp', max_gap)}")
        .selectExpr("node", "offer.flow AS parent")
    )
    descendants = find_roots(parents)
    hops = deposits.join(descendants, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root", "coalesce(depth, 0) + 1 AS hop"
    )
    descendant_counts = aggregate(descendants, ["root"], followers="count(*)")
    return lookup_join(hops, descendant_counts, ["root"]).selectExpr(
        "node.*",
        *(f"root.{name} AS root_{name}" for name in FLOW_KEY),
        "hop",
        "coalesce(followers, 0) + 1 AS journey_size",
    )


def find_round_trips(
    flows: DataFrame, max_gap: timedelta = MAX_ROUND_TRIP_GAP
) -> DataFrame:
    """Match completed flows to the first return flow their recipient sends within `max_gap`."""
    flows = materialize(flows.selectExpr(*_MOVEMENT_COLUMNS))
    flow_id = "struct(bridge_name, correlation_id)"
    join_keys = ["wallet", "away", "home"]
    deposits = flows.selectExpr(
        "user_address AS wallet",
        "source_chain AS away",
        "destination_chain AS home",
        "deposit_timestamp AS at",
        f"struct(deposit_timestamp, {flow_id} AS flow) AS offer",
    )
    return_candidates = top_n_per_group(deposits, [*join_keys, "at"], ["offer"], 2)

    # Each fill searches forward from rank 3, skipping both candidates at its fill time. A same-chain
    # self-transfer filled before its deposit could match itself, so it also searches from that deposit.
    can_self_match = """source_chain = destination_chain AND user_address = recipient_address
        AND deposit_timestamp > fill_timestamp"""
    search_positions = """array(
        struct(fill_timestamp AS at, 3 AS place), struct(deposit_timestamp AS at, 1 AS place)
    )"""
    fills = flows.filter(IS_COMPLETED).selectExpr(
        *FLOW_KEY,
        "fill_timestamp",
        "recipient_address AS wallet",
        "destination_chain AS away",
        "source_chain AS home",
        f"inline(slice({search_positions}, 1, if({can_self_match}, 2, 1)))",
    )
    matches = asof_join(
        fills, return_candidates, join_keys, ["at", "place"], forward=True
    )
    valid_matches = matches.filter(
        f"offer.deposit_timestamp <= {shift_timestamp('fill_timestamp', max_gap)}"
        f" AND (away != home OR offer.flow != {flow_id})"
    )
    return first_per_group(valid_matches, FLOW_KEY, ["offer"]).selectExpr(
        *FLOW_KEY,
        "away AS destination_chain",
        "wallet",
        "offer.flow.bridge_name AS return_bridge_name",
        "offer.flow.correlation_id AS return_correlation_id",
        f"{seconds_between('fill_timestamp', 'offer.deposit_timestamp')} AS stay_seconds",
    )


def trace_funds(flows: DataFrame, origin: str | None = None) -> DataFrame:
    """Find wallets reachable by funds from `origin` (default: the wallet with most deposits)."""
    flows = materialize(flows.selectExpr(*_MOVEMENT_COLUMNS).drop(*FLOW_KEY))
    origin_filter = f"= {literal(origin.lower())}" if origin else "IS NOT NULL"
    depositors = aggregate(
        flows.filter(f"user_address {origin_filter}"),
        ["user_address AS node"],
        flow_count="count(*)",
        reached_at="min(deposit_timestamp)",
    )
    top_depositor = depositors.orderBy(
        ["flow_count", "node"], ascending=[False, True]
    ).limit(1)
    origin_node = materialize(top_depositor.drop("flow_count"))
    payments = flows.filter(IS_COMPLETED).selectExpr(
        "user_address AS source",
        "recipient_address AS target",
        "deposit_timestamp AS departs",
        f"{_SETTLED_AT} AS arrives",
    )
    return (
        find_earliest_arrivals(payments, origin_node)
        .join(origin_node.selectExpr("node", "true AS is_origin"), "node", "left")
        .selectExpr("node AS wallet", "reached_at", "is_origin IS TRUE AS is_origin")
    )


def rank_addresses(transfers: DataFrame) -> DataFrame:
    """Compute address PageRank over token transfers, excluding mints, burns and self-transfers."""
    payments = transfers.filter(
        f"payer != payee AND {literal(ZERO_ADDRESS)} NOT IN (payer, payee)"
    )
    ranks = pagerank(payments.selectExpr("payer AS source", "payee AS target"))
    return ranks.withColumnRenamed("node", "address")
