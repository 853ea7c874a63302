"""PageRank on a directed multigraph."""

from pyspark.sql import DataFrame

from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import lookup_join
from bridgeflow.sources.scratch import materialize

ITERATIONS_PER_JOB = 5
_DANGLING_POOL_ID = -1


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the `score`, `in_edges` and `out_edges` of every `node` in `edges` (source, target).

    Parallel edges each count. Dangling nodes (those with no outgoing edges) distribute their
    score uniformly across all nodes.
    """
    edge_counts = materialize(aggregate(edges, ["source", "target"], copies="count(*)"))
    endpoints = edge_counts.selectExpr(
        "stack(2, source, 0L, copies, target, copies, 0L) AS (node, ins, outs)"
    )
    degrees = aggregate(endpoints, ["node"], in_edges="sum(ins)", out_edges="sum(outs)")
    nodes = materialize(degrees.selectExpr("*", "monotonically_increasing_id() AS id"))
    node_count, dangling_count = nodes.selectExpr(
        "count(*)", "count_if(out_edges = 0)"
    ).first()
    base_score = (
        f"if(id = {_DANGLING_POOL_ID}, {dangling_count}, 1) / {max(node_count, 1)}"
    )

    links = materialize(_build_weighted_edges(edge_counts, nodes, max(node_count, 1)))
    scores = (
        links.selectExpr("target AS id")
        .distinct()
        .selectExpr("id", f"{base_score} AS score")
    )
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(links, scores, ["id"], "inner")
        inflows = aggregate(contributions, ["target"], inflow="sum(score * weight)")
        scores = inflows.withColumnRenamed("target", "id").selectExpr(
            "id", f"{1 - damping}D * {base_score} + {damping}D * inflow AS score"
        )
        if iteration % ITERATIONS_PER_JOB == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.join(scores, "id").selectExpr("node", "score", "in_edges", "out_edges")


def _build_weighted_edges(
    edge_counts: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Compute the transition `weight` from each node `id` to its `target`.

    A virtual pool node tracks the total score of all dangling nodes: it receives a copy of their
    incoming contributions and redistributes its score uniformly. This replaces the global sum
    that each iteration would otherwise need with ordinary edges.
    """
    sources = nodes.selectExpr("node AS source", "id", "out_edges")
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "out_edges = 0 AS is_dead_end"
    )
    direct_edges = edge_counts.join(sources, "source").join(targets, "target")
    pool_edges = targets.selectExpr(
        "*", f"{_DANGLING_POOL_ID}L AS id", f"1 / {node_count} AS weight"
    )
    all_edges = union_all(
        [direct_edges.selectExpr("*", "copies / out_edges AS weight"), pool_edges]
    )
    with_pool_inflows = all_edges.selectExpr(
        "id",
        f"stack(2, target_id, weight, {_DANGLING_POOL_ID}L, if(is_dead_end, weight, 0D)) AS (target, share)",
    )
    filtered_edges = with_pool_inflows.filter(f"share > 0 OR id = {_DANGLING_POOL_ID}")
    return aggregate(filtered_edges, ["id", "target"], weight="sum(share)")
