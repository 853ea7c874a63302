"""Test graph algorithms against brute-force results, with edges in multiple partitions."""

import random

import numpy as np
import pytest

from bridgeflow.graphs.components import connected_components
from bridgeflow.graphs.forests import find_roots
from bridgeflow.graphs.pagerank import pagerank
from bridgeflow.graphs.queries import address_rank, fund_trace
from bridgeflow.graphs.reachability import find_earliest_arrivals
from bridgeflow.sql_models import render_query_sql
from tests.compare import run_duckdb_query, values
from tests.rows import address, day, feed_event


@pytest.fixture
def several_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_connected_components_on_long_path_star_and_isolated_nodes(
    spark, several_partitions
):
    nodes = [f"{number:03}" for number in range(600)] + ["é", "\U0001f600", "\uffff"]
    random.Random(3).shuffle(nodes)
    path, star = nodes[:400], nodes[400:]
    edges = [
        *zip(path, path[1:], strict=False),
        *((star[0], leaf) for leaf in star * 2),
    ]
    edges += [("x", "x"), ("y", None), (None, None)]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    expected = {
        node: min(group) for group in (path, star, ["x"], ["y"]) for node in group
    }
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_find_roots_in_deep_forest(spark):
    parents = [(node, node - 1) for node in range(1, 70)] + [(101, 100), (102, 100)]
    roots_df = find_roots(spark.createDataFrame(parents, "node int, parent int"))
    expected = [(node, 0, node) for node in range(1, 70)] + [
        (101, 100, 1),
        (102, 100, 1),
    ]
    assert sorted(roots_df.collect()) == expected


def test_earliest_arrivals_match_iterative_edge_relaxation(spark, several_partitions):
    rng, edges = random.Random(4), []
    for _ in range(500):
        departure = rng.randrange(40) * 20_000
        endpoints = [str(rng.randrange(120)) for _ in range(2)]
        edges.append(
            (*endpoints, departure, departure + rng.choice([0, 0, 30_000, 400_000]))
        )
    expected = {"0": 100_000}
    for _ in edges:
        for source, target, departure, arrival in edges:
            if expected.get(source, np.inf) <= departure:
                expected[target] = min(expected.get(target, np.inf), arrival)

    edges_df = spark.createDataFrame(
        edges, "source string, target string, d long, a long"
    ).selectExpr(
        "source",
        "target",
        "timestamp_seconds(d) AS departs",
        "timestamp_seconds(a) AS arrives",
    )
    origin_df = spark.sql("SELECT '0' AS node, timestamp_seconds(100000) AS reached_at")
    actual = values(
        find_earliest_arrivals(edges_df, origin_df), "node", "unix_seconds(reached_at)"
    )
    assert len(expected) > 20
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    ("start", "expected"),
    [(5, [("a", 5), ("b", 5), ("c", 9)]), (6, [("a", 6)]), ("NULL", [("a", None)])],
)
def test_edge_departure_time_is_inclusive(spark, start, expected):
    edges_df = spark.sql("""
        SELECT source, target, timestamp_seconds(d) AS departs, timestamp_seconds(a) AS arrives
        FROM VALUES ('a', 'a', 7, 7), ('a', 'b', 5, 5), ('b', 'c', 4, 4), ('b', 'c', 5, 9)
            AS edges(source, target, d, a)
    """)
    origin_df = spark.sql(
        f"SELECT 'a' AS node, timestamp_seconds(int({start})) AS reached_at"
    )
    assert (
        values(
            find_earliest_arrivals(edges_df, origin_df),
            "node",
            "unix_seconds(reached_at)",
        )
        == expected
    )


def dense_pagerank(edges: list[tuple[str, str]]) -> dict[str, float]:
    nodes = {
        name: index
        for index, name in enumerate({node for edge in edges for node in edge})
    }
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transition_matrix[nodes[source], nodes[target]] += 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize("text", ["ab ab ac bc ca da ae cf", "ab bc ca da"])
def test_pagerank_with_and_without_dangling_nodes(spark, text):
    edges = [tuple(pair) for pair in text.split()]
    ranks = pagerank(
        spark.createDataFrame(edges, "source string, target string")
    ).collect()
    assert {row.node: row.score for row in ranks} == pytest.approx(
        dense_pagerank(edges), rel=1e-12
    )
    for row in ranks:
        assert (row.out_edges, row.in_edges) == tuple(
            nodes.count(row.node) for nodes in zip(*edges)
        )


def test_address_rank_excludes_mints_burns_and_self_transfers(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    transfers = run_duckdb_query(
        input_dir,
        f"""SELECT payer, payee FROM ({render_query_sql("token_transfers")})
        WHERE payer != payee AND '0x' || repeat('0', 40) NOT IN (payer, payee)""",
    )
    expected = dense_pagerank([tuple(row.values()) for row in transfers.to_pylist()])
    actual = dict(values(address_rank(spark, input_dir), "address", "score"))
    assert actual == pytest.approx(expected, rel=1e-10)


def test_fund_trace_from_given_origin_only_moves_forward_in_time(spark, make_inputs):
    hops = [("ann", "bob", 1), ("bob", "cy", 3), ("cy", "dee", 2), ("cy", "eve", 3)]
    inputs = make_inputs(
        feed_deposits=[
            feed_event(src + dst, day(days), src) for src, dst, days in hops
        ],
        feed_fills=[feed_event(src + dst, day(days), dst) for src, dst, days in hops],
    )
    trace_df = fund_trace(spark, inputs.folder, origin=address("bob").upper())
    expected = {address("bob"): True, address("cy"): False, address("eve"): False}
    assert dict(values(trace_df, "wallet", "is_origin")) == expected
