"""Test generic operators against brute-force results and on skewed keys."""

import random

import numpy as np
import pytest

from bridgeflow.operators import joins
from bridgeflow.operators.asof import asof_join
from bridgeflow.operators.assertions import (
    DataTestFailure,
    accepted_values,
    raise_on_failures,
    evaluate_assertions,
    not_null,
)
from bridgeflow.operators.frames import aggregate, first_per_group
from bridgeflow.operators.joins import (
    broadcast_if_small,
    semi_join_keys,
    materialize_keys,
    lookup_join,
    build_key_prefilter,
)
from bridgeflow.operators.lookups import Lookup
from bridgeflow.operators.quantiles import quantile, ranked_values
from bridgeflow.sources.scratch import materialize
from tests.compare import get_executed_plan, values

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_first_per_group_reduces_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    result_df = first_per_group(df, ["key"], ["id DESC"])
    assert values(result_df, "key", "id") == [(0, 998), (1, 999)]
    assert "Partial" in get_executed_plan(result_df).partition("Exchange")[2]


def test_lookup_join_allows_skew_join_optimization(spark, configure):
    configure(
        NO_AUTOMATIC_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 > 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, aggregate(df, ["key"], size="count(*)"), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("size = 28501").count() == 28_501


def test_only_small_tables_are_broadcast(spark, configure):
    configure(NO_AUTOMATIC_BROADCAST)
    df = spark.range(10)
    small_df = spark.range(5)
    large_df = spark.range(3_000_000)
    assert "Broadcast" in get_executed_plan(df.join(broadcast_if_small(small_df), "id"))
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(large_df), "id")
    )


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    wide_df = materialize(
        spark.range(100).selectExpr("id", "repeat('x', 200000) AS text")
    )
    joined_df = spark.range(5).join(broadcast_if_small(wide_df), "id", "left")
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_materialize_keys_deduplicates_before_broadcast(spark, configure):
    configure(NO_AUTOMATIC_BROADCAST)
    keys_df = materialize_keys(spark.range(5_000_000).selectExpr("7L AS id"))
    assert keys_df.count() == 1
    assert "Broadcast" in get_executed_plan(
        spark.range(10).join(keys_df, "id", "left_semi")
    )


@pytest.mark.parametrize(("limit", "shuffles_rows"), [(1000, False), (0, True)])
def test_semi_join_keys_is_exact_with_broadcast_or_shuffle(
    spark, monkeypatch, limit, shuffles_rows
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", limit)
    matched_df = semi_join_keys(spark.range(-5, 15), spark.range(0, 40, 2))
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 15, 2))
    assert ("SortMergeJoin" in get_executed_plan(matched_df)) == shuffles_rows


@pytest.mark.parametrize(
    ("limit", "passing"), [(200, range(0, 20_000, 100)), (199, range(20_000))]
)
def test_key_prefilter_keeps_all_matching_rows(spark, monkeypatch, limit, passing):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_HASHES", limit)
    filtered_df = build_key_prefilter(spark.range(0, 20_000, 100))(spark.range(20_000))
    assert sorted(row.id for row in filtered_df.collect()) == list(passing)


@pytest.mark.parametrize("max_inline_rows", [0, 10])
def test_inline_and_joined_lookups_return_same_result(spark, max_inline_rows):
    lookup_df = spark.createDataFrame(
        [("a", "it's", ["x", None]), ("b", None, [])],
        "key string, text string, list array<string>",
    )
    df = spark.createDataFrame(
        [("a", "z"), ("c", "b"), (None, None)], "key string, other string"
    )
    lookup = Lookup(lookup_df, max_inline_rows)
    result_df = lookup.flag(lookup.attach(df), "listed", ["key", "other"])
    assert values(result_df, "key", "text", "list", "listed") == [
        ("a", "it's", ["x", None], True),
        ("c", None, None, True),
        (None, None, None, False),
    ]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_quantiles_match_numpy(spark, configure, kind):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    groups = {
        "one": [7],
        "two": [-4096, 4096],
        "hot": [5] * 400 + [rng.randrange(-50_000, 50_000) for _ in range(600)],
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame(rows, "name string, x bigint").selectExpr(
        "name", f"{kind}(x) x"
    )
    agg_exprs = {f"p{percent}": quantile(percent) for percent in (0, 1, 50, 90, 100)}
    ranked_df = ranked_values(df, ["name"], "x")
    for name, *actual in aggregate(ranked_df, ["name"], **agg_exprs).collect():
        assert actual == pytest.approx(np.percentile(groups[name], [0, 1, 50, 90, 100]))


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_brute_force(spark, forward, inclusive):
    rng = random.Random(2)
    left_rows, right_rows = (
        [
            (rng.choice(["a", "b", None]), rng.randrange(60) * 900, n)
            for n in range(count)
        ]
        for count in (150, 40)
    )

    def make_df(rows, id_column):
        df = spark.createDataFrame(rows, f"key string, second long, {id_column} int")
        return df.selectExpr("key", "timestamp_seconds(second) AS at", id_column)

    def expected_match(key, timestamp):
        sign = 1 if forward else -1
        distances = [
            ((t - timestamp) * sign, n) for k, t, n in right_rows if k and k == key
        ]
        return min(
            (n for d, n in distances if d > 0 or (inclusive and d == 0)), default=None
        )

    input_dfs = make_df(left_rows, "ask"), make_df(right_rows, "offer")
    joined_df = asof_join(
        *input_dfs, ["key"], ["at"], forward=forward, inclusive=inclusive
    )
    assert dict(values(joined_df, "ask", "offer")) == {
        n: expected_match(key, t) for key, t, n in left_rows
    }


def test_reports_all_assertions_and_raises_on_any_failure(spark):
    df = spark.createDataFrame(
        [("a", "DONE"), ("a", None), ("b", "OK")], "team string, s string"
    )
    report_df = evaluate_assertions(
        df, [*not_null("s"), accepted_values("s", ["OK"])], "team", ["a", "idle"]
    )
    assert values(
        report_df, "subject", "assertion", "checked_rows", "failing_rows"
    ) == [
        ("a", "accepted_values", 2, 1),
        ("a", "not_null", 2, 1),
        ("b", "accepted_values", 1, 0),
        ("b", "not_null", 1, 0),
        ("idle", "accepted_values", 0, 0),
        ("idle", "not_null", 0, 0),
    ]
    raise_on_failures(report_df.filter("subject != 'a'"))
    with pytest.raises(DataTestFailure, match="accepted_values"):
        raise_on_failures(report_df)
