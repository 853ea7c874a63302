"""Test sketch estimates against exact counts at cardinalities above the sketch capacity."""

from datetime import date

import pytest

from bridgeflow.reports import queries, sketches
from bridgeflow.sql_models import render_query_sql
from tests.compare import run_duckdb_query, values


@pytest.fixture(scope="module")
def deposits(spark):
    """Bridges a and b have 80,000 wallets each and share 30,000; c has three with no overlap."""
    id_ranges = {"a": (0, 80_000), "b": (50_000, 130_000), "c": (200_000, 200_003)}
    selects = [
        f"SELECT '{name}' AS bridge_name, id FROM range{bounds}"
        for name, bounds in id_ranges.items()
    ]
    return spark.sql(" UNION ALL ".join(selects)).selectExpr(
        "bridge_name",
        "explode(array(concat('0xa', id), concat('0XA', id), NULL)) AS user_address",
        "timestamp_seconds(id % 40 * 86400) AS block_timestamp",
    )


def test_estimates_active_wallets_by_day_and_date_range(deposits):
    daily_df = sketches.daily_wallet_sketches(deposits).where("bridge_name = 'a'")
    rows = sketches.active_wallets(daily_df).orderBy("report_day").collect()
    assert [row.daily_wallets for row in rows] == pytest.approx([2000] * 40, rel=0.05)
    expected_monthly = [2000 * min(days, 30) for days in range(1, 41)]
    assert [row.monthly_wallets for row in rows] == pytest.approx(
        expected_monthly, rel=0.05
    )
    week_df = sketches.estimate_distinct_wallets(
        daily_df, date(1970, 1, 5), date(1970, 1, 11)
    )
    assert week_df.first().wallets == pytest.approx(14_000, rel=0.05)


def test_estimates_wallet_overlap_for_each_bridge_pair(deposits):
    expected = {
        ("a", "b"): (130_000, 30_000),
        ("a", "c"): (80_003, 0),
        ("b", "c"): (80_003, 0),
    }
    actual = {row[:2]: row[2:] for row in sketches.bridge_overlap(deposits).collect()}
    assert actual == {
        pair: pytest.approx(n, abs=0.05 * n[0]) for pair, n in expected.items()
    }


def test_finds_heavy_hitters_in_long_tailed_data(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    address_expr = """CASE WHEN id % 1000 < 300 THEN 'HOT' WHEN id % 1000 < 305 THEN 'warm'
        WHEN id % 1000 < 308 THEN 'cool' ELSE string(id) END"""
    logs_df = spark.range(300_000).selectExpr(
        "'a:b' AS chain", f"explode(array({address_expr}, NULL)) AS address"
    )
    registry_df = spark.sql(
        "SELECT 'a:b' AS chain, 'contract' AS kind, 'Warm' AS entry FROM range(2)"
    )
    assert values(sketches.find_heavy_hitters(logs_df, registry_df), "*") == [
        ("a:b", "hot", pytest.approx(90_000, abs=300), False),
        ("a:b", "warm", pytest.approx(1500, abs=300), True),
    ]
    assert sketches.find_heavy_hitters(
        logs_df.where("address IS NULL"), registry_df
    ).isEmpty()


def test_latency_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    flows_pdf = run_duckdb_query(
        sample_dir, render_query_sql("flow_feed_matched")
    ).to_pandas()
    groups = flows_pdf.groupby(["bridge_name", "source_chain"]).time_to_fill_seconds
    estimates = queries.approx_latency_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 3 * len(groups)
    for bridge, chain, percentile, count, estimate in estimates:
        latencies = groups.get_group((bridge, chain)).dropna()
        assert count == len(latencies)
        assert estimate in latencies.to_numpy()
        assert (latencies < estimate).sum() <= (percentile + 1) / 100 * count + 1
        assert (latencies <= estimate).sum() >= (percentile - 1) / 100 * count - 1


def test_sketch_queries_approximate_exact_counts_on_sample_tables(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")

    def get_expected_counts(sql: str) -> dict[tuple, float]:
        rows = (
            list(row.values()) for row in run_duckdb_query(sample_dir, sql).to_pylist()
        )
        return {tuple(key): pytest.approx(count, rel=0.05) for *key, count in rows}

    def collect_estimates(df, *columns: str) -> dict[tuple, float]:
        return {tuple(key): count for *key, count in values(df, *columns) if count}

    active_df = queries.approx_active_wallets(spark, sample_dir)
    assert collect_estimates(
        active_df, "bridge_name", "report_day", "daily_wallets"
    ) == get_expected_counts(
        """
        SELECT bridge_name, block_timestamp::DATE, count(DISTINCT lower(user_address))
        FROM feed_deposits WHERE user_address IS NOT NULL GROUP BY ALL
    """
    )

    overlap_df = queries.approx_bridge_overlap(spark, sample_dir)
    assert collect_estimates(
        overlap_df, *overlap_df.columns[:2], overlap_df.columns[-1]
    ) == get_expected_counts(
        """
        WITH users AS (
            SELECT DISTINCT bridge_name, lower(user_address) AS wallet FROM feed_deposits
        )
        SELECT a.bridge_name AS one, b.bridge_name AS other, count(*)
        FROM users a JOIN users b USING (wallet) WHERE one < other GROUP BY ALL
    """
    )

    hot_contracts_df = queries.approx_hot_contracts(spark, sample_dir)
    estimates = collect_estimates(
        hot_contracts_df, "chain", "address", "estimated_rows"
    )
    expected = get_expected_counts("""
        SELECT chain, lower(address), count(*) FROM raw_logs WHERE address IS NOT NULL GROUP BY ALL
        HAVING count(*) >= 0.006 * (SELECT count(address) FROM raw_logs)
    """)
    assert expected and {key: estimates.get(key) for key in expected} == expected
