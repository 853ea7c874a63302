"""Test model accuracy on the holdout period and behaviour on sparse or unusual input."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from bridgeflow.models import queries
from bridgeflow.models.demand import MarketTrend
from bridgeflow.models.metrics import METRICS_FILE
from bridgeflow.sql_models import render_query_sql
from tests.compare import run_duckdb_query, values
from tests.rows import day, feed_event


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


def read_metrics(model_dir):
    return json.loads((model_dir / "v1" / METRICS_FILE).read_text())


def test_fill_time_model_beats_median_baseline(spark, folder, tmp_path):
    flows = run_duckdb_query(folder, render_query_sql("flow_feed_matched")).to_pandas()
    train_times = flows.time_to_fill_seconds[
        flows.fill_timestamp < queries.HOLDOUT_START
    ]
    scored = queries.fill_time_model(spark, folder, str(tmp_path)).toPandas()
    assert len(scored) == (flows.deposit_timestamp >= queries.HOLDOUT_START).sum()
    assert scored.predicted_seconds.between(0, 1e9).all()
    filled = scored[scored.actual_seconds >= 0]
    log_actual = np.log1p(filled.actual_seconds)
    error = (log_actual - np.log1p(filled.predicted_seconds)).abs().mean()
    assert (
        error
        < 0.5
        * (log_actual - np.log1p(train_times[train_times >= 0].median())).abs().mean()
    )
    assert read_metrics(tmp_path)["mean_log_error"] == pytest.approx(error)


def test_stuck_risk_model_meets_auc_threshold_and_is_calibrated(
    spark, folder, tmp_path
):
    scored = queries.stuck_risk_model(spark, folder, str(tmp_path)).toPandas()
    slow_risk = scored.risk[scored.is_slow].to_numpy()
    fast_risk = scored.risk[~scored.is_slow].to_numpy()
    auc = (np.sign(slow_risk[:, None] - fast_risk).mean() + 1) / 2
    assert auc > 0.66
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(scored.is_slow.mean(), abs=0.02)
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc)


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    counts = run_duckdb_query(folder, render_query_sql("activity_spikes")).to_pandas()
    observed = counts.set_index(
        ["bridge_name", "source_chain", "report_day"]
    ).deposit_count.to_dict()
    forecasts = queries.deposit_count_forecast(spark, folder).collect()
    error = naive_error = 0
    for bridge, chain, forecast_day, actual, forecast in forecasts:
        assert actual == observed.get((bridge, chain, forecast_day), 0)
        error += abs(actual - forecast)
        baseline_day = date(2026, 9, 14) + timedelta(forecast_day.weekday())
        naive_error += abs(actual - observed.get((bridge, chain, baseline_day), 0))
    assert 0 < error < 0.85 * naive_error


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (queries.fill_time_model, ("correlation_id", "round(predicted_seconds, 3)")),
        (queries.stuck_risk_model, ("correlation_id", "round(risk, 6)")),
        (queries.deposit_count_forecast, ("forecast_day", "round(forecast_count, 6)")),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, make_inputs, query, prediction
):
    rng = random.Random(6)
    deposit_times = {str(number): day(rng.uniform(0, 59)) for number in range(300)}
    fill_times = {
        key: ts + timedelta(hours=rng.expovariate(0.05))
        for key, ts in deposit_times.items()
    }
    deposits = [feed_event(key, ts) for key, ts in deposit_times.items()]
    fills = [feed_event(key, ts) for key, ts in fill_times.items()]
    # The alternative holdout period has a spike in deposits and no fills.
    spike_deposits = [
        feed_event(None, day(50, seconds=second)) for second in range(200)
    ]
    train_fills = [
        fill for fill in fills if fill["block_timestamp"] < queries.HOLDOUT_START
    ]
    baseline, perturbed = (
        values(
            query(spark, make_inputs(feed_deposits=d, feed_fills=f).folder), *prediction
        )
        for d, f in [(deposits, fills), (deposits + spike_deposits, train_fills)]
    )
    assert baseline and baseline == perturbed


def test_market_model_fits_trend_and_seasonality_despite_spike():
    def expected_total(day_offset):
        return (1000 + 10 * day_offset) * (0.5 if day_offset % 7 > 4 else 1)

    model = MarketTrend.fit({n: expected_total(n) for n in range(-49, 0)} | {-3: 9000})
    assert model.spike_days == (-3,)
    assert [model.total(n) for n in range(14)] == pytest.approx(
        list(map(expected_total, range(14))), 1e-3
    )
    assert MarketTrend.fit({}).total(0) == 0
    assert MarketTrend.fit({-40: 1}).total(0) >= 0


def test_wallet_segments_explain_most_variance(spark, folder):
    profiles = run_duckdb_query(folder, render_query_sql("wallet_profiles")).to_pandas()
    wallets = profiles.merge(queries.wallet_segments(spark, folder).toPandas())
    assert len(wallets) == len(profiles)
    features = wallets[["bridge_count", "chain_count"]].assign(
        flows=np.log(wallets.flow_count),
        days=np.log(wallets.active_days),
        completed=wallets.completed_count / wallets.flow_count,
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(wallets.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.3 * (scaled**2).to_numpy().sum()
    assert set(wallets.segment) == set(range(5))
    assert (
        wallets.groupby("segment").wallet.transform("size") == wallets.segment_size
    ).all()


def test_handles_fewer_distinct_wallet_profiles_than_segments(spark, make_inputs):
    flow_counts = {"ann": 1, "bob": 1, "cy": 2, "dee": 9}
    deposits = [
        feed_event(f"{w}{i}", day(1), w)
        for w, n in flow_counts.items()
        for i in range(n)
    ]
    segments_df = queries.wallet_segments(
        spark, make_inputs(feed_deposits=deposits).folder
    )
    assert values(segments_df, "flow_count", "segment_size") == [
        (1, 2),
        (1, 2),
        (2, 1),
        (9, 1),
    ]


def test_injected_anomalies_get_highest_scores(spark, make_inputs):
    rng, deposits, fills = random.Random(5), [], []
    # Synthetic exploits mixed in with normal transfers, keyed by expected anomaly reason.
    anomalies = {
        "size": {"size": 10**20},
        "payout": {"payout": 30},
        "timing": {"wait": -5000},
    }
    for key in [*map(str, range(300)), *anomalies]:
        defaults = {
            "size": rng.lognormvariate(20, 1),
            "payout": 0.99,
            "wait": rng.uniform(30, 90),
        }
        amount, payout_ratio, delay = (defaults | anomalies.get(key, {})).values()
        deposits.append(feed_event(key, day(1), raw_amount=Decimal(int(amount))))
        fills.append(
            feed_event(
                key,
                day(1, seconds=delay),
                raw_amount=Decimal(int(amount * payout_ratio)),
            )
        )
    deposits.append(
        feed_event("route", day(1), raw_amount=None, destination_chain=None)
    )
    inputs = make_inputs(feed_deposits=deposits, feed_fills=fills)
    scores = queries.flow_anomaly_scores(spark, inputs.folder).toPandas()
    scores = scores.set_index("correlation_id")
    assert np.isfinite(scores.anomaly_score).all()
    assert set(scores.anomaly_score.nlargest(3).index) == set(anomalies)
    assert list(scores.main_reason[[*anomalies, "route"]]) == [*anomalies, "route"]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.fill_time_model, "predicted_seconds"),
        (queries.stuck_risk_model, "risk"),
        (queries.wallet_segments, "segment"),
    ],
)
def test_scores_single_deposit_without_history(spark, make_inputs, query, column):
    deposit = feed_event(
        "a", day(50), token_address=None, raw_amount=None, destination_chain=None
    )
    [(score,)] = values(
        query(spark, make_inputs(feed_deposits=[deposit]).folder), column
    )
    assert 0 <= score < 10
