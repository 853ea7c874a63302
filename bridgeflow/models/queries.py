"""End-to-end training and scoring jobs over a directory of input tables.

Each job saves its artifacts as a new version in `model_dir` (a scratch directory by default). Saved
models are reloaded from there for scoring.
"""

from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from bridgeflow.functions.literals import literal
from bridgeflow.ledger.feeds import feed_flows
from bridgeflow.models import anomalies, demand, segments, settlement
from bridgeflow.models.metrics import report_metrics
from bridgeflow.models.versions import new_version
from bridgeflow.reports.wallets import daily_deposit_counts, wallet_activity
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize

# Models are trained on data before this cutoff and evaluated on the days that follow.
HOLDOUT_START = datetime(2026, 9, 21, tzinfo=UTC)
HOLDOUT_DAYS = 14


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return materialize(
        settlement.deposit_features(feed_flows(inputs), inputs["dim_tokens"])
    )


def _load_model(model: PipelineModel, version_dir: str) -> PipelineModel:
    model.save(f"{version_dir}/model")
    return PipelineModel.load(f"{version_dir}/model")


def fill_time_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual seconds to fill for deposits in the holdout period."""
    features = _build_features(spark, data_dir)
    training = features.filter(f"fill_timestamp < {literal(HOLDOUT_START)}")
    holdout = features.filter(f"deposit_timestamp >= {literal(HOLDOUT_START)}")
    with new_version(spark, model_dir) as version_dir:
        model = _load_model(settlement.train_fill_time(training), version_dir)
        predictions = settlement.predict_fill_time(model, holdout)
        report_metrics(settlement.fill_time_error(predictions), version_dir)
    return predictions


def stuck_risk_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each holdout deposit's risk of not being filled within a day, and its actual outcome.

    The label is only known a day after the deposit, so the training and holdout periods both
    exclude their last day.
    """
    features = _build_features(spark, data_dir)
    label_cutoff = HOLDOUT_START - timedelta(seconds=settlement.SLOW_AFTER_SECONDS)
    training = features.filter(f"deposit_timestamp < {literal(label_cutoff)}")
    holdout = features.filter(
        f"deposit_timestamp >= {literal(HOLDOUT_START)}"
        f" AND deposit_timestamp < {literal(label_cutoff + timedelta(HOLDOUT_DAYS))}"
    )
    with new_version(spark, model_dir) as version_dir:
        model = _load_model(settlement.train_stuck_risk(training), version_dir)
        predictions = settlement.predict_stuck_risk(model, holdout)
        report_metrics(settlement.stuck_risk_error(predictions), version_dir)
    return predictions


def deposit_count_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return forecast and actual deposit counts per bridge, source chain and holdout day."""
    daily_counts = materialize(
        daily_deposit_counts(Inputs(spark, data_dir)["feed_deposits"])
    )
    forecasts = demand.forecast(daily_counts, HOLDOUT_START.date(), HOLDOUT_DAYS)
    predictions = demand.with_actual_counts(forecasts, daily_counts)
    with new_version(spark, model_dir) as version_dir:
        report_metrics(demand.forecast_error(predictions), version_dir)
    return predictions


def wallet_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each depositing wallet to one of five segments, from one-time users to bots."""
    activity = wallet_activity(feed_flows(Inputs(spark, data_dir)))
    features = materialize(segments.wallet_features(activity))
    if features.isEmpty():
        return features.selectExpr(
            "wallet", "flow_count", "0 AS segment", "0L AS segment_size"
        )
    with new_version(spark, model_dir) as version_dir:
        model = _load_model(segments.train_segments(features), version_dir)
    return segments.assign_segments(model, features)


def flow_anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each feed transfer's anomaly scores, overall and by size, payout, timing and route."""
    inputs = Inputs(spark, data_dir)
    features = materialize(
        anomalies.extract_flow_features(feed_flows(inputs), inputs["dim_tokens"])
    )
    with new_version(spark, model_dir) as version_dir:
        anomalies.compute_peer_baselines(features).write.parquet(f"{version_dir}/norms")
    return anomalies.score_flows(features, spark.read.parquet(f"{version_dir}/norms"))
