"""Models that predict, at deposit time, a transfer's time to fill and its risk of getting stuck.

All features are categorical, so identical examples are aggregated into weighted rows before
training. Optimizer cost then scales with the number of distinct examples, not of transfers.
Feature hashing handles null and unseen values without a vocabulary.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col

from bridgeflow.functions.literals import alias_expressions
from bridgeflow.ledger.matching import IS_PENDING
from bridgeflow.ledger.tokens import scale_by_decimals, with_token_metadata
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.quantiles import ranked_values
from bridgeflow.schemas import FLOW_KEY
from bridgeflow.sources.scratch import materialize

SLOW_AFTER_SECONDS = 86400
HASH_BUCKETS = 1 << 14
MAX_ITERATIONS = 40
RISK_DIGITS = 5
# L2 regularization strength, expressed as a pseudo-count of training examples.
SHRINKAGE = 3.0

_FEATURES = {
    "bridge": "bridge_name",
    "source": "source_chain",
    "destination": "destination_chain",
    "hour": "pmod(unix_seconds(deposit_timestamp) DIV 3600, 24)",
    "mapped": "token.mapped",
    "size": f"concat(token.symbol, ' ', floor(log10({scale_by_decimals('amount_deposited', 'token')})))",
}


def deposit_features(flows: DataFrame, dim_tokens: DataFrame) -> DataFrame:
    """Return each flow's key and labels, with features derived only from its deposit."""
    return with_token_metadata(
        flows, dim_tokens, "token", "token_deposited", "source_chain"
    ).selectExpr(
        *FLOW_KEY,
        "deposit_timestamp",
        "fill_timestamp",
        "time_to_fill_seconds AS actual_seconds",
        f"{IS_PENDING} OR time_to_fill_seconds > {SLOW_AFTER_SECONDS} AS is_slow",
        *alias_expressions({name: f"string({sql})" for name, sql in _FEATURES.items()}),
    )


def train_fill_time(features: DataFrame) -> PipelineModel:
    """Fit a regression on log fill time; Huber loss limits the influence of weeks-long outliers."""
    examples = features.filter("actual_seconds >= 0")
    regression = LinearRegression(loss="huber")
    return _fit(regression, examples, "rint(log1p(actual_seconds) * 20) / 20")


def predict_fill_time(model: PipelineModel, features: DataFrame) -> DataFrame:
    seconds = "bround(expm1(greatest(prediction, 0)), 1)"
    return model.transform(features).selectExpr(
        *FLOW_KEY, "actual_seconds", f"{seconds} AS predicted_seconds"
    )


def fill_time_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error between predicted and actual seconds."""
    return aggregate(
        predictions.filter("actual_seconds >= 0"),
        [],
        filled_flows="count(*)",
        mean_log_error="avg(abs(log1p(predicted_seconds) - log1p(actual_seconds)))",
    )


def train_stuck_risk(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression for the probability that a deposit is not filled within a day."""
    return _fit(LogisticRegression(family="binomial"), features, "double(is_slow)")


def predict_stuck_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    risk = bround(vector_to_array(col("probability"))[1], RISK_DIGITS)
    return model.transform(features).select(*FLOW_KEY, "is_slow", risk.alias("risk"))


def stuck_risk_error(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC from the rank sum of slow flows, plus mean risk and the actual slow rate."""
    scale = 10**RISK_DIGITS
    risk_levels = predictions.selectExpr(
        "'all' AS flows", f"bigint(rint(risk * {scale})) AS level", "is_slow"
    )
    positives = "double(sum(slow))"
    negatives = "double(sum(copies - slow))"
    rank_sum = "sum(slow * (before + (copies + 1) / 2))"
    return aggregate(
        ranked_values(risk_levels, ["flows"], "level", slow="count_if(is_slow)"),
        [],
        area_under_roc=f"try_divide({rank_sum} - {positives} * ({positives} + 1) / 2, {positives} * {negatives})",
        mean_risk=f"sum(value / {scale} * copies) / sum(copies)",
        slow_share="sum(slow) / sum(copies)",
    )


def _fit(estimator: Estimator, examples: DataFrame, label_expr: str) -> PipelineModel:
    weighted_examples = aggregate(
        examples, [*_FEATURES, f"{label_expr} AS label"], weight="double(count(*))"
    )
    # Add two null-feature examples of negligible weight so a bridge with no history can be fitted.
    prior = examples.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 1e-6 AS weight"
    )
    training = materialize(union_all([weighted_examples, prior]))
    (total_weight,) = training.selectExpr("greatest(sum(weight), 1)").first()
    estimator.setParams(
        weightCol="weight",
        regParam=SHRINKAGE / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=[*_FEATURES], outputCol="features", numFeatures=HASH_BUCKETS
    )
    return Pipeline(stages=[hasher, estimator]).fit(training)
