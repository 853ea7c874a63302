"""Behavioural segmentation of wallets using k-means on activity features."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from bridgeflow.functions.literals import alias_expressions
from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import lookup_join
from bridgeflow.session import run_concurrently
from bridgeflow.sources.scratch import materialize

NUM_SEGMENTS = 5
# k-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 6

_FEATURES = {
    "log_flows": "ln(flow_count)",
    "log_days": "ln(active_days)",
    "bridges": "double(bridge_count)",
    "chains": "double(chain_count)",
    "completed_share": "completed_count / flow_count",
}


def wallet_features(activity: DataFrame) -> DataFrame:
    """Compute clustering features from the output of `wallet_activity`."""
    return activity.selectExpr("wallet", "flow_count", *alias_expressions(_FEATURES))


def train_segments(
    features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> PipelineModel:
    """Fit the feature scaler and k-means model. Requires at least one wallet.

    Most wallets have exactly the same features as many others, so k-means runs on the distinct
    feature vectors, weighted by wallet count.
    """
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="unscaled")
    scaler = StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
    scaling_stages = [assembler, scaler.fit(assembler.transform(features))]
    distinct_features = materialize(
        aggregate(features, list(_FEATURES), wallets="count(*)")
    )
    points = PipelineModel(scaling_stages).transform(distinct_features)
    # KMeans needs k >= 2 and at least k distinct points. If all wallets are identical, add a
    # dummy second point that no wallet is close to.
    num_clusters = min(num_segments, distinct_features.count())
    if num_clusters == 1:
        num_clusters, points = 2, points.union(
            points.withColumn("features", points.unscaled)
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="wallets", predictionCol="segment"
        )
        return kmeans.fit(points)

    models = run_concurrently(
        features.sparkSession,
        [partial(fit_kmeans, seed) for seed in range(NUM_INITIALIZATIONS)],
    )
    return PipelineModel(
        [*scaling_stages, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Assign each wallet to its nearest segment and add the segment's size within `features`."""
    wallets = model.transform(features).select("wallet", "flow_count", "segment")
    segment_sizes = aggregate(wallets, ["segment"], segment_size="count(*)")
    return lookup_join(wallets, segment_sizes, ["segment"]).select(
        *wallets.columns, "segment_size"
    )
