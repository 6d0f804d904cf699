"""Cluster sites with similar KPI baselines into peer groups."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrywatch.columns import BASELINE_COLUMNS, DELIVERY, LATENCY, VALID
from ferrywatch.concurrency import run_concurrently
from ferrywatch.functions.logic import all_not_null
from ferrywatch.sources.workspace import checkpoint

NUM_PEER_GROUPS = 4


def assign_peer_groups(
    baselines: DataFrame, num_groups: int = NUM_PEER_GROUPS, num_inits: int = 3
) -> DataFrame:
    """Add ``peer_group`` by running k-means on the standardized baseline rates and log latency.

    Sites with a missing baseline are excluded. K-means can converge to a poor local optimum or leave a
    cluster empty, so it runs with ``num_inits`` different seeds and the best model is kept.
    """
    sites = checkpoint(
        baselines.filter(
            all_not_null(*BASELINE_COLUMNS) & (F.col(LATENCY.baseline) > 0)
        )
    )
    features = _standardize_features(
        sites,
        [F.col(DELIVERY.baseline), F.col(VALID.baseline), F.log(LATENCY.baseline)],
    )
    if not features:
        return sites.withColumn("peer_group", F.lit(0))
    vectors = sites.withColumn("features", array_to_vector(F.array(*features)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_groups,
            seed=seed,
            initSteps=num_groups - 1,
            maxIter=300,
            predictionCol="peer_group",
        ).fit(vectors)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best_model = min(
        run_concurrently(
            sites.sparkSession, *[partial(fit, seed) for seed in range(num_inits)]
        ),
        key=ranking_key,
    )
    return best_model.transform(vectors).drop("features")


def _standardize_features(sites: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant across sites."""
    moments = sites.agg(
        *[
            F.struct(
                F.avg(feature),
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
            )
            for feature in features
        ]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments, strict=True)
        if stddev
    ]
