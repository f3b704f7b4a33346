"""Cluster editors by activity volume and editing behavior using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.models.holdout import EvaluationResult
from changetide.operators.changes import human_changes
from changetide.workspace import materialize_measuring

_SHARE_CONDITIONS = {
    "minor_share": "minor",
    "new_share": "type = 'new'",
    "log_share": "type = 'log'",
    "talk_share": "namespace = 1",
}
_FEATURES = ["ln(changes)", *_SHARE_CONDITIONS]
# A standard deviation this small is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def cluster_editors(
    changes: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> EvaluationResult:
    """Return each human editor's profile and `cluster`.

    Fits k-means `num_runs` times on standardized features and uses the model with the lowest cost.
    """
    shares = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _SHARE_CONDITIONS.items()
    ]
    by_editor = human_changes(changes).filter("user IS NOT NULL").groupBy("user")
    profiles, stats = materialize_measuring(
        by_editor.agg(F.expr("count(*) AS changes"), *shares),
        editors="count(*)",
        means=f"array({', '.join(f'avg({feature})' for feature in _FEATURES)})",
        spreads=f"array({', '.join(f'stddev_pop({feature})' for feature in _FEATURES)})",
    )
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, mean, stddev in zip(_FEATURES, stats["means"], stats["spreads"])
        if stddev is not None and stddev > _SPREAD_EPSILON
    ]
    if not scaled_features:
        return EvaluationResult(
            "editor clusters",
            profiles.withColumn("cluster", F.lit(0)),
            {"unexplained_variance": None},
        )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(k=num_clusters, maxIter=100, tol=1e-2, predictionCol="cluster")
    models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    unexplained_variance = best_model.summary.trainingCost / (
        stats["editors"] * len(scaled_features)
    )
    return EvaluationResult(
        "editor clusters",
        best_model.transform(features_df).drop("features"),
        {"unexplained_variance": unexplained_variance},
    )
