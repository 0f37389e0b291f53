"""Member segmentation by utilisation and cost."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.analytics.measures import claim_count, total_paid
from claimflow.functions.money import zero_if_null
from claimflow.sources.scratch import materialize

FEATURES = ("claims", "total_paid", "providers", "diagnoses")


def segment_members(
    claims: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return utilisation metrics and a k-means ``segment`` for each member with claims.

    Segments are numbered from lowest to highest utilisation. The metrics are long-tailed, so they
    are log-transformed and standardised before clustering.
    """
    members = claims.groupBy("member_id").agg(
        claim_count(),
        total_paid(),
        F.count_distinct("provider_id").alias("providers"),
        F.count_distinct("diagnosis").alias("diagnoses"),
    )
    members = materialize(members, "member_figures")
    feature_cols = _standardised_log_features(members)
    if not feature_cols:
        return members.withColumn("segment", F.lit(0))

    features_df = members.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(
        features_df.select("features")
    )
    cluster_usage = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(cluster_usage)), key=cluster_usage.__getitem__)
    segment = F.array_position(F.lit(clusters_by_usage), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *members.columns, segment.cast("int").alias("segment")
    )


def _standardised_log_features(members: DataFrame) -> list[Column]:
    """Return standardised log feature columns, dropping those with zero variance."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in FEATURES]
    moments = [
        F.array(F.avg(col), zero_if_null(F.stddev_pop(col))) for col in log_features
    ]
    feature_stats = members.agg(*moments).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        if stddev > 1e-9
    ]
