"""Customer segmentation by service mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.analytics.selections import visits
from coachtally.functions.flags import sum_expressions
from coachtally.functions.meetings import SERVICE_TYPES, type_label
from coachtally.session import run_concurrently
from coachtally.sources.storage import materialize, materialize_with_metrics
from coachtally.sources.tables import Source, read_table

SHARE_COLUMNS = tuple(map(type_label, SERVICE_TYPES))


def service_profiles(meetings: DataFrame, min_meetings: int) -> DataFrame:
    """Return attendance shares by service type for customers with at least `min_meetings`."""
    shares = (
        (F.count_if(F.col("type_c") == name) / F.count("*")).alias(share)
        for name, share in zip(SERVICE_TYPES, SHARE_COLUMNS)
    )
    return (
        visits(meetings)
        .filter(F.col("type_c").isin(*SERVICE_TYPES))
        .groupBy("customer_id")
        .agg(F.count("*").alias("total_meetings"), *shares)
        .filter(F.col("total_meetings") >= min_meetings)
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 5,
    min_meetings: int = 3,
    restarts: int = 4,
) -> DataFrame:
    """Return each customer's k-means segment and their distance from its centroid.

    Small meeting counts produce many duplicate profiles, so k-means runs on the distinct profiles,
    weighted by customer count. It can converge to a poor local optimum, so the lowest-cost model
    from several restarts is used.
    """
    profiles = service_profiles(read_table(spark, source, "meetings"), min_meetings)
    profiles = materialize(profiles, "profiles")
    distinct_df, metrics = materialize_with_metrics(
        profiles.groupBy(*SHARE_COLUMNS).count(), "mixes", n=F.count("*")
    )
    if metrics["n"] < 2:
        single_segment = profiles.withColumns(
            {"segment": F.lit(0), "distance": F.lit(0.0)}
        )
        return single_segment.drop(*SHARE_COLUMNS)

    def with_features(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))

    k = min(segments, metrics["n"])
    estimators = [
        KMeans(k=k, seed=seed, weightCol="count", predictionCol="segment", tol=1e-3)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        spark,
        [
            partial(estimator.fit, with_features(distinct_df))
            for estimator in estimators
        ],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    # The model's centroids lag one iteration behind its assignments, so recompute them.
    means = (
        F.sum(F.col(share) * F.col("count")) / F.sum("count") for share in SHARE_COLUMNS
    )
    centroids = (
        best_model.transform(with_features(distinct_df))
        .groupBy("segment")
        .agg(F.array(*means))
        .collect()
    )
    centroid = F.create_map(*(F.lit(value) for row in centroids for value in row))[
        F.col("segment")
    ]
    squared_diffs = (
        (F.col(share) - centroid[index]) ** 2
        for index, share in enumerate(SHARE_COLUMNS)
    )
    return best_model.transform(with_features(profiles)).select(
        "customer_id",
        "total_meetings",
        "segment",
        F.sqrt(sum_expressions(squared_diffs)).alias("distance"),
    )
