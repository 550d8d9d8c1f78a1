"""Logistic regression on named columns, shared by the prediction models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.functions.flags import total
from coachtally.sources.storage import materialize_with_metrics

# Feature hashing needs no pass over the data and gives an unseen coach or type a weight of zero.
HASHED_FEATURES = 1 << 14
# The ridge penalty is this value divided by the row count, so it weakens as the data grows.
PENALTY_ROWS = 5.0


def fit_predict_probability(
    training_data: DataFrame,
    scoring_data: DataFrame,
    label_column: str,
    feature_columns: Sequence[str],
) -> DataFrame:
    """Fit a binary classifier on `training_data` and add its `probability` to `scoring_data`.

    String features are categorical and may be null; numeric features must be non-null. Rows with
    identical features and label are aggregated into one weighted row, so low-cardinality features
    keep solver iterations cheap. If either class is missing, all rows get the smoothed base rate.
    """
    weighted_rows, metrics = materialize_with_metrics(
        training_data.groupBy(
            *feature_columns, F.col(label_column).cast("double").alias("label")
        ).count(),
        "learning-set",
        rows=total("count"),
        positives=total(F.col("count") * F.col("label")),
    )
    if metrics["positives"] in (0, metrics["rows"]):
        base_rate = (metrics["positives"] + 1) / (metrics["rows"] + 2)
        return scoring_data.withColumn("probability", F.lit(base_rate))

    hasher = FeatureHasher(
        inputCols=list(feature_columns), outputCol="x", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(
        featuresCol="x",
        weightCol="count",
        regParam=PENALTY_ROWS / metrics["rows"],
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(hasher.transform(weighted_rows))

    # Send only the coefficients to the executors. The model references its session, which Spark 4.1
    # cannot serialise once any code has used an `Observation` in it.
    coefficients = model.coefficients.toArray()
    scaler = ElementwiseProduct(
        scalingVec=coefficients, inputCol="x", outputCol="weighted"
    )
    terms = F.unwrap_udt("weighted")["values"]
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return scaler.transform(hasher.transform(scoring_data)).select(
        *scoring_data.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
