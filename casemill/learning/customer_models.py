"""Repeat-complaint risk and segmentation models built on per-customer aggregates."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from casemill.functions.measures import is_resolved
from casemill.learning.clustering import with_clusters
from casemill.sources.scratch import materialize

_RECENT_DAYS = (90, 365)


def predict_repeat_risk(complaints: DataFrame, start: date, end: date) -> DataFrame:
    """Predict each prior customer's ``risk`` of complaining from ``start`` to ``end``, alongside the actual outcome.

    The logistic regression is trained on the window of the same length that ends just before ``start``, so that
    neither its features nor its labels leak future data.
    """
    horizon = end - start + timedelta(days=1)
    train_df = materialize(
        _build_features_and_label(complaints, start - horizon, start)
    )
    scoring_df = _build_features_and_label(complaints, start, start + horizon)
    num_examples, num_positives = train_df.agg(
        count("*"), count_if("complained_again")
    ).first()
    if 0 < num_positives < num_examples:
        labelled_df = train_df.select(
            col("complained_again").cast("double"), array_to_vector(col("features"))
        )
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
            labelled_df.toDF("label", "features")
        )
        terms = (
            weight * col("features")[i]
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        risk = F.round(1 / (1 + exp(-sum(terms, model.intercept))), 6)
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "customer_id", "past_complaints", "complained_again", risk.alias("risk")
    )


def segment_customers(
    complaints: DataFrame, report_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Segment customers with k-means on complaint frequency, recency and resolution rate."""
    customers = materialize(
        complaints.dropna(subset=["customer_id", "log_date"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_complaints"),
            datediff(lit(report_date), F.max("log_date")).alias("days_since_last"),
            (count_if(is_resolved()) / count("*")).alias("resolved_share"),
        )
    )
    features = (log("total_complaints"), col("days_since_last"), col("resolved_share"))
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if stats[0][0] is None:
        return customers.withColumn("segment", lit(0))
    scaled = (
        (feature - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=3,
        maxIter=30,
        tol=1e-2,
        predictionCol="segment",
    )
    return with_clusters(features_df, kmeans).drop("features")


def _build_features_and_label(
    complaints: DataFrame, start: date, stop: date
) -> DataFrame:
    """Build per-customer ``features`` from complaints before ``start``, and a label for repeats before ``stop``."""
    days_ago = datediff(lit(start), "log_date")
    past_days_ago = when(days_ago > 0, days_ago)
    recent_counts = (count_if(past_days_ago <= days) for days in _RECENT_DAYS)
    features = (
        count(past_days_ago),
        *recent_counts,
        F.min(past_days_ago),
        F.max(past_days_ago),
    )
    return (
        complaints.filter(col("customer_id").isNotNull() & (col("log_date") < stop))
        .groupBy("customer_id")
        .agg(
            count(past_days_ago).alias("past_complaints"),
            bool_or(days_ago <= 0).alias("complained_again"),
            array(*map(log1p, features)).alias("features"),
        )
        .filter("past_complaints > 0")
    )
