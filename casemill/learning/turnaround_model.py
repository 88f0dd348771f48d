"""Turnaround time prediction for new complaints."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    when,
)

from casemill.functions.measures import resolution_days
from casemill.sources.scratch import materialize

FEATURE_COLUMNS = (
    "nature_of_complaint",
    "complaint_source",
    "assign",
    "name_of_cc_rep",
)

# Feature hashing keeps the model size fixed regardless of the number of reps.
_NUM_FEATURES = 1 << 16

# Regularization strength as a pseudo-count: coefficients shrink towards zero as if by this many average complaints.
_PRIOR_COMPLAINTS = 5


def predict_turnaround(complaints: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict turnaround days for complaints logged on or after ``cutoff_date``, with the actual days if resolved.

    Type, channel, team and rep have multiplicative effects, so the model is a ridge regression on log turnaround
    time. This predicts the typical case and is robust to the few outliers that take months.
    """
    is_untyped = isnull("nature_of_complaint")
    # When the complaint type is missing, subject and team are its best proxies.
    proxies = {
        f"untyped_{name}": when(is_untyped, col(name)) for name in ("subject", "assign")
    }
    input_cols = [*FEATURE_COLUMNS, *proxies]
    features = complaints.withColumns(
        {**proxies, "actual_days": resolution_days()}
    ).fillna("", list(FEATURE_COLUMNS))
    resolved_df = features.filter(col("log_date") < cutoff_date).dropna(
        subset=["actual_days"]
    )
    scoring_df = features.filter(col("log_date") >= cutoff_date)

    # Aggregate complaints with identical features into one weighted row; the least-squares fit is unchanged.
    label = avg(log1p("actual_days")).alias("label")
    train_df = materialize(
        resolved_df.groupBy(*input_cols).agg(label, count("*").alias("weight"))
    )
    num_examples = train_df.agg(F.sum("weight")).first()[0]
    if not num_examples:
        return scoring_df.select(
            "complaint_id",
            "actual_days",
            lit(None).cast("double").alias("predicted_days"),
        )
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_FEATURES
    )
    penalty = _PRIOR_COMPLAINTS / num_examples
    ridge = LinearRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    predictions = ridge.fit(hasher.transform(train_df)).transform(
        hasher.transform(scoring_df)
    )
    predicted_days = F.round(greatest(expm1("prediction"), lit(0.0)), 2)
    return predictions.select(
        "complaint_id", "actual_days", predicted_days.alias("predicted_days")
    )
