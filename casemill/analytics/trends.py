"""Complaint volume by region, period and type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    month,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from casemill.functions.measures import (
    is_resolved,
    log_month,
    mean_turnaround,
    turnaround_partial_aggs,
)


def regional_dashboard(complaints: DataFrame) -> DataFrame:
    """Aggregate complaint metrics by region, month and channel, including all subtotals.

    ``level`` is a bitmask that distinguishes rolled-up dimensions from nulls: 4 for region, 2 for month, 1 for channel.
    """
    dimensions = ("region", "month_start", "complaint_source")
    aggs = (
        F.count("*").alias("logged"),
        count_if(is_resolved()).alias("resolved"),
        *turnaround_partial_aggs(),
    )
    # The cube expands its input eightfold, so pre-aggregate to one row per customer and dimension combination.
    per_customer = (
        complaints.withColumn("month_start", log_month())
        .groupBy(*dimensions, "customer_id")
        .agg(*aggs)
    )
    metrics = per_customer.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("logged").alias("total_complaints"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("resolved").alias("resolved_count"),
        mean_turnaround(),
    )
    return metrics.select("level", *metrics.drop("level").columns)


def complaint_type_trends(complaints: DataFrame) -> DataFrame:
    """Return monthly volume per type, with prior-month and prior-year volume, month-over-month growth and share."""
    dated = complaints.dropna(subset=["log_date"])
    monthly_counts = dated.groupBy("nature_of_complaint", log_month()).agg(
        F.count("*").alias("total_complaints")
    )
    window = Window.partitionBy("nature_of_complaint").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def lagged_count(months: int) -> Column:
        return coalesce(
            F.sum("total_complaints").over(window.rangeBetween(-months, -months)),
            lit(0),
        )

    with_lags = monthly_counts.withColumns(
        {"previous_month": lagged_count(1), "previous_year": lagged_count(12)}
    )
    month_total = F.sum("total_complaints").over(Window.partitionBy("month_start"))
    return with_lags.withColumns(
        {
            "growth": try_divide("total_complaints", "previous_month") - 1,
            "share": col("total_complaints") / month_total,
        }
    )


def detect_complaint_spikes(
    complaints: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Return days when a type's count is at least 2 and over ``z_threshold`` standard deviations above its rolling mean.

    Days without complaints count as zero in the baseline. The comparison uses integer arithmetic, so floating-point
    error cannot flag a count that is exactly on the threshold.
    """
    dated = complaints.dropna(subset=["nature_of_complaint", "log_date"])
    daily_counts = dated.groupBy("nature_of_complaint", "log_date").agg(
        F.count("*").alias("total_complaints")
    )
    window = (
        Window.partitionBy("nature_of_complaint")
        .orderBy(unix_date("log_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("total_complaints").cast("decimal(14)")
    count_sum, square_sum = (
        coalesce(F.sum(term).over(window), lit(0)) for term in (count, count * count)
    )
    # The deviation from the mean is scaled by baseline_days, and the variance by baseline_days squared.
    with_stats = daily_counts.withColumns(
        {
            "baseline_mean": count_sum.cast("double") / baseline_days,
            "excess": baseline_days * count - count_sum,
            "variance": baseline_days * square_sum - count_sum * count_sum,
        }
    )
    excess = col("excess")
    variance = col("variance")
    has_baseline = (
        datediff("log_date", complaints.agg(F.min("log_date")).scalar())
        >= baseline_days
    )
    is_spike = (
        (count >= 2) & (excess > 0) & (excess * excess > z_threshold**2 * variance)
    )
    stddev = (sqrt(variance) / baseline_days).alias("baseline_deviation")
    return with_stats.filter(has_baseline & is_spike).select(
        *daily_counts.columns, "baseline_mean", stddev
    )


def reversal_reasons(complaints: DataFrame) -> DataFrame:
    """Aggregate payment reversal requests by quarter and reason, with resolution metrics and repeat customer counts."""
    reason = col("reason_for_reversal_request")
    per_customer = (
        complaints.filter(reason != "")
        .groupBy(
            trunc("log_date", "quarter").alias("quarter_start"),
            reason.alias("reason"),
            "customer_id",
        )
        .agg(
            F.count("*").alias("requests"),
            count_if(is_resolved()).alias("resolved"),
            *turnaround_partial_aggs()
        )
    )
    # Each customer's window partition holds at most one row per quarter and reason.
    is_repeat_customer = F.sum("requests").over(Window.partitionBy("customer_id")) >= 2
    return (
        per_customer.withColumn(
            "repeater", when(is_repeat_customer, col("customer_id"))
        )
        .groupBy("quarter_start", "reason")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("resolved").alias("resolved_count"),
            F.count("customer_id").alias("unique_customers"),
            F.count("repeater").alias("repeat_customers"),
            mean_turnaround(),
        )
    )
