"""Complaint backlog size and ageing.

Complaints are pre-aggregated by day, so window functions run over daily counts rather than individual complaints.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    least,
    lit,
    product,
    when,
)

from casemill.functions.measures import is_resolved


def daily_backlog(complaints: DataFrame) -> DataFrame:
    """Return opened, closed and end-of-day backlog counts for each region and day with activity.

    The closing date is the resolution date, clamped to be no earlier than the log date.
    """
    closing_date = when(
        col("resolution_date").isNotNull(), greatest("log_date", "resolution_date")
    )
    spans = complaints.dropna(subset=["log_date"]).select(
        "region", "log_date", closing_date.alias("closing_date")
    )
    events = spans.unpivot(
        "region", ["log_date", "closing_date"], "event", "event_date"
    ).dropna(subset=["event_date"])
    is_open_event = col("event") == "log_date"
    daily_counts = events.groupBy("region", "event_date").agg(
        count_if(is_open_event).alias("opened"),
        count_if(~is_open_event).alias("closed"),
    )
    running_window = Window.partitionBy("region").orderBy("event_date")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(running_window)
    )


def backlog_ageing_by_team(complaints: DataFrame, report_date: date) -> DataFrame:
    """Count unresolved complaints by team and status, bucketed by age in days as of the report date."""
    days_open = datediff(lit(report_date), "log_date")
    age = when(days_open >= 0, days_open)
    age_buckets = {
        "days_0_3": age <= 3,
        "days_4_30": age.between(4, 30),
        "days_31_90": age.between(31, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    return (
        complaints.filter(~is_resolved())
        .groupBy("assign", "status")
        .agg(
            count("*").alias("open_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in age_buckets.items()
            ),
            F.max(age).cast("bigint").alias("oldest_days"),
        )
    )


def resolution_curve(complaints: DataFrame, report_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of complaints still open, by type and duration in days.

    Complaints unresolved on the report date are right-censored: they count as at risk for as long as they have been
    open, which a mean over resolved complaints would ignore. Complaints resolved before their log date are excluded.
    """
    logged_on = col("log_date")
    resolved_on = col("resolution_date")
    observed = complaints.filter(
        (logged_on <= report_date) & (resolved_on.isNull() | (resolved_on >= logged_on))
    )
    duration = datediff(least(resolved_on, lit(report_date)), logged_on).alias(
        "duration_days"
    )
    durations = observed.groupBy("nature_of_complaint", duration).agg(
        count("*").alias("ended"),
        count_if(resolved_on <= report_date).alias("resolved_count"),
    )
    type_window = Window.partitionBy("nature_of_complaint")
    risk_table = durations.withColumn(
        "at_risk", F.sum("ended").over(type_window.orderBy(desc("duration_days")))
    )
    survival = product(1 - col("resolved_count") / col("at_risk")).over(
        type_window.orderBy("duration_days")
    )
    return risk_table.filter("resolved_count > 0").select(
        "nature_of_complaint",
        "duration_days",
        "at_risk",
        "resolved_count",
        survival.alias("still_open"),
    )
