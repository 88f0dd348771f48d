"""Metric expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, try_divide, when

from casemill.schema import RESOLVED


def is_resolved() -> Column:
    """Return whether the status is exactly Resolved; false for a null status."""
    return col("status").eqNullSafe(RESOLVED)


def resolution_days() -> Column:
    """Return the turnaround time, or null if the complaint is unresolved or the time is negative."""
    return when(is_resolved() & (col("turnaround_time") >= 0), col("turnaround_time"))


def log_month() -> Column:
    """Truncate the log date to the first day of the month, aliased as ``month_start``."""
    return trunc("log_date", "month").alias("month_start")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def turnaround_partial_aggs() -> tuple[Column, Column]:
    """Return the sum and count of turnaround times, which ``mean_turnaround`` can roll up to any coarser grain."""
    return (
        F.sum(col("turnaround_time").cast("double")).alias("turnaround_sum"),
        count("turnaround_time").alias("turnaround_count"),
    )


def mean_turnaround() -> Column:
    """Compute the mean from ``turnaround_partial_aggs``, or null if there are no turnaround times."""
    return try_divide(F.sum("turnaround_sum"), F.sum("turnaround_count")).alias(
        "avg_turnaround_time"
    )


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimals. Integer arithmetic avoids float error on ties."""
    return f"((20000 * {numerator} + {denominator}) DIV (2 * {denominator})) / 100"


def month_label_sql(month: str) -> str:
    """Build SQL for a month label, with the name padded to nine characters so that the years align."""
    return (
        f"concat(rpad(date_format({month}, 'MMMM'), 9), date_format({month}, ' yyyy'))"
    )
