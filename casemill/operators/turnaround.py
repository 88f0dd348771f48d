"""Repair turnaround times that are missing or inconsistent with a case's dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, when

from casemill.errors import ColumnError

TURNAROUND_COLUMNS = ("log_date", "resolution_date", "turnaround_time")


def repair_turnaround(cases: DataFrame) -> DataFrame:
    """Repair cleaned cases that have both dates, recording the applied rule in a new ``repair`` column.

    * ``swapped``: the turnaround time is negative and the dates are reversed, so the dates are swapped.
    * ``recomputed``: the turnaround time is negative although the dates are in order.
    * ``filled``: the turnaround time is null and the dates are in order.

    Each rule sets the turnaround time to the days between the dates. All other cases are labelled ``none`` and left
    unchanged, since there is no way to tell which value is wrong.
    """
    missing = [name for name in TURNAROUND_COLUMNS if name not in cases.columns]
    if missing:
        required = ", ".join(TURNAROUND_COLUMNS)
        raise ColumnError(
            f"Repairing turnaround times needs the columns {required}; missing: {', '.join(missing)}"
        )

    log_date, resolution_date, turnaround = (col(name) for name in TURNAROUND_COLUMNS)
    elapsed_days = datediff(resolution_date, log_date)
    rule = (
        when((elapsed_days < 0) & (turnaround < 0), "swapped")
        .when((elapsed_days >= 0) & (turnaround < 0), "recomputed")
        .when((elapsed_days >= 0) & turnaround.isNull(), "filled")
        .otherwise("none")
    )
    repair = col("repair")
    return cases.withColumn("repair", rule).withColumns(
        {
            "log_date": when(repair == "swapped", resolution_date).otherwise(log_date),
            "resolution_date": when(repair == "swapped", log_date).otherwise(
                resolution_date
            ),
            "turnaround_time": when(repair == "none", turnaround).otherwise(
                F.abs(elapsed_days)
            ),
        }
    )


def turnaround_count_exprs() -> list[Column]:
    """Return ``agg`` or ``observe`` expressions over repaired cases that count issues before and after repair."""
    repair = col("repair")
    is_negative = col("turnaround_time") < 0
    is_swapped = col("log_date") > col("resolution_date")
    is_missing = col("turnaround_time").isNull()
    conditions = {
        "negative_before": is_negative | repair.isin("swapped", "recomputed"),
        "swapped_before": is_swapped | (repair == "swapped"),
        "missing_before": is_missing | (repair == "filled"),
        "negative_after": is_negative,
        "swapped_after": is_swapped,
        "missing_after": is_missing,
        "valid_after": ~is_missing,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def measure_turnaround_agreement(cases: DataFrame, *group_columns: str) -> DataFrame:
    """Compare repaired turnaround times with elapsed days per group, for cases that have both dates and a time.

    Repair leaves non-negative times unchanged, so a team that enters hours silently inflates the averages. A time is
    ``in_hours`` if it differs from a positive number of elapsed days but, read as hours, is within a day of it.
    """
    elapsed_days = datediff("resolution_date", "log_date")
    turnaround = col("turnaround_time")
    in_hours = (
        (turnaround != elapsed_days)
        & (elapsed_days > 0)
        & (F.abs(turnaround - 24 * elapsed_days) < 24)
    )
    return (
        repair_turnaround(cases)
        .dropna(subset=list(TURNAROUND_COLUMNS))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("cases"),
            count_if(turnaround == elapsed_days).alias("agreeing"),
            count_if(in_hours).alias("in_hours"),
            count_if(elapsed_days < 0).alias("dates_reversed"),
            avg(turnaround).alias("avg_turnaround_time"),
            avg(F.abs(elapsed_days)).alias("avg_days_between_dates"),
        )
    )
