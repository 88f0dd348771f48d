"""Analytics queries over the stored customer and complaint records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.analytics import (
    backlog,
    customers,
    estimates,
    phones,
    repeats,
    staff,
    trends,
)
from casemill.queries import inputs
from casemill.schema import UNRESOLVED_SHEET
from casemill.sources.warehouse import Warehouse


def caller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest stored complaints for each caller on the unresolved sheet."""
    unresolved_cases = inputs.case_rows(spark, data_dir).filter(
        col("sheet") == UNRESOLVED_SHEET
    )
    return phones.caller_history(unresolved_cases, inputs.complaints(spark, data_dir))


def regional_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaint metrics by region, month and channel, with all subtotals."""
    return trends.regional_dashboard(inputs.complaints(spark, data_dir))


def complaint_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume per complaint type, with month-over-month and year-over-year comparisons."""
    return trends.complaint_type_trends(inputs.complaints(spark, data_dir))


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a complaint type's volume far exceeds its trailing four-week baseline, e.g. in an outage."""
    return trends.detect_complaint_spikes(inputs.complaints(spark, data_dir))


def reversal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment reversal requests by quarter and reason."""
    return trends.reversal_reasons(inputs.complaints(spark, data_dir))


def branch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complainant counts and resolution metrics by branch and account type."""
    return customers.branch_stats(
        inputs.customers(spark, data_dir), inputs.complaints(spark, data_dir)
    )


def complaints_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of complaint types by gender and age band."""
    return customers.complaints_by_demographic(
        inputs.customers(spark, data_dir), inputs.complaints(spark, data_dir)
    )


def top_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by complaint count in each region."""
    return customers.top_complainants(
        inputs.customers(spark, data_dir), inputs.complaints(spark, data_dir)
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning complainants by cohort and months since their first complaint."""
    return customers.customer_cohorts(inputs.complaints(spark, data_dir))


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints logged within 30 days of an earlier one with the same customer and type."""
    return repeats.repeat_complaints(inputs.complaints(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of open complaints per region."""
    return backlog.daily_backlog(inputs.complaints(spark, data_dir))


def backlog_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's unresolved complaints by age bucket."""
    return backlog.backlog_ageing_by_team(
        inputs.complaints(spark, data_dir), inputs.REPORT_DATE
    )


def resolution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a survival curve per complaint type: the share still open after a given number of days."""
    return backlog.resolution_curve(
        inputs.complaints(spark, data_dir), inputs.REPORT_DATE
    )


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps by cases resolved each month, with their median and p90 turnaround times."""
    return staff.rep_performance(inputs.complaints(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible uniform sample of 20 resolved complaints per rep for manual review."""
    return staff.sample_for_review(inputs.complaints(spark, data_dir), seed=seed)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by region and month, with totals, from a stored table of sketches."""
    sketches = estimates.build_customer_sketches(inputs.complaints(spark, data_dir))
    stored_sketches = Warehouse.fresh(spark, "sketches").store(
        "customer_sketches", sketches
    )
    grouping_sets = [["region", "month_start"], ["region"], ["month_start"]]
    grouped_estimates = estimates.estimate_distinct_customers(
        stored_sketches.groupingSets(grouping_sets, "region", "month_start")
    )
    # Compute the grand total separately, because a cube would omit that row on empty input.
    return grouped_estimates.unionByName(
        estimates.estimate_distinct_customers(stored_sketches.groupBy()),
        allowMissingColumns=True,
    )


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnaround time quantiles per complaint type and channel."""
    return estimates.turnaround_quantiles(inputs.complaints(spark, data_dir))
