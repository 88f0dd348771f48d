"""The five standard reports over the stored records."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import reports
from casemill.plans.monthly_summary import backfill_summary
from casemill.queries import inputs
from casemill.sources.warehouse import Warehouse


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their complaint count and first and last complaint dates."""
    return reports.customer_overview(
        inputs.customers(spark, data_dir), inputs.complaints(spark, data_dir)
    )


def complaint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint with its customer's name and phone number and a turnaround category."""
    customers = inputs.customers(spark, data_dir)
    complaints = inputs.complaints(spark, data_dir)
    return reports.complaint_summary(customers, complaints, ["complaint_id"])


def regional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint and customer counts, mean turnaround and resolution rate per region."""
    return reports.regional_stats(inputs.complaints(spark, data_dir))


def complaint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint count, percentage, mean turnaround and date range per status."""
    return reports.complaint_status(inputs.complaints(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint and customer counts, mean turnaround and the most frequent type and region per month."""
    return reports.monthly_trends(inputs.complaints(spark, data_dir))


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly summary table, refreshing it after each of three batches of complaints."""
    return backfill_summary(
        inputs.complaints(spark, data_dir), Warehouse.fresh(spark, "summary")
    )
