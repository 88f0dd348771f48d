"""Input tables and reference dates for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemill.operators.model import deduplicate_customers
from casemill.operators.skew import ensure_parallelism
from casemill.sources.files import read_table

# RUN_DATE is the load date of the 2025 sheets. REPORT_DATE is the day after the stored complaint history ends.
RUN_DATE = date(2026, 1, 1)
REPORT_DATE = date(2025, 1, 1)


def sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the remote desks' CSV sheet exports, one file per row, partitioned for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "sheet_files"), "file_id")


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annexes' binary workbooks, one file per row, partitioned for parallel parsing."""
    return ensure_parallelism(
        read_table(spark, data_dir, "workbook_files"), "workbook_id"
    )


def case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw case rows from the call centre's combined sheets."""
    return read_table(spark, data_dir, "case_rows")


def repartitioned_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``case_rows`` and repartition for cleaning, unless there are enough input files to use most cores."""
    rows = case_rows(spark, data_dir)
    return (
        rows
        if 2 * len(rows.inputFiles()) > spark.sparkContext.defaultParallelism
        else ensure_parallelism(rows, "row_id")
    )


def clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external system's client profiles, each with up to two phone numbers."""
    return read_table(spark, data_dir, "client_profiles")


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored customer records, which are manually edited and have no enforced constraints."""
    return read_table(spark, data_dir, "customer_records")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored customer records, deduplicated by customer id."""
    return deduplicate_customers(customer_records(spark, data_dir))


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored complaint records, which are manually edited and have no enforced constraints."""
    return read_table(spark, data_dir, "complaint_records")


def region_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the regions confirmed by staff call-backs."""
    return read_table(spark, data_dir, "region_reviews")
