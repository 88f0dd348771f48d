"""Data quality and client profile matching queries over the raw case rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.analytics import phones
from casemill.operators import quality, regions, turnaround
from casemill.operators.cleaning import clean_columns
from casemill.queries import inputs
from casemill.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the maximum length per sheet and raw column."""
    return quality.profile_columns(inputs.repartitioned_case_rows(spark, data_dir))


def sheet_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sheet rates of valid phones, regions, names, dates and turnaround times after cleaning."""
    return quality.build_sheet_scorecard(
        inputs.repartitioned_case_rows(spark, data_dir)
    )


def duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cases within or across the monthly sheets."""
    return quality.find_duplicate_cases(inputs.repartitioned_case_rows(spark, data_dir))


def cleaning_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit trail of every cell changed by cleaning or turnaround repair."""
    audit_trail = quality.build_audit_trail(
        inputs.repartitioned_case_rows(spark, data_dir)
    )
    return Warehouse.fresh(spark, "audit").store("cleaning_trail", audit_trail)


def rejected_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full raw rows that do not become complaints, and read back their ids and rejection reasons."""
    rejected_rows = quality.find_rejected_cases(
        inputs.repartitioned_case_rows(spark, data_dir)
    )
    quarantined_rows = Warehouse.fresh(spark, "quarantine").store(
        "rejected_cases", rejected_rows
    )
    return quarantined_rows.select(
        "row_id", "sheet", col("number").alias("raw_number"), "reason", "kept_row_id"
    )


def reconcile_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each case on the unresolved list is resolved, open or missing in the monthly sheets."""
    return quality.reconcile_unresolved(inputs.repartitioned_case_rows(spark, data_dir))


def doubtful_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region spellings that match no official name or tie between several, with their row counts."""
    return regions.find_uncertain_spellings(inputs.case_rows(spark, data_dir))


def region_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate region matching coverage, precision and accuracy at each threshold against staff-confirmed regions."""
    return regions.evaluate_rule_accuracy(
        inputs.case_rows(spark, data_dir), inputs.region_reviews(spark, data_dir)
    )


def turnaround_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per team, the turnaround times consistent with their dates and those likely entered in hours."""
    rows = inputs.repartitioned_case_rows(spark, data_dir).select(
        "assign", *turnaround.TURNAROUND_COLUMNS
    )
    return turnaround.measure_turnaround_agreement(clean_columns(rows), "assign")


def profile_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per sheet by client profile match outcome, including which phone matched."""
    return phones.profile_match_stats(
        inputs.case_rows(spark, data_dir), inputs.clients(spark, data_dir)
    )


def shared_client_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers shared by multiple client profiles, and count the cases linked through each."""
    return phones.shared_client_phones(
        inputs.case_rows(spark, data_dir), inputs.clients(spark, data_dir)
    )


def frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that appear in at least 0.1% of the case rows with a valid number."""
    return phones.frequent_callers(inputs.case_rows(spark, data_dir)).withColumnRenamed(
        "row_count", "approx_rows"
    )
