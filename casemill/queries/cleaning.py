"""Queries that apply the cleaning rules, individually and combined, to the call centre's case rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from casemill.functions.phones import format_phone
from casemill.operators import cleaning, regions, turnaround
from casemill.operators.turnaround import TURNAROUND_COLUMNS
from casemill.plans.run_log import Run
from casemill.plans.staging import write_cases
from casemill.queries import inputs
from casemill.schema import CASE_COLUMNS
from casemill.sources.warehouse import Warehouse


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case each row's text columns, replacing missing names with Unknown."""
    text_columns = (name for name in CASE_COLUMNS if name not in cleaning.VALUE_RULES)
    return cleaning.clean_text(
        inputs.repartitioned_case_rows(spark, data_dir).select("row_id", *text_columns)
    )


def format_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's phone number in raw and international format."""
    raw_number = col("number")
    case_rows = inputs.case_rows(spark, data_dir)
    return case_rows.select(
        "row_id",
        raw_number.alias("raw_number"),
        format_phone(raw_number).alias("number"),
    )


def region_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of every region spelling to each official name."""
    return regions.score_region_spellings(inputs.case_rows(spark, data_dir)).drop(
        "row_count"
    )


def correct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's region to an official name or Unknown, with the score of the best match."""
    return regions.correct_regions(
        inputs.repartitioned_case_rows(spark, data_dir).select("row_id", "region")
    )


def parse_typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's dates and turnaround time, returning null for unparseable values."""
    case_rows = inputs.repartitioned_case_rows(spark, data_dir)
    return cleaning.clean_columns(
        case_rows.select("row_id", "date_of_birth", *TURNAROUND_COLUMNS)
    )


def clean_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned, deduplicated cases from the monthly sheets. The run log has the duplicate count."""
    warehouse = Warehouse.fresh(spark, "cleaning")
    cases = cleaning.clean_cases(inputs.repartitioned_case_rows(spark, data_dir))
    Run(warehouse).phase("clean", lambda: write_cases(cases, warehouse, "clean_cases"))
    return warehouse.read("clean_cases")


def repair_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's repaired dates and turnaround time, with the type of repair applied."""
    return turnaround.repair_turnaround(
        parse_typed_cells(spark, data_dir).drop("date_of_birth")
    )


def turnaround_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned cases with swapped dates or a negative or missing turnaround time, before and after repair."""
    cases = cleaning.clean_cases(
        inputs.repartitioned_case_rows(spark, data_dir), keep=TURNAROUND_COLUMNS
    )
    return turnaround.repair_turnaround(cases).agg(
        count("*").alias("row_count"), *turnaround.turnaround_count_exprs()
    )
