"""Phase one: load raw sheets into a staging table of cleaned, deduplicated and repaired cases."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, isnull

from casemill.concurrency import run_concurrently
from casemill.functions.measures import sum_or_zero
from casemill.functions.regions import STANDARD_REGION_RULE, RegionRule
from casemill.operators.cleaning import deduplicate_records
from casemill.operators.sheets import (
    RECORD_ORDER,
    merge_sheets,
    rejected_files,
    require_sheets,
    validate_files,
)
from casemill.operators.skew import ensure_parallelism
from casemill.operators.turnaround import repair_turnaround, turnaround_count_exprs
from casemill.plans.run_log import Counts
from casemill.schema import EXCLUDED_SHEETS
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED_CASES = "staged_cases"
SHEET_LOG = "sheet_log"
REJECTED_FILES = "rejected_files"


def log_sheets(
    files: DataFrame, warehouse: Warehouse, keep_extra_columns: bool = False
) -> Counts:
    """Write each file's validation results to the sheet log, and warn if any files or columns are skipped."""
    observation = Observation()
    validated_files = validate_files(
        files, keep_extra_columns=keep_extra_columns
    ).observe(
        observation,
        F.count("*").alias("files"),
        F.count("reason").alias("files_rejected"),
        sum_or_zero(array_size("ignored_headers")).alias("headers_ignored"),
        sum_or_zero(array_size("clashing_headers")).alias("headers_clashing"),
    )
    warehouse.write(SHEET_LOG, validated_files)
    issue_counts = {
        name: count
        for name, count in observation.get.items()
        if count and name != "files"
    }
    if issue_counts:
        log.warning(
            "Parts of the source are not loaded: %s; see %s.%s",
            issue_counts,
            warehouse.namespace,
            SHEET_LOG,
        )
    return observation.get


def stage_sheets(
    files: DataFrame,
    warehouse: Warehouse,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
    regions: RegionRule = STANDARD_REGION_RULE,
    keep_extra_columns: bool = False,
) -> Counts:
    """Record rejected files and overwrite the staging table with the cases from the remaining files.

    With ``keep_extra_columns``, a non-standard column added by a desk is available as, e.g., ``extra['ticketNo']``.
    """
    require_sheets(files)

    def write_validation_results() -> Counts:
        counts = log_sheets(files, warehouse, keep_extra_columns)
        warehouse.write(REJECTED_FILES, rejected_files(warehouse.read(SHEET_LOG)))
        return counts

    def load_cases() -> Counts:
        # Guard against skew: in a small batch, a single file can hold most of the records.
        records = ensure_parallelism(
            merge_sheets(files, excluded_sheets, keep_extra_columns=keep_extra_columns),
            *RECORD_ORDER,
        )
        return stage_cases(
            deduplicate_records(records, regions, sifted=True), warehouse
        )

    file_counts, row_counts = run_concurrently(
        warehouse.spark, write_validation_results, load_cases
    )
    return {**file_counts, **row_counts}


def stage_cases(cases: DataFrame, warehouse: Warehouse) -> Counts:
    """Repair turnaround times and overwrite the staging table. Expects deduplicated cases with a ``copies`` column."""
    null_number_count = count_if(isnull("number")).alias("rows_without_number")
    return write_cases(
        repair_turnaround(cases),
        warehouse,
        STAGED_CASES,
        null_number_count,
        *turnaround_count_exprs(),
    )


def write_cases(
    cases: DataFrame, warehouse: Warehouse, table: str, *extra_count_exprs: Column
) -> Counts:
    """Overwrite a table with deduplicated cases and return the input, duplicate and output row counts.

    The counts are observed in the write tasks, after the last shuffle. This avoids an extra pass over the data and
    prevents double counting when a shuffle stage is retried after an executor is lost.
    """
    observation = Observation()
    observed_cases = cases.observe(
        observation,
        sum_or_zero("copies").alias("rows_merged"),
        sum_or_zero(col("copies") - 1).alias("duplicates_removed"),
        F.count("*").alias("rows_staged"),
        *extra_count_exprs,
    )
    warehouse.write(table, observed_cases.drop("copies", "repair"))
    return observation.get
