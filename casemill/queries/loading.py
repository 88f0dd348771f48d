"""Queries that read, validate and union the input sheets."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length, lit

from casemill.errors import TableExistsError
from casemill.functions.measures import sum_or_zero
from casemill.operators import sheets
from casemill.plans import staging
from casemill.queries import inputs
from casemill.schema import EXCLUDED_SHEETS
from casemill.sources.sheet_files import parse_workbooks
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readable files into records of string cells, and quarantine the rest with a rejection reason."""
    files = inputs.sheet_files(spark, data_dir)
    Warehouse.fresh(spark, "intake").write(
        staging.REJECTED_FILES, sheets.rejected_files(sheets.validate_files(files))
    )
    return sheets.read_records(files)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the binary workbooks into rows of string cells, with a reason for each sheet that yields no rows."""
    return sheets.read_records_with_errors(
        parse_workbooks(inputs.workbook_files(spark, data_dir))
    )


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input sheet with its dimensions and load status."""
    return sheets.sheet_inventory(inputs.sheet_files(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header to its standard name and flag name collisions within a file."""
    return sheets.normalize_headers(inputs.sheet_files(spark, data_dir))


def check_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unknown columns of each readable file."""
    return sheets.check_sheet_columns(inputs.sheet_files(spark, data_dir))


def merge_sheets(
    spark: SparkSession, data_dir: str, excluded_sheets: Sequence[str] = EXCLUDED_SHEETS
) -> DataFrame:
    """Union the sheets into the case schema, recording ignored and duplicate headers in the sheet log."""
    files = inputs.sheet_files(spark, data_dir)
    sheets.require_sheets(files)
    staging.log_sheets(files, Warehouse.fresh(spark, "intake"))
    return sheets.merge_sheets(files, excluded_sheets)


def unloaded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty cells that the merge drops for each unknown, duplicate or missing header."""
    return sheets.count_unloaded_cells(inputs.sheet_files(spark, data_dir))


def write_staging_table(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    table: str = "raw_cases",
) -> DataFrame:
    """Write the case rows using each write mode, and return per-sheet row and character counts after each write.

    Replace the table with the monthly sheets, append the excluded sheets, attempt a write in ``fail`` mode
    (rejected because the table exists), then replace the table with the monthly sheets again.
    """
    target = target or Warehouse.fresh(spark, "staging")
    rows = inputs.case_rows(spark, data_dir)
    monthly_rows = rows.filter(~sheets.is_excluded())
    excluded_rows = rows.filter(sheets.is_excluded())
    writes = (
        (monthly_rows, "replace"),
        (excluded_rows, "append"),
        (rows, "fail"),
        (monthly_rows, "replace"),
    )
    agg_exprs = (
        count("*").alias("row_count"),
        sum_or_zero(length("details_of_complaint")).alias("detail_characters"),
    )
    summaries = []
    for write_no, (df, mode) in enumerate(writes, 1):
        try:
            target.write(table, df, mode)
        except TableExistsError as error:
            log.warning("Write %d was refused: %s", write_no, error)
        summaries.append(
            target.read(table)
            .groupBy("sheet")
            .agg(*agg_exprs)
            .select(lit(write_no).alias("write_no"), "*")
        )
    return reduce(DataFrame.union, summaries)
