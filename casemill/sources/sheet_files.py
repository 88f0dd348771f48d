"""Readers that load sheets from each supported source format into a common schema.

The output has one row per sheet: ``file_id``, which gives the delivery order, ``workbook``, ``sheet``, and
``content``, the sheet as CSV text.
"""

import csv
import io
import math
from collections.abc import Iterator
from itertools import dropwhile
from typing import Literal

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    is_valid_utf8,
    regexp_replace,
    split,
    try_validate_utf8,
    when,
)

from casemill.errors import ColumnError
from casemill.functions.csv_text import BYTE_ORDER_MARK
from casemill.sources.files import resolve_filesystem, require_path
from casemill.sources.scratch import materialize
from casemill.sources.xlsx import WORKBOOK_READ_ERRORS, Workbook

SourceFormat = Literal["table", "csv", "xlsx"]

_COLUMNS = ("file_id", "workbook", "sheet", "content")
_BYTES_PER_TASK = 32 << 20


def read_sheet_source(
    spark: SparkSession, path: str, source_format: SourceFormat = "table"
) -> DataFrame:
    """Read sheets from a Parquet table, CSV exports or Excel workbooks, depending on ``source_format``."""
    readers = {
        "table": read_sheet_table,
        "csv": read_csv_exports,
        "xlsx": read_workbooks,
    }
    if source_format not in readers:
        raise ValueError(
            f"Unknown source format {source_format!r}: use one of {', '.join(readers)}"
        )
    return readers[source_format](spark, path)


def read_sheet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read sheets from a Parquet landing table, the best format for large numbers of small files."""
    sheets_df = spark.read.parquet(require_path(spark, path))
    if not set(_COLUMNS) <= set(sheets_df.columns):
        raise ColumnError(
            f"{path} is not a table of sheets, which has the columns {', '.join(_COLUMNS)}"
        )
    return sheets_df


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files named ``<workbook>/<sheet>.csv``, flagging invalid UTF-8 in the ``problem`` column.

    The result is materialized in the shared folder, so the files are read only once.
    """
    text = col("content").cast("string")
    sheets_df = read_source_files(spark, path, (".csv",)).select(
        "file_id",
        element_at(split("file_name", "/"), -2).alias("workbook"),
        _file_stem().alias("sheet"),
        try_validate_utf8(text).alias("content"),
        when(~is_valid_utf8(text), "not_utf8").alias("problem"),
    )
    return materialize(sheets_df)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read every sheet of one Excel workbook, or of all workbooks under a path, using ``parse_workbooks``."""
    return parse_workbooks(
        read_source_files(spark, path, (".xlsx", ".xlsm")).withColumnRenamed(
            "file_id", "workbook_id"
        )
    )


def parse_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse rows of ``workbook_id``, ``file_name`` and binary ``content`` into one row per sheet.

    ``file_id`` follows workbook ID and then tab order. Workbooks are parsed once, on the executors, and the result
    is materialized in the shared folder. An unreadable sheet or workbook produces a row with ``problem`` set
    instead of failing the job.
    """
    schema = "workbook_id bigint, tab bigint, workbook string, sheet string, content string, problem string"
    named_workbooks_df = workbooks_df.select(
        "workbook_id", _file_stem().alias("workbook"), "content"
    )
    sheets_df = materialize(named_workbooks_df.mapInArrow(_export_sheets, schema))
    max_tabs = sheets_df.agg(F.max("tab") + 1).first()[0] or 1
    return sheets_df.select(
        (col("workbook_id") * max_tabs + col("tab")).alias("file_id"),
        *_COLUMNS[1:],
        "problem",
    )


def read_source_files(
    spark: SparkSession, path: str, extensions: tuple[str, ...]
) -> DataFrame:
    """Read files with the given extensions as ``file_name``, ``content`` and a ``file_id`` assigned in name order.

    Spark's built-in readers silently skip empty files and names that start with ``_`` or ``.``. Instead, all files
    are listed and numbered on the driver and then read on the executors, so their contents are never shuffled.
    """
    fs, root = resolve_filesystem(require_path(spark, path))
    root_info = fs.get_file_info(root)
    entries = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(FileSelector(root, recursive=True))
    )
    sizes = {
        entry.path: entry.size
        for entry in entries
        if entry.is_file and entry.path.lower().endswith(extensions)
    }
    columns = {
        "file_id": pa.array(range(len(sizes)), pa.int64()),
        "file_name": pa.array(sorted(sizes), pa.string()),
    }

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, file_name in enumerate(batch["file_name"].to_pylist()):
                with fs.open_input_stream(file_name, compression=None) as stream:
                    yield batch.slice(row_index, 1).append_column(
                        "content", pa.array([stream.read()], pa.binary())
                    )

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(sum(sizes.values()) / _BYTES_PER_TASK),
    )
    listing_df = spark.createDataFrame(pa.table(columns)).repartition(
        num_partitions, "file_id"
    )
    return listing_df.mapInArrow(
        read_contents, "file_id bigint, file_name string, content binary"
    )


def _file_stem() -> Column:
    return regexp_replace("file_name", r"(?s)^.*/|\.[^./]*\z", "")


def _export_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, workbook, content in zip(*batch.columns, strict=True):
            for tab, sheet in enumerate(_convert_sheets_to_csv(content.as_py() or b"")):
                int_arrays = (
                    pa.array([value], pa.int64())
                    for value in (workbook_id.as_py(), tab)
                )
                string_arrays = (
                    pa.array([value], pa.string())
                    for value in (workbook.as_py(), *sheet)
                )
                yield pa.record_batch(
                    [*int_arrays, *string_arrays],
                    ["workbook_id", "tab", *_COLUMNS[1:], "problem"],
                )


def _convert_sheets_to_csv(
    content: bytes,
) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield ``(name, csv_text, problem)`` for each sheet, skipping leading empty rows."""
    try:
        workbook = Workbook(content)
    except WORKBOOK_READ_ERRORS:
        yield "", None, "unreadable_workbook"
        return
    for sheet in workbook.sheets:
        buffer = io.StringIO()
        try:
            csv.writer(buffer).writerows(
                dropwhile(lambda row: not any(row), workbook.rows(sheet))
            )
        except WORKBOOK_READ_ERRORS:
            yield sheet.name, None, "unreadable_sheet"
        else:
            yield sheet.name, BYTE_ORDER_MARK + buffer.getvalue(), None
