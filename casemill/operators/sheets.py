"""Parse and merge source sheet files into a single table of raw case rows.

The input has one row per file: ``file_id``, ``workbook``, ``sheet`` and ``content``, its CSV text. Each file is
parsed independently within its partition, so parsing needs no shuffle and one file's schema never affects another's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count_distinct,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    transform_values,
    when,
)

from casemill.errors import NoSheetsError
from casemill.functions.csv_text import (
    csv_cells,
    csv_headers,
    csv_error,
    csv_records,
    csv_width,
)
from casemill.functions.headers import standard_name_of, standardize_headers
from casemill.operators.turnaround import TURNAROUND_COLUMNS
from casemill.schema import CASE_COLUMNS, EXCLUDED_SHEETS, EXTRA

# Sort key that preserves the source order of records.
RECORD_ORDER = ("file_id", "row_no")


def is_excluded(excluded_sheets: Sequence[str] = EXCLUDED_SHEETS) -> Column:
    """Return whether a row's sheet name exactly matches one of ``excluded_sheets``."""
    return col("sheet").isin(list(excluded_sheets))


def require_sheets(files: DataFrame) -> None:
    """Raise if the source has no sheets, to avoid overwriting existing tables with empty ones."""
    if files.isEmpty():
        raise NoSheetsError("The source holds no sheets")


def read_records(files: DataFrame) -> DataFrame:
    """Return one row per record of each readable file, with its ``cells``. The header row has ``row_no`` 0."""
    records = files.select(
        "file_id", "workbook", "sheet", posexplode(_records()).alias("row_no", "record")
    )
    cells = csv_cells(col("record")).alias("cells")
    return records.select(
        "file_id", col("row_no").cast("bigint"), "workbook", "sheet", cells
    )


def read_records_with_errors(files: DataFrame) -> DataFrame:
    """Return the rows of ``read_records`` plus one row per rejected file, with a ``reason`` and null cells."""
    rejected = rejected_files(validate_files(files)).drop("content")
    return read_records(files).unionByName(rejected, allowMissingColumns=True)


def merge_sheets(
    files: DataFrame,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
    columns: Sequence[str] = CASE_COLUMNS,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Combine the records of all readable files as raw strings, mapping them to ``columns`` by header.

    Columns missing from a file are null. For duplicate headers, the leftmost is used. Headers are resolved once
    per file, and each record's cells are then selected by index.

    ``keep_extra_columns`` adds an ``extra`` map of non-null cells under any other standardized header. Unlike column
    names, map keys can differ only in case, can match a built-in column, and need not be collected up front.
    """
    parsed = files.filter(~is_excluded(excluded_sheets)).select(
        "file_id", _records().alias("records")
    )
    with_names = parsed.withColumn(
        "names", standardize_headers(csv_cells(get("records", 0)))
    )
    indices = array(
        *(array_position("names", standard_name_of(name)) - 1 for name in columns)
    )
    extra_names = sort_array(
        array_except(array_compact("names"), _expected_names(columns))
    )
    extra_indices = map_from_arrays(
        extra_names,
        transform(extra_names, lambda name: array_position("names", name) - 1),
    )
    indexed = with_names.withColumns(
        {
            "places": indices.cast("array<int>"),
            "others": extra_indices.cast("map<string, int>"),
        }
    )
    data_records = F.slice("records", 2, array_size("records"))
    records = indexed.select(
        "file_id", "places", "others", posexplode(data_records).alias("index", "record")
    )
    extra_cells = transform_values("others", lambda _, index: get("cells", index))
    extra = map_filter(extra_cells, lambda _, cell: cell.isNotNull()).alias(EXTRA)
    return records.withColumn("cells", csv_cells(col("record"))).select(
        "file_id",
        (col("index").cast("bigint") + 1).alias("row_no"),
        *(get("cells", get("places", i)).alias(name) for i, name in enumerate(columns)),
        *([extra] if keep_extra_columns else []),
    )


def sheet_inventory(
    files: DataFrame, excluded_sheets: Sequence[str] = EXCLUDED_SHEETS
) -> DataFrame:
    """Return each file's state (broken, empty, excluded or loaded), dimensions and ragged row counts."""
    with_widths = files.withColumn("widths", transform(_records(), csv_width))
    header_width = get("widths", 0)
    state = (
        when(col("widths").isNull() & col("content").isNotNull(), "broken")
        .when(header_width.isNull(), "empty")
        .when(is_excluded(excluded_sheets), "excluded")
        .otherwise("loaded")
    )
    counts = {
        "column_count": header_width,
        "row_count": array_size("widths") - 1,
        "short_rows": array_size(
            F.filter("widths", lambda width: width < header_width)
        ),
        "long_rows": array_size(F.filter("widths", lambda width: width > header_width)),
    }
    return with_widths.select(
        "file_id",
        "workbook",
        "sheet",
        state.alias("state"),
        *(
            when(header_width.isNotNull(), count).cast("bigint").alias(name)
            for name, count in counts.items()
        ),
    )


def normalize_headers(files: DataFrame) -> DataFrame:
    """Return each readable file's headers with their standardized names, flagging duplicates of an earlier header."""
    with_headers = _with_headers(files.filter(isnull(_rejection_reason(files))))
    headers = with_headers.select(
        "file_id", "names", posexplode_outer("headers").alias("index", "header")
    )
    return headers.select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        "header",
        get("names", "index").alias("column_name"),
        _is_duplicate_header(col("index")).alias("clash"),
    )


def check_sheet_columns(
    files: DataFrame, columns: Sequence[str] = CASE_COLUMNS
) -> DataFrame:
    """Return the missing and unexpected columns of each readable file."""
    expected = _expected_names(columns)
    return _with_headers(files.filter(isnull(_rejection_reason(files)))).select(
        "file_id",
        sort_array(array_except(expected, "names")).alias("missing_columns"),
        sort_array(array_except(array_compact("names"), expected)).alias(
            "unknown_columns"
        ),
        (size(array_except(_expected_names(TURNAROUND_COLUMNS), "names")) == 0).alias(
            "can_repair_turnaround"
        ),
    )


def validate_files(
    files: DataFrame,
    columns: Sequence[str] = CASE_COLUMNS,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Report the files and headers that a load skips, in a single scan with one row per file.

    Rejected files have a ``reason`` and retain their ``content``. Readable files list the headers that map to no
    column and those that duplicate an earlier header.
    """
    expected = _expected_names(columns)

    def is_ignored(_: Column, index: Column) -> Column:
        name = get("names", index)
        return (
            name.isNull()
            if keep_extra_columns
            else ~array_contains(expected, name).eqNullSafe(True)
        )

    is_readable = isnull("reason")
    return _with_headers(files.withColumn("reason", _rejection_reason(files))).select(
        "file_id",
        "workbook",
        "sheet",
        "reason",
        when(~is_readable, col("content")).alias("content"),
        when(is_readable, F.filter("headers", is_ignored)).alias("ignored_headers"),
        when(
            is_readable,
            F.filter("headers", lambda _, index: _is_duplicate_header(index)),
        ).alias("clashing_headers"),
    )


def count_unloaded_cells(
    files: DataFrame,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
    columns: Sequence[str] = CASE_COLUMNS,
) -> DataFrame:
    """Count the non-null cells that ``merge_sheets`` drops, by standardized header name and ``cause``.

    This shows where schema drift causes data loss: a header can be ``unknown``, ``clashing`` with an earlier one, or
    ``missing``, which includes cells beyond the last header.
    """
    with_headers = _with_headers(files.filter(~is_excluded(excluded_sheets)))
    records = with_headers.select(
        "file_id", "names", posexplode(_records()).alias("row_no", "record")
    ).filter("row_no > 0")
    cells = records.select(
        "file_id", "names", posexplode(csv_cells(col("record"))).alias("index", "cell")
    )
    name = get("names", "index")
    cause = (
        when(name.isNull(), "missing")
        .when(~name.isin([standard_name_of(column) for column in columns]), "unknown")
        .when(_is_duplicate_header(col("index")), "clashing")
    )
    return (
        cells.filter(col("cell").isNotNull() & cause.isNotNull())
        .groupBy(name.alias("column_name"), cause.alias("cause"))
        .agg(
            count_distinct("file_id").alias("file_count"),
            F.count("*").alias("cell_count"),
        )
    )


def rejected_files(validated: DataFrame) -> DataFrame:
    """Filter the output of ``validate_files`` to the rejected files, with their reason and content."""
    return validated.filter(col("reason").isNotNull()).select(
        "file_id", "workbook", "sheet", "reason", "content"
    )


def _records() -> Column:
    return csv_records(col("content"))


def _rejection_reason(files: DataFrame) -> Column:
    """Return a file's rejection reason, preferring any upstream read error in the ``problem`` column."""
    reason = csv_error(col("content"))
    return coalesce("problem", reason) if "problem" in files.columns else reason


def _with_headers(files: DataFrame) -> DataFrame:
    with_headers = files.withColumn("headers", csv_headers(col("content")))
    return with_headers.withColumn("names", standardize_headers(col("headers")))


def _is_duplicate_header(index: Column) -> Column:
    return coalesce(array_position("names", get("names", index)) <= index, lit(False))


def _expected_names(columns: Sequence[str]) -> Column:
    return lit([standard_name_of(name) for name in columns])
