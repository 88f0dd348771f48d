"""Date and integer parsing for free-text cells. Unparseable values return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, isnan, try_to_date, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from casemill.functions.text import regexp_extract_or_null

# 1678 to 2261: the full years within nanosecond timestamp bounds, so every stored date also loads in pandas.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Accepted date formats: a regex for the whole cell and the datetime format of its capture group (None for ISO
# dates). Slash-separated dates are parsed month first unless the first number cannot be a month.
DATE_FORMATS = (
    (rf"({_YEAR}-\d\d-\d\d)(?:[ T]{_TIME_OF_DAY})?", None),
    (rf"((?:0?\d|1[0-2])/\d\d?/{_YEAR})", "M/d/yyyy"),
    (rf"((?:1[3-9]|[23]\d)/\d\d?/{_YEAR})", "d/M/yyyy"),
    (rf"(\d\d-[A-Za-z]{{3}}-{_YEAR})", "dd-MMM-yyyy"),
)

_INTEGER = r"([+-]?\d{1,18})(?:\.0+)?"


def parse_date(cell: Column) -> Column:
    """Parse a date in one of ``DATE_FORMATS``, dropping any time component."""
    return coalesce(
        *(
            try_to_date(regexp_extract_or_null(cell, _anchor_pattern(pattern)), fmt)
            for pattern, fmt in DATE_FORMATS
        )
    )


def parse_whole_number(cell: Column) -> Column:
    """Parse an integer such as ``4``, ``-4`` or ``4.0``. Fractional and non-numeric values return null."""
    return regexp_extract_or_null(cell, _anchor_pattern(_INTEGER)).cast("bigint")


def cell_to_text(cell: Column, data_type: DataType) -> Column:
    """Convert a cell of any type to a string, formatted as a user would have entered it.

    Schema inference turns phone numbers into floats, which a plain cast would render as ``2.44123456E8``.
    """
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, FractionalType):
        int_value = cell.try_cast("bigint")
        return when(int_value == cell, int_value.cast("string")).when(
            ~isnan(cell), cell.cast("string")
        )
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return date_format(cell, "yyyy-MM-dd HH:mm:ss")
    return cell.cast("string")


def _anchor_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"
