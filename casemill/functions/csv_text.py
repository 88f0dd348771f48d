"""Strict parsing of CSV text stored in a column.

Spark's CSV reader expects one header for all files and tolerates malformed quoting. Desk exports each have their
own header, and a truncated file must be rejected entirely, so they are parsed with regular expressions. Every
quantifier is possessive: matching takes linear time and constant stack space, regardless of file or cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    bit_get,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_CELL = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_WELL_FORMED = rf"\A{BYTE_ORDER_MARK}?+{_CELL}(?:(?:,|\r?\n){_CELL})*+\z"
_EMPTY_FILE = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+\z"

# Both patterns assume well-formed CSV. The second captures a comma-terminated cell without its enclosing quotes.
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'
_CELL_BODY = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'


def csv_error(content: Column) -> Column:
    """Return an error code if the file cannot be parsed, otherwise null."""
    quote_count = length(content) - length(replace(content, lit('"')))
    syntax_error = when(bit_get(quote_count, lit(0)) == 1, "unclosed_quote").otherwise(
        "malformed_cell"
    )
    return (
        when(content.isNull(), "no_content")
        .when(content.rlike(_EMPTY_FILE), "no_record")
        .when(~content.rlike(_WELL_FORMED), syntax_error)
    )


def csv_records(content: Column) -> Column:
    """Split a file into records, skipping empty lines. Return null if any part of the file is malformed."""
    return when(
        content.rlike(_WELL_FORMED),
        regexp_extract_all(_strip_bom(content), lit(_RECORD), 0),
    )


def csv_headers(content: Column) -> Column:
    """Return the cells of the first record. The file must have no ``csv_error``."""
    return csv_cells(regexp_extract(_strip_bom(content), _RECORD, 0))


def csv_cells(record: Column) -> Column:
    """Split a record from ``csv_records`` into unquoted cells. Empty cells become null."""
    return transform(
        _cell_bodies(record),
        lambda body: when(body != "", replace(body, lit('""'), lit('"'))),
    )


def csv_width(record: Column) -> Column:
    """Count the cells in a record from ``csv_records``."""
    return array_size(_cell_bodies(record))


def _cell_bodies(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_CELL_BODY), 1)


def _strip_bom(content: Column) -> Column:
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
