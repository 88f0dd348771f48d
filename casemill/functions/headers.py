"""Standardization of free-text sheet headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    map_from_arrays,
    replace,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from casemill.functions.text import strip_space, title_case

# Maps abbreviated headers to their full names.
ABBREVIATIONS = {"tat": "turnaroundTime", "dob": "dateOfBirth"}


def standardize_headers(headers: Column) -> Column:
    """Convert a header array to lower camel case, e.g. ``NAME OF CC REP`` to ``nameOfCcRep``. Blanks become null."""
    full_names = map_from_arrays(
        lit(list(ABBREVIATIONS)), lit(list(ABBREVIATIONS.values()))
    )
    names = transform(transform(headers, strip_space), _lower_camel_case)
    return transform(
        names,
        lambda name: coalesce(try_element_at(full_names, name), when(name != "", name)),
    )


def standard_name_of(column: str) -> str:
    """Return the standardized source header for a model column, e.g. ``logDate`` for ``log_date``."""
    return column[0] + column.title().replace("_", "")[1:]


def _lower_camel_case(words: Column) -> Column:
    first_word = substring_index(words, " ", 1)
    remainder = substr(words, length(first_word) + 1)
    return concat(lower(first_word), replace(title_case(remainder), lit(" ")))
