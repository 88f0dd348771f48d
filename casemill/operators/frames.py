"""Standardize and union sheets that another reader has loaded as DataFrames, with headers as column names."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casemill.errors import ColumnError, NoSheetsError
from casemill.functions.cells import cell_to_text
from casemill.functions.headers import ABBREVIATIONS
from casemill.schema import EXCLUDED_SHEETS


def column_name(header: str) -> str:
    """Map a header to its standard column name, e.g. ``Log Date`` to ``log_date``, ``TAT`` to ``turnaround_time``."""
    name = "_".join(header.lower().split())
    return re.sub(
        "[A-Z]", lambda match: f"_{match[0].lower()}", ABBREVIATIONS.get(name, name)
    )


def standardize_columns(sheet: DataFrame) -> DataFrame:
    """Standardize column names and convert all values to strings. Raises ``ColumnError`` if names collide."""
    names = [column_name(header) for header in sheet.columns]
    name_counts = Counter(names)
    colliding_headers = [
        header
        for header, name in zip(sheet.columns, names, strict=True)
        if name_counts[name] > 1
    ]
    if colliding_headers:
        raise ColumnError(
            f"These headers have the same standard name: {colliding_headers}"
        )
    indexed = sheet.toDF(*(f"cell{i}" for i in range(len(names))))
    return indexed.select(
        *(cell_to_text(col(field.name), field.dataType) for field in indexed.schema)
    ).toDF(*names)


def union_sheets(
    sheets: Mapping[str, DataFrame], excluded_sheets: Sequence[str] = EXCLUDED_SHEETS
) -> DataFrame:
    """Union all non-excluded sheets by column name, filling missing columns with null and adding a ``sheet`` column.

    Values are converted to strings first, because a column that is numeric in one sheet is often text in another.
    """
    dfs = [
        standardize_columns(sheet).withColumn("sheet", lit(name))
        for name, sheet in sheets.items()
        if name not in excluded_sheets
    ]
    if not dfs:
        raise NoSheetsError("There are no sheets to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
