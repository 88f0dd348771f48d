"""Data quality checks: profile the raw sheets, audit cleaning changes, and report rejected rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    struct,
    when,
)

from casemill.functions.identifiers import fingerprint
from casemill.functions.measures import is_resolved, sum_or_zero
from casemill.functions.phones import format_phone
from casemill.functions.text import strip_space
from casemill.operators.cleaning import (
    clean_columns,
    clean_for_comparison,
    content_columns,
)
from casemill.operators.merging import has_case_key
from casemill.operators.sheets import is_excluded
from casemill.operators.skew import join_lookup
from casemill.operators.turnaround import repair_turnaround
from casemill.schema import CASE_KEY, EXCLUDED_SHEETS, UNKNOWN, UNRESOLVED_SHEET
from casemill.sources.scratch import materialize


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length for each sheet and raw column."""
    cells = raw_df.unpivot("sheet", content_columns(raw_df), "column_name", "value")
    value, frequency = col("value"), col("count")
    return (
        cells.groupBy("sheet", "column_name", "value")
        .count()
        .groupBy("sheet", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(when(value.isNull(), frequency)).alias("null_count"),
            sum_or_zero(when(strip_space(value) == "", frequency)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def build_sheet_scorecard(raw_df: DataFrame) -> DataFrame:
    """Compute each sheet's fraction of rows with a valid phone, region, name, date and turnaround after cleaning."""
    checks = {
        "phone_rate": col("number").isNotNull(),
        "region_rate": col("region") != UNKNOWN,
        "name_rate": col("name") != UNKNOWN,
        "log_date_rate": col("log_date").isNotNull(),
        "turnaround_rate": col("turnaround_time") >= 0,
    }
    checks["complete_rate"] = reduce(operator.and_, checks.values())
    rates = (
        (count_if(is_valid) / count("*")).alias(name)
        for name, is_valid in checks.items()
    )
    return (
        repair_turnaround(clean_columns(raw_df))
        .groupBy("sheet")
        .agg(count("*").alias("row_count"), *rates)
    )


def build_audit_trail(raw_df: DataFrame) -> DataFrame:
    """Return every cell changed by cleaning or turnaround repair, with its old and new values as strings."""
    columns = content_columns(raw_df)
    cleaned = repair_turnaround(
        clean_columns(raw_df.withColumn("typed", struct(*columns)))
    )
    value_pairs = (
        struct(
            col("typed")[name].alias("old_value"),
            col(name).cast("string").alias("new_value"),
        ).alias(name)
        for name in columns
    )
    cells = cleaned.select("row_id", *value_pairs).unpivot(
        "row_id", columns, "column_name", "cell"
    )
    return cells.select("row_id", "column_name", "cell.*").filter(
        "old_value IS DISTINCT FROM new_value"
    )


def find_duplicate_cases(
    raw_df: DataFrame, excluded_sheets: Sequence[str] = EXCLUDED_SHEETS
) -> DataFrame:
    """Return one row per duplicated case, with its number of copies, sheets and distinct raw variants."""
    hashed = raw_df.filter(~is_excluded(excluded_sheets)).withColumn(
        "typed", fingerprint(*content_columns(raw_df))
    )
    cases = clean_for_comparison(hashed, keep=["typed"])
    groups = cases.groupBy(col("rest").alias("case")).agg(
        F.min("row_id").alias("kept_row_id"),
        F.max("row_id").alias("last_row_id"),
        count("*").alias("copies"),
        count_distinct("sheet").alias("sheet_count"),
        count_distinct("typed").alias("raw_forms"),
    )
    return groups.filter("copies > 1").drop("case")


def find_rejected_cases(
    raw_df: DataFrame, excluded_sheets: Sequence[str] = EXCLUDED_SHEETS
) -> DataFrame:
    """Return raw rows that do not become complaints, with a ``reason`` and, for duplicates, the ``kept_row_id``."""
    cases = clean_for_comparison(raw_df.filter(~is_excluded(excluded_sheets)))
    entries = materialize(cases.select("row_id", col("rest").alias("case")))
    groups = entries.groupBy("case").agg(
        F.min("row_id").alias("kept_row_id"), count("*").alias("copies")
    )
    all_copies = join_lookup(
        entries, groups.filter("copies > 1"), ["case"], ["row_id"], "inner"
    )
    duplicates = all_copies.filter("row_id > kept_row_id").select(
        "row_id", "kept_row_id"
    )
    number = col("number")
    reason = (
        when(is_excluded(excluded_sheets), "excluded_sheet")
        .when(col("kept_row_id").isNotNull(), "duplicate")
        .when(number.isNull() | ~number.rlike("[0-9]"), "no_phone")
        .when(format_phone(number).isNull(), "bad_phone")
    )
    return (
        raw_df.join(duplicates, "row_id", "left")
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
    )


def reconcile_unresolved(
    raw_df: DataFrame, unresolved_sheet: str = UNRESOLVED_SHEET
) -> DataFrame:
    """Reconcile each row of the unresolved cases sheet against the monthly sheets.

    ``state`` is ``unmatchable`` if the row has no phone number or date, ``missing`` if no other sheet has the case,
    ``resolved`` if any other sheet marks it resolved, and ``open`` otherwise.
    """
    entries = materialize(
        clean_columns(raw_df.select("row_id", "sheet", "status", *CASE_KEY)).select(
            "row_id",
            (col("sheet") == unresolved_sheet).alias("is_listed"),
            when(has_case_key(), fingerprint(*CASE_KEY)).alias("case"),
            is_resolved().alias("is_resolved"),
        )
    )
    monthly_cases = (
        entries.filter(~col("is_listed") & col("case").isNotNull())
        .groupBy("case")
        .agg(
            count("*").alias("monthly_rows"),
            F.max("row_id").alias("last_row_id"),
            bool_or("is_resolved").alias("is_resolved"),
        )
    )
    joined = join_lookup(
        entries.filter("is_listed").select("row_id", "case"),
        monthly_cases,
        ["case"],
        ["row_id"],
    )
    state = (
        when(isnull("case"), "unmatchable")
        .when(isnull("monthly_rows"), "missing")
        .when(col("is_resolved"), "resolved")
        .otherwise("open")
    )
    return joined.select(
        "row_id", state.alias("state"), "monthly_rows", "last_row_id"
    ).fillna({"monthly_rows": 0})
