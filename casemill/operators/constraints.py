"""Check and enforce the model's not-null, primary key and foreign key constraints, and repair violations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from casemill.errors import IntegrityError
from casemill.functions.identifiers import fallback_id
from casemill.functions.measures import sum_or_zero
from casemill.schema import UNKNOWN

REQUIRED_COLUMNS = {
    "customers": ("customer_id", "number", "name"),
    "complaints": ("customer_id", "number", "log_date"),
}


def repair_customer_nulls(customers: DataFrame) -> DataFrame:
    """Drop customers with a null phone number, and fill null names with Unknown."""
    return customers.dropna(subset=["number"]).fillna({"name": UNKNOWN})


def repair_complaint_nulls(complaints: DataFrame, run_date: date) -> DataFrame:
    """Drop complaints with a null phone number, and default a null ``log_date`` to ``run_date``."""
    return complaints.dropna(subset=["number"]).withColumn(
        "log_date", coalesce("log_date", lit(run_date))
    )


def fill_customer_ids(customers: DataFrame, row_key: str) -> DataFrame:
    """Generate a fallback id for each row with a null ``customer_id``."""
    return customers.withColumn(
        "customer_id", coalesce("customer_id", fallback_id(row_key, "number", "name"))
    )


def null_count_exprs(table: str) -> list[Column]:
    """Return null-count aggregates for the required columns of ``customers`` or ``complaints``."""
    return [
        count_if(isnull(column)).alias(f"{table}_without_{column}")
        for column in REQUIRED_COLUMNS[table]
    ]


def count_constraint_violations(
    customers: DataFrame, complaints: DataFrame | None = None
) -> DataFrame:
    """Return one row per check with its violation count. If ``complaints`` is omitted, only customers are checked.

    Each table is scanned once and pre-aggregated by customer id before the join, so customers with many
    complaints do not cause skew.
    """
    tables = (
        {"customers": customers}
        if complaints is None
        else {"customers": customers, "complaints": complaints}
    )
    checks = [
        _build_check_result("not_null", table, column, col(f"{table}_without_{column}"))
        for table in tables
        for column in REQUIRED_COLUMNS[table]
    ]
    has_id = col("customer_id").isNotNull()
    checks.append(
        _build_check_result(
            "primary_key",
            "customers",
            "customer_id",
            when(has_id, col("customers") - 1),
        )
    )
    counts_by_id = _count_by_customer_id(customers, "customers")
    if complaints is not None:
        counts_by_id = counts_by_id.join(
            _count_by_customer_id(complaints, "complaints"), "customer_id", "full"
        )
        orphan_count = when(has_id & isnull("customers"), col("complaints"))
        checks.append(
            _build_check_result(
                "foreign_key", "complaints", "customer_id", orphan_count
            )
        )
    return counts_by_id.agg(array(*checks).alias("checks")).select(inline("checks"))


def enforce_constraints(
    customers: DataFrame, complaints: DataFrame | None = None
) -> None:
    """Raise ``IntegrityError`` if ``count_constraint_violations`` finds violations, naming each table and column."""
    failures = (
        count_constraint_violations(customers, complaints)
        .filter("violations > 0")
        .collect()
    )
    if failures:
        messages = (
            f"{row.table_name}.{row.column_name} ({row.check_name}, {row.violations} rows)"
            for row in failures
        )
        raise IntegrityError(f"The model breaks its constraints: {'; '.join(messages)}")


def _count_by_customer_id(df: DataFrame, table: str) -> DataFrame:
    return df.groupBy("customer_id").agg(
        count("*").alias(table), *null_count_exprs(table)
    )


def _build_check_result(
    check_name: str, table: str, column: str, violations: Column
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        sum_or_zero(violations).alias("violations"),
    )
