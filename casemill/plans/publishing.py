"""Publish phase: create the report views and the materialized monthly summary, and run ad hoc SQL over them."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from casemill.errors import PublishError, SourceMissingError
from casemill.operators import reports
from casemill.operators.skew import can_broadcast, salt_bucket_count_sql
from casemill.plans.modelling import COMPLAINTS, CUSTOMERS
from casemill.plans.run_log import Counts
from casemill.schema import ROW_KEY_COLUMNS
from casemill.sources.database import Database
from casemill.sources.keyed_table import read_current_rows
from casemill.sources.warehouse import Warehouse, WriteMode

log = logging.getLogger(__name__)

MONTHLY_SUMMARY = "mv_monthly_complaint_summary"
VIEWS = (
    "vw_customer_overview",
    "vw_complaint_summary",
    "vw_regional_stats",
    "vw_complaint_status",
    "vw_monthly_trends",
)


def publish_reports(warehouse: Warehouse) -> Counts:
    """Create or replace the report views and the materialized summary over the catalog's customers and complaints.

    A failed report does not block the others. A ``PublishError`` listing every failure is raised at the end.
    """
    failures = {}
    statements = _build_report_statements(warehouse)
    for name, statement in statements.items():
        try:
            if name == MONTHLY_SUMMARY:
                warehouse.write(name, warehouse.spark.sql(statement))
                warehouse.expose(name)
            else:
                warehouse.catalog.put_view(name, statement)
        except (PySparkException, Py4JJavaError) as error:
            log.error("Could not publish %s: %s", name, error)
            failures[name] = error
    if failures:
        raise PublishError(f"Could not publish: {', '.join(failures)}") from next(
            iter(failures.values())
        )
    return {"reports": len(statements)}


def publish_model(warehouse: Warehouse) -> Counts:
    """Register the model tables in the catalog and publish their reports. Until then, SQL sees the previous model."""
    warehouse.expose(CUSTOMERS)
    warehouse.expose(COMPLAINTS)
    return publish_reports(warehouse)


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the last published model and the current version of all other tables in a new session."""
    tables = warehouse.tables()
    if not tables:
        raise SourceMissingError(f"There are no tables in {warehouse.folder.path}")
    if MONTHLY_SUMMARY in tables and MONTHLY_SUMMARY not in warehouse.catalog.names():
        # Without a metastore, the catalog does not persist across sessions.
        warehouse.restore_catalog()
        if COMPLAINTS in warehouse.catalog.names():
            statements = _build_report_statements(warehouse)
            for name in VIEWS:
                warehouse.catalog.put_view(name, statements[name])
    for table in set(tables) - {CUSTOMERS, COMPLAINTS, MONTHLY_SUMMARY}:
        read_current_rows(warehouse, table).createOrReplaceTempView(table)
    warehouse.catalog.use()


def count_report_rows(warehouse: Warehouse) -> DataFrame:
    """Return the name, kind and row count of each published report in the catalog."""

    def count_rows(name: str) -> DataFrame:
        kind = "table" if name == MONTHLY_SUMMARY else "view"
        labels = (lit(name).alias("report"), lit(kind).alias("kind"))
        return warehouse.catalog.read(name).agg(*labels, count("*").alias("row_count"))

    return reduce(DataFrame.union, map(count_rows, (*VIEWS, MONTHLY_SUMMARY)))


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a user's SQL statement, resolving unqualified names to this warehouse's tables and reports.

    Values for ``:name`` markers are bound as parameters, not interpolated. Spark errors propagate unchanged.
    """
    warehouse.catalog.use()
    return warehouse.spark.sql(statement, dict(parameters or {}))


def export_tables(
    warehouse: Warehouse,
    names: Sequence[str],
    database: Database,
    mode: WriteMode = "fail",
) -> None:
    """Export registered tables or reports to a database schema named after the namespace, creating it if needed."""
    register_warehouse(warehouse)
    tables = {name: warehouse.spark.table(name) for name in names}
    database.create_schema(warehouse.spark, warehouse.namespace)
    for name, rows in tables.items():
        database.write(f"{warehouse.namespace}.{name}", rows, mode)


def _build_report_statements(warehouse: Warehouse) -> dict[str, str]:
    """Build each report's SQL. The complaint view salts the current hot customer ids; a stale list only risks skew."""
    complaints = warehouse.catalog.read(COMPLAINTS)
    row_keys = [name for name in complaints.columns if name in ROW_KEY_COLUMNS]
    bucket_count_sql = (
        "1"
        if can_broadcast(warehouse.catalog.read(CUSTOMERS))
        else salt_bucket_count_sql(complaints, ["customer_id"])
    )
    templates = (
        reports.CUSTOMER_OVERVIEW,
        reports.complaint_summary_view_sql(row_keys, bucket_count_sql),
        reports.REGIONAL_STATS,
        reports.COMPLAINT_STATUS,
        reports.MONTHLY_TRENDS,
        reports.MONTHLY_SUMMARY,
    )
    tables = {
        name: warehouse.catalog.qualified(name) for name in (CUSTOMERS, COMPLAINTS)
    }
    return {
        name: sql.format(**tables)
        for name, sql in zip((*VIEWS, MONTHLY_SUMMARY), templates, strict=True)
    }
