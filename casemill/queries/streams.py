"""Queries that backfill each streaming job from a stored table, restarting it midway, and return its output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casemill.plans.modelling import write_phone_lookup
from casemill.plans.staging import STAGED_CASES
from casemill.queries import inputs
from casemill.schema import (
    CASE_COLUMNS,
    CASE_ROWS_SCHEMA,
    COMPLAINT_RECORDS_SCHEMA,
    SHEET_FILES_SCHEMA,
)
from casemill.sources.warehouse import Warehouse
from casemill.streaming import cases, figures, intake, sessions
from casemill.streaming.replay import StreamJob, replay


def stream_sheet_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sheet files through the inbox and return the raw table."""
    target = Warehouse.fresh(spark, "stream")
    replay(
        inputs.sheet_files(spark, data_dir),
        SHEET_FILES_SCHEMA,
        "file_id",
        intake.load_sheet_inbox,
        target,
    )
    return target.read(intake.RAW_CASES)


def stream_clean_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the stream of case rows and return the staging table."""
    return _replay_case_rows(
        spark, data_dir, intake.stage_new_cases, CASE_COLUMNS
    ).read(STAGED_CASES)


def stream_link_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream of case rows with client profiles and customer ids, and return the linked cases."""
    target = Warehouse.fresh(spark, "stream")
    write_phone_lookup(inputs.clients(spark, data_dir), target)
    replay(
        inputs.case_rows(spark, data_dir),
        CASE_ROWS_SCHEMA,
        "row_id",
        intake.link_arriving_cases,
        target,
    )
    return target.read(intake.LINKED_CASES)


def stream_regional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored complaints and return the resulting regional metrics."""
    target = Warehouse.fresh(spark, "stream")
    columns = ("complaint_id", "customer_id", "region", "status", "turnaround_time")
    complaints = inputs.complaints(spark, data_dir).select(*columns)
    replay(
        complaints,
        COMPLAINT_RECORDS_SCHEMA,
        "complaint_id",
        figures.keep_regional_figures,
        target,
    )
    return figures.regional_figures(target).read()


def stream_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and missing or invalid phone numbers per channel in one-hour sliding windows."""
    target = _replay_case_rows(
        spark, data_dir, figures.keep_intake_windows, ["number", "complaint_source"]
    )
    return figures.intake_windows(target).read()


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each case from a stream of out-of-order entries."""
    target = _replay_case_rows(
        spark, data_dir, cases.keep_case_statuses, cases.TRACKED_COLUMNS
    )
    return cases.case_statuses(target).read()


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alerts for cases that were not marked as resolved within 72 hours."""
    target = _replay_case_rows(
        spark, data_dir, cases.keep_overdue_alerts, cases.TRACKED_COLUMNS
    )
    return (
        cases.overdue_alerts(target)
        .read()
        .select("first_row_id", "number", "deadline", "resolved_at")
    )


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of case rows by phone number and return the contact sessions."""
    target = _replay_case_rows(
        spark, data_dir, sessions.keep_contact_sessions, ["number"]
    )
    return sessions.contact_sessions(target).read()


def _replay_case_rows(
    spark: SparkSession, data_dir: str, job: StreamJob, columns: Sequence[str]
) -> Warehouse:
    target = Warehouse.fresh(spark, "stream")
    rows = inputs.case_rows(spark, data_dir).select(
        "row_id", "sheet", "entered_at", *columns
    )
    replay(rows, CASE_ROWS_SCHEMA, "row_id", job, target)
    return target
