"""Streaming jobs that track each case's current status and raise alerts for overdue cases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from casemill.functions.identifiers import fingerprint
from casemill.functions.measures import is_resolved
from casemill.operators.cleaning import clean_columns
from casemill.operators.merging import has_case_key
from casemill.schema import CASE_KEY
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse
from casemill.streaming.batches import batch_writer, cached, upsert_writer

TRACKED_COLUMNS = (*CASE_KEY, "status", "resolution_date")

RESOLUTION_SLA = timedelta(hours=72)

# State tables: the maximum event time seen so far, and the pending cases whose deadline has not passed.
ENTRY_CLOCK = "entry_clock"
WATCHED_CASES = "watched_cases"


def case_statuses(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "case_statuses", CASE_KEY)


def keep_case_statuses(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each case's entry count and latest entry. Older entries that arrive late only affect the count."""
    latest = F.max(struct("entered_at", "row_id", "status", "resolution_date"))
    cases = (
        _extract_case_entries(rows)
        .groupBy(*CASE_KEY)
        .agg(count("*").alias("entries"), latest.alias("latest"))
    )
    statuses = cases.select(
        *CASE_KEY, "entries", "latest.row_id", "latest.status", "latest.resolution_date"
    )
    return upsert_writer(statuses, case_statuses(warehouse))


def overdue_alerts(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "overdue_alerts", ["case"])


def keep_overdue_alerts(
    rows: DataFrame, warehouse: Warehouse, time_to_resolve: timedelta = RESOLUTION_SLA
) -> DataStreamWriter:
    """Maintain an alert for each case not marked resolved within ``time_to_resolve`` of its first entry.

    Deadlines are compared with the maximum event time seen. Cases that are not yet due are stored in a watch list,
    so they trigger an alert when their deadline passes even if they receive no more rows. Each micro-batch evaluates
    only the watch list and the cases it updates, and retracts alerts invalidated by late-arriving rows.
    """
    sla_micros = time_to_resolve // timedelta(microseconds=1)
    cases = (
        _extract_case_entries(rows.dropna(subset=["entered_at"]))
        .groupBy(fingerprint(*CASE_KEY).alias("case"), "number")
        .agg(
            F.min("row_id").alias("first_row_id"),
            timestamp_micros(unix_micros(F.min("entered_at")) + sla_micros).alias(
                "deadline"
            ),
            F.min(when(is_resolved(), col("entered_at"))).alias("resolved_at"),
            F.max("entered_at").alias("last_entry"),
        )
    )

    def write_batch(batch: DataFrame, target: Warehouse, tag: str) -> None:
        with cached(batch) as updated_cases:
            _update_alerts(updated_cases, target, tag)

    return batch_writer(cases, warehouse, WATCHED_CASES, write_batch, "update")


def _update_alerts(updated_cases: DataFrame, warehouse: Warehouse, tag: str) -> None:
    warehouse.write(
        ENTRY_CLOCK, _advance_entry_clock(updated_cases, warehouse), "replace", tag
    )
    candidates = updated_cases.drop("last_entry")
    if warehouse.exists(WATCHED_CASES):
        candidates = candidates.unionByName(
            warehouse.read(WATCHED_CASES).join(updated_cases, "case", "anti")
        )
    is_due = col("deadline") < warehouse.read(ENTRY_CLOCK).scalar()
    met_sla = (col("resolved_at") <= col("deadline")).eqNullSafe(True)
    # Overwrite the watch list last, so that a replay of this batch reads the same list as the first attempt.
    overdue_alerts(warehouse).upsert(
        candidates.filter(is_due).withColumn("in_time", met_sla), tag, remove="in_time"
    )
    warehouse.write(
        WATCHED_CASES, candidates.filter(~is_due & ~met_sla), "replace", tag
    )


def _extract_case_entries(rows: DataFrame) -> DataFrame:
    entries = clean_columns(rows.select("row_id", "entered_at", *TRACKED_COLUMNS))
    return entries.filter(has_case_key())


def _advance_entry_clock(updated_cases: DataFrame, warehouse: Warehouse) -> DataFrame:
    event_times = updated_cases.select("last_entry")
    if warehouse.exists(ENTRY_CLOCK):
        event_times = event_times.union(warehouse.read(ENTRY_CLOCK))
    return event_times.agg(F.max("last_entry").alias("last_entry"))
