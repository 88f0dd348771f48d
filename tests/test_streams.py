"""Tests for the streaming jobs, restarted after each input file. All phone numbers are synthetic test data."""

from datetime import UTC, datetime, timedelta
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from casemill.errors import SourceMissingError
from casemill.plans.modelling import write_phone_lookup
from casemill.plans.publishing import register_warehouse, run_sql
from casemill.session import STATE_STORE_SETTINGS
from casemill.sources.files import Folder
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse
from casemill.streaming import cases, figures, intake, sessions
from casemill.streaming.replay import read_parquet_stream
from tests.support import SCHEMAS, make_arrow_table, assert_tables_equal, make_df, rows

PHONE = "+233600000001"


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_case_row(row_id: int, hours: float | None, **overrides) -> dict:
    entered_at = None if hours is None else make_timestamp(hours)
    metadata = {"row_id": row_id, "sheet": "March", "entered_at": entered_at}
    return {**metadata, "number": PHONE, "log_date": "3/1/2025", **overrides}


def current(table: KeyedTable) -> DataFrame:
    """Return the current rows of a keyed table, asserting that SQL in a new session returns the same rows."""
    root = table.warehouse.folder.path.rpartition("/")[0]
    reopened_warehouse = Warehouse(table.warehouse.spark.newSession(), root)
    register_warehouse(reopened_warehouse)
    assert_tables_equal(
        run_sql(reopened_warehouse, f"SELECT * FROM {table.name}"), table.read()
    )
    return table.read()


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Write one file to the inbox and run a job on it, optionally injecting one failure right after a table write."""
    inbox, file_counter = tmp_path / "inbox", count()
    inbox.mkdir()

    def run_job(job, table: str) -> None:
        stream_df = read_parquet_stream(
            spark, str(inbox), SCHEMAS[table], files_per_batch=1
        )
        job(stream_df, warehouse).trigger(availableNow=True).start().awaitTermination()

    def ingest_file(
        job, *records, table: str = "case_rows", failing_after: str | None = None
    ) -> None:
        pq.write_table(
            make_arrow_table(table, records), inbox / f"{next(file_counter)}.parquet"
        )
        original_write = Warehouse.write

        def write_and_fail(self, name, *args, **kwargs):
            result = original_write(self, name, *args, **kwargs)
            if name == failing_after:
                raise InterruptedError("the job was killed")
            return result

        if failing_after:
            with monkeypatch.context() as patcher, pytest.raises(
                StreamingQueryException, match="killed"
            ):
                patcher.setattr(Warehouse, "write", write_and_fail)
                run_job(job, table)
        run_job(job, table)

    return ingest_file


def test_inbox_loads_each_file_once_and_quarantines_malformed_files(warehouse, deliver):
    job = intake.load_sheet_inbox
    valid_csv = "NAME\nAma"
    truncated_csv = 'NAME\n"Am'
    deliver(
        job,
        (1, "desk", "May", valid_csv),
        (2, "desk", "May", truncated_csv),
        table="sheet_files",
        failing_after="raw_cases",
    )
    deliver(
        job,
        (3, "desk", "June", valid_csv),
        (4, "desk", "Unresolved", valid_csv),
        table="sheet_files",
    )
    assert rows(warehouse.read("raw_cases"), "file_id", "name") == [
        (1, "Ama"),
        (3, "Ama"),
    ]
    assert rows(warehouse.read("rejected_files"), "file_id", "reason") == [
        (2, "unclosed_quote")
    ]


def test_job_raises_when_existing_table_has_no_checkpoint(spark, warehouse, deliver):
    warehouse.write("staged_cases", spark.range(1), "append", "staged_cases.0")
    with pytest.raises(SourceMissingError, match="_streams/staged_cases"):
        deliver(intake.stage_new_cases, make_case_row(1, 0))


def test_deduplicates_across_batches_and_failures(warehouse, deliver):
    deliver(
        intake.stage_new_cases,
        make_case_row(1, 5000, name="ama"),
        failing_after="staged_cases",
    )
    deliver(
        intake.stage_new_cases,
        make_case_row(2, 0, name=" AMA"),
        make_case_row(3, None, name="Yaw"),
        make_case_row(4, 1, name="yaw"),
    )
    assert rows(warehouse.read("staged_cases"), "name") == [("Ama",), ("Yaw",)]


def test_new_cases_are_shuffled_once_after_map_side_deduplication(
    spark, settings, warehouse, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    hot_key_rows = [
        make_case_row(row_id, 0, name=("ama", " AMA")[row_id % 2])
        for row_id in range(3000)
    ]
    edge_case_rows = [
        make_case_row(1, None, comment=""),
        make_case_row(1, None),
        {"row_id": None, "sheet": "March"},
    ]
    (inbox := tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("case_rows", hot_key_rows + edge_case_rows * 2),
        inbox / "0.parquet",
    )
    stream_df = read_parquet_stream(
        spark, str(inbox), SCHEMAS["case_rows"], files_per_batch=1
    )
    query = (
        intake.stage_new_cases(stream_df, warehouse).trigger(availableNow=True).start()
    )
    query.awaitTermination()

    staged_rows = rows(warehouse.read("staged_cases"), "number", "name", "comment")
    assert staged_rows == [
        (None, "Unknown", None),
        (PHONE, "Ama", None),
        (PHONE, "Unknown", None),
        (PHONE, "Unknown", ""),
    ]
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert (node.toString().count("Exchange"), node.toString().count("FileScan")) == (
        1,
        1,
    )
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 3 + len(
        edge_case_rows
    )


def test_customer_id_is_stable_across_batches_and_failures(spark, warehouse, deliver):
    write_phone_lookup(
        make_df(spark, "client_profiles", [("P1", PHONE, "+233600000002")]), warehouse
    )
    deliver(
        intake.link_arriving_cases,
        make_case_row(1, 0),
        make_case_row(2, 0, number="n/a"),
        failing_after=intake.LINKED_CASES,
    )
    deliver(
        intake.link_arriving_cases,
        make_case_row(3, 0, number="0600000002"),
        make_case_row(4, 0, number="0600000003"),
    )
    linked_df = warehouse.read(intake.LINKED_CASES)
    assert rows(linked_df, "row_id", "identity_key") == [
        (1, "P1"),
        (3, "P1"),
        (4, "number:+233600000003"),
    ]
    customers = rows(
        current(intake.linked_customers(warehouse)), "identity_key", "customer_id"
    )
    assert customers == sorted(set(rows(linked_df, "identity_key", "customer_id")))
    assert rows(warehouse.read(intake.UNLINKED_CASES), "row_id", "number") == [
        (2, "n/a")
    ]


def test_counts_distinct_customers_per_region(warehouse, deliver):
    def make_complaint(
        complaint_id: int,
        region: str,
        customer_id: str | None,
        status: str | None = None,
    ) -> dict:
        return {
            "complaint_id": complaint_id,
            "region": region,
            "customer_id": customer_id,
            "status": status,
        }

    job = figures.keep_regional_figures
    table = "complaint_records"
    deliver(
        job,
        make_complaint(1, "Oti", "A", "Resolved"),
        table=table,
        failing_after="regional_figures",
    )
    deliver(
        job,
        make_complaint(2, "Oti", "A"),
        make_complaint(3, "Oti", None),
        make_complaint(4, "Volta", "A"),
        table=table,
    )
    regional_metrics = rows(current(figures.regional_figures(warehouse)))
    assert regional_metrics == [
        ("Oti", 3, 1, None, 1, 33.33),
        ("Volta", 1, 1, None, 0, 0),
    ]


def test_late_event_updates_window_aggregates(warehouse, deliver):
    deliver(figures.keep_intake_windows, make_case_row(1, 1), make_case_row(2, 900))
    deliver(
        figures.keep_intake_windows,
        make_case_row(3, 0.25, number="12"),
        make_case_row(4, None),
    )
    windows = rows(
        current(figures.intake_windows(warehouse)),
        "window_start",
        "entries",
        "without_number",
    )
    assert len(windows) == 11
    assert windows[2:5] == [
        (make_timestamp(0), 1, 1),
        (make_timestamp(0.25), 2, 1),
        (make_timestamp(0.5), 1, 0),
    ]


def test_out_of_order_event_does_not_overwrite_newer_status(warehouse, deliver):
    deliver(
        cases.keep_case_statuses,
        make_case_row(1, 9, status="resolved"),
        failing_after="case_statuses",
    )
    deliver(
        cases.keep_case_statuses,
        make_case_row(2, 1, status="open"),
        make_case_row(3, None, status="open"),
    )
    assert rows(
        current(cases.case_statuses(warehouse)), "entries", "row_id", "status"
    ) == [(3, 1, "Resolved")]


def test_late_event_merges_two_existing_sessions(warehouse, deliver):
    def read_sessions() -> list[tuple]:
        return rows(
            current(sessions.contact_sessions(warehouse)),
            "first_entry",
            "last_entry",
            "entries",
        )

    deliver(
        sessions.keep_contact_sessions,
        make_case_row(1, 1),
        make_case_row(2, 2),
        make_case_row(3, 2.51),
    )
    assert len(read_sessions()) == 3
    deliver(
        sessions.keep_contact_sessions,
        make_case_row(4, 1.5),
        make_case_row(5, 1),
        failing_after="contact_sessions",
    )
    assert read_sessions() == [
        (make_timestamp(1), make_timestamp(2), 4),
        (make_timestamp(2.51), make_timestamp(2.51), 1),
    ]
    deliver(sessions.keep_contact_sessions, make_case_row(6, 2.5))
    deliver(sessions.keep_contact_sessions, make_case_row(7, 0.5))
    assert read_sessions() == [(make_timestamp(0.5), make_timestamp(2.51), 7)]


@pytest.mark.parametrize("failing_after", ["overdue_alerts", cases.WATCHED_CASES])
def test_alerts_fire_on_event_time_and_are_retracted_by_late_events(
    warehouse, deliver, failing_after
):
    def read_alerts() -> list[tuple]:
        return rows(
            current(cases.overdue_alerts(warehouse)),
            "first_row_id",
            "deadline",
            "resolved_at",
        )

    deliver(
        cases.keep_overdue_alerts,
        make_case_row(1, 0, subject="a"),
        make_case_row(2, 1, subject="b"),
        make_case_row(3, 72, subject="c"),
    )
    assert read_alerts() == []
    deliver(
        cases.keep_overdue_alerts,
        make_case_row(4, 80, subject="b", status="Resolved"),
        failing_after=failing_after,
    )
    assert read_alerts() == [
        (1, make_timestamp(72), None),
        (2, make_timestamp(73), make_timestamp(80)),
    ]
    deliver(
        cases.keep_overdue_alerts,
        make_case_row(5, 72, subject="a", status="Resolved"),
        make_case_row(6, 2, subject="c"),
    )
    assert read_alerts() == [
        (2, make_timestamp(73), make_timestamp(80)),
        (3, make_timestamp(74), None),
    ]


def test_warehouse_reset_clears_streaming_state(spark, warehouse, tmp_path):
    for inbox, names in (("before", ["Ama"]), ("after", ["Ama", "Yaw"])):
        warehouse.reset()
        input_df = make_df(
            spark,
            "case_rows",
            [make_case_row(row_id, 0, name=name) for row_id, name in enumerate(names)],
        )
        input_df.coalesce(1).write.parquet(str(tmp_path / inbox))
        stream_df = read_parquet_stream(
            spark, str(tmp_path / inbox), SCHEMAS["case_rows"], files_per_batch=1
        )
        intake.stage_new_cases(stream_df, warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert rows(warehouse.read("staged_cases"), "name") == [("Ama",), ("Yaw",)]


def test_multi_batch_run_uses_rocksdb_and_lists_table_files_only_at_startup(
    spark, tmp_path
):
    default_session = spark.newSession()
    for config_key in STATE_STORE_SETTINGS:
        default_session.conf.unset(config_key)
    (tmp_path / "inbox").mkdir()
    for i in range(3):
        pq.write_table(
            make_arrow_table("case_rows", [make_case_row(i, i)]),
            tmp_path / "inbox" / f"{i}.parquet",
        )
    stream_df = read_parquet_stream(
        default_session,
        str(tmp_path / "inbox"),
        SCHEMAS["case_rows"],
        files_per_batch=1,
    )
    writer = cases.keep_case_statuses(
        stream_df, Warehouse(default_session, str(tmp_path / "warehouse"))
    )
    with patch.object(Folder, "find") as mock_find, patch.object(
        Folder, "exists"
    ) as mock_exists:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    assert (
        query.lastProgress.batchId,
        mock_find.call_count,
        mock_exists.call_count,
    ) == (2, 0, 0)
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
