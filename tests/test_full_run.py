"""End-to-end tests for the full run, its restarts and its CLI. The callers and the truncated file are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from casemill import cli
from casemill.errors import (
    ColumnError,
    IntegrityError,
    NoSheetsError,
    PublishError,
    RunSupersededError,
    RunSettingsError,
    SourceMissingError,
)
from casemill.plans import full_run as job
from casemill.plans import publishing
from casemill.plans.run_log import Run
from casemill.sources.warehouse import Warehouse
from tests.support import make_df, rows, write_tables

HEADER = "NUMBER,Name,Log Date,REGION,STATUS\n"
SHEETS = [
    (
        1,
        "desk",
        "May",
        HEADER
        + "0600000001,ama,2025-05-01,volta,resolved\n0600000002,A. Kofi,,oti,open\nn/a,Yaw",
    ),
    (
        2,
        "desk",
        "June",
        HEADER
        + "600000001,AMA,5/1/2025,Volta Reg,Resolved\n0600000003,,2025-06-02,volta,open",
    ),
    (3, "desk", "Unresolved", HEADER + "0600000004,Esi"),
    (4, "desk", "July", HEADER + '0600000005,"Cut of'),
]
CLIENTS = [("P1", "+233600000001", "+233600000002")]
EXPECTED_OVERVIEW = [
    (None, "Unknown", "+233600000003", 1, date(2025, 6, 2)),
    ("P1", "Ama", "+233600000001", 2, date(2026, 1, 1)),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", sheet_files=SHEETS, client_profiles=CLIENTS)


@pytest.fixture
def start(spark, warehouse, data_dir, tmp_path):
    """Return a function that starts the job from paths alone, simulating a new process."""

    def start_job(source: str = f"{data_dir}/sheet_files.parquet", **options) -> Run:
        clients = spark.read.parquet(f"{data_dir}/client_profiles.parquet")
        target = Warehouse(spark, str(tmp_path / "warehouse"))
        return job.full_run(
            source, clients, target, run_date=date(2026, 1, 1), **options
        )

    return start_job


def collect_overview(spark) -> list[tuple]:
    overview_df = spark.table("support.vw_customer_overview")
    return rows(
        overview_df,
        "profile_id",
        "name",
        "number",
        "total_complaints",
        "last_complaint_date",
    )


def writes(warehouse) -> dict:
    return {table: warehouse.current_writes(table) for table in warehouse.tables()}


def test_run_publishes_model_and_reconciles_row_counts(spark, warehouse, start):
    run = start(run_id="first")
    assert collect_overview(spark) == EXPECTED_OVERVIEW
    assert rows(warehouse.read("rejected_files"), "file_id", "reason") == [
        (4, "unclosed_quote")
    ]
    assert rows(run.entries().filter("seconds > 0"), "phase") == sorted(
        (phase,) for phase in job.PHASES
    )
    assert dict(rows(job.audit_run(run), "metric", "total")) == {
        "files": 4,
        "files_rejected": 1,
        "rows_merged": 5,
        "duplicates_removed": 1,
        "rows_staged": 4,
        "customer_rows": 4,
        "customer_rows_with_profile": 2,
        "rows_without_number": 1,
        "customers": 2,
        "complaints": 3,
    }

    first_run_writes = writes(warehouse)
    warehouse.catalog.clear()
    job.audit_run(start(run_id="first"))
    assert writes(warehouse) == first_run_writes
    assert collect_overview(spark) == EXPECTED_OVERVIEW

    customer_ids = set(rows(spark.table("support.customers"), "customer_id"))
    start(run_id="second", excluded_sheets=[])
    assert set(rows(spark.table("support.customers"), "customer_id")) > customer_ids
    assert spark.table("support.vw_complaint_summary").count() == 4
    with pytest.raises(RunSupersededError):
        start(run_id="first")


def test_run_resumes_after_failure_at_each_write(spark, warehouse, start, monkeypatch):
    original_write = Warehouse.write
    failed_writes = set()

    def fail_first_attempt(self, name, table, mode="replace", tag="", **options):
        if (name, tag) not in failed_writes:
            failed_writes.add((name, tag))
            self.folder.touch(
                f"{name}/{self.next_serial(name):08d}-{mode}-{tag}/half-written.parquet"
            )
            raise InterruptedError
        return original_write(self, name, table, mode, tag, **options)

    monkeypatch.setattr(Warehouse, "write", fail_first_attempt)
    staged_writes = None
    while True:
        try:
            run = start(run_id="bumpy")
            break
        except InterruptedError:
            if Run(warehouse, "bumpy").has_finished("stage"):
                staged_writes = staged_writes or warehouse.current_writes(
                    "staged_cases"
                )

    assert {name for name, _ in failed_writes} == set(warehouse.tables())
    assert warehouse.current_writes("staged_cases") == staged_writes
    assert run.entries().count() == len(job.PHASES)
    assert collect_overview(spark) == EXPECTED_OVERVIEW
    assert spark.table("support.mv_monthly_complaint_summary").count() == 3


def test_resume_fails_if_settings_or_tables_changed(spark, warehouse, start, tmp_path):
    start(run_id="halted", last_phase="stage")
    with pytest.raises(RunSettingsError, match="source, excluded_sheets"):
        start(str(tmp_path / "elsewhere"), run_id="halted", excluded_sheets=[])
    # Simulate another run overwriting the table and crashing before writing its run log entry.
    warehouse.write("staged_cases", warehouse.read("staged_cases").limit(1))
    with pytest.raises(RunSupersededError, match="staged_cases"):
        start(run_id="halted")


def test_audit_fails_on_row_count_mismatch(warehouse):
    run = Run(warehouse)
    run.phase("integrate", lambda: dict.fromkeys(job.AUDIT_METRICS, 1))
    with pytest.raises(IntegrityError, match="merged 1 rows but accounts for 3"):
        job.audit_run(run)


def test_extra_columns_are_staged_by_name_when_enabled(warehouse, start, tmp_path):
    wide_csv = "NAME,Ticket No,ticketno,Profile Id,sheet,TICKET NO,\nama,a-1,b, p1 ,c,lost,lost\nAMA,A-1,B,p1,C\nama"
    sheets = [
        (1, "desk", "May", wide_csv),
        (2, "desk", "June", "name,Note\nama,\nama, "),
    ]
    source = (
        f"{write_tables(tmp_path / 'wide', sheet_files=sheets)}/sheet_files.parquet"
    )
    start(source, keep_extra_columns=True, last_phase="model")
    staged_df = warehouse.read("staged_cases")
    assert rows(staged_df, "file_id", "row_no", "extra") == [
        (
            1,
            1,
            [
                ("profileId", "p1"),
                ("sheet", "C"),
                ("ticketNo", "A-1"),
                ("ticketno", "B"),
            ],
        ),
        (1, 3, []),
        (2, 2, [("note", "")]),
    ]
    assert rows(staged_df.select("extra.ticketNo").dropna()) == [("A-1",)]


def test_constraint_violation_leaves_previous_model_published(
    spark, warehouse, start, monkeypatch
):
    start()
    monkeypatch.setattr(job, "repair_complaint_nulls", lambda complaints, _: complaints)
    with pytest.raises(IntegrityError, match="complaints.log_date"):
        start()
    assert collect_overview(spark) == EXPECTED_OVERVIEW
    warehouse.catalog.clear()
    publishing.register_warehouse(warehouse)
    assert collect_overview(spark) == EXPECTED_OVERVIEW


def test_missing_or_empty_source_fails_before_any_write(warehouse, start, tmp_path):
    with pytest.raises(SourceMissingError, match="nowhere"):
        start(str(tmp_path / "nowhere"))
    with pytest.raises(NoSheetsError):
        start(f"{write_tables(tmp_path / 'empty')}/sheet_files.parquet")
    with pytest.raises(NoSheetsError):
        start(str(tmp_path / "empty"), source_format="xlsx")
    with pytest.raises(ColumnError, match="not a table of sheets"):
        start(str(tmp_path / "empty" / "case_rows.parquet"))
    assert warehouse.tables() == []


def test_publish_lists_failed_reports_and_publishes_the_rest(spark, warehouse):
    warehouse.write("customers", make_df(spark, "customer_records", []))
    warehouse.write(
        "complaints", make_df(spark, "complaint_records", []).drop("status")
    )
    with pytest.raises(
        PublishError,
        match="vw_complaint_summary, vw_regional_stats, vw_complaint_status$",
    ):
        publishing.publish_model(warehouse)
    result_df = publishing.run_sql(
        warehouse, "SELECT :text, count(*) FROM vw_monthly_trends", {"text": "'"}
    )
    assert rows(result_df) == [("'", 0)]
    with pytest.raises(AnalysisException, match="no_such_column"):
        publishing.run_sql(warehouse, "SELECT no_such_column FROM customers")


def test_cli_loads_csv_exports_and_runs_sql(
    spark, warehouse, data_dir, tmp_path, capsys
):
    for file_id, _, sheet, content in SHEETS:
        (tmp_path / "exports" / f"desk{file_id}").mkdir(parents=True)
        (tmp_path / "exports" / f"desk{file_id}" / f"{sheet}.csv").write_text(content)
    target_args = ["--target", str(tmp_path / "warehouse")]
    source_args = ["--source", str(tmp_path / "exports"), "--format", "csv"]
    client_args = ["--clients", f"{data_dir}/client_profiles.parquet"]
    assert (
        cli.main(
            [
                "run",
                *source_args,
                *client_args,
                *target_args,
                "--run-date",
                "2026-01-01",
            ]
        )
        == 0
    )
    assert "duplicates_removed" in capsys.readouterr().out
    assert collect_overview(spark) == EXPECTED_OVERVIEW

    warehouse.catalog.clear()
    assert (
        cli.main(
            [
                "sql",
                "SELECT * FROM vw_regional_stats",
                *target_args,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_rows = rows(
        spark.read.parquet(str(tmp_path / "out")), "region", "resolution_rate"
    )
    assert output_rows == [("Oti Region", 0), ("Volta Region", 50)]
    assert cli.main(["sql", "SELECT * FROM no_such_table", *target_args]) == 1


def test_cli_incrementally_updates_published_model(
    spark, warehouse, start, data_dir, tmp_path
):
    start()
    customer_ids = rows(spark.table("support.customers"), "customer_id")
    case = {
        "row_id": 1,
        "sheet": "July",
        "number": "0600000003",
        "name": "esi",
        "log_date": "2025-07-01",
    }
    cases_path = f"{write_tables(tmp_path / 'new', case_rows=[case, {'row_id': 2, 'sheet': 'July'}])}/case_rows.parquet"
    input_args = [
        "--cases",
        cases_path,
        "--clients",
        f"{data_dir}/client_profiles.parquet",
    ]
    assert (
        cli.main(["update", *input_args, "--target", str(tmp_path / "warehouse")]) == 0
    )
    assert collect_overview(spark) == [
        (None, "Esi", "+233600000003", 2, date(2025, 7, 1)),
        EXPECTED_OVERVIEW[1],
    ]
    assert rows(spark.table("support.customers"), "customer_id") == customer_ids
    assert rows(warehouse.read("unidentified_cases"), "row_id", "reason") == [
        (2, "no_number")
    ]


def test_cli_lists_and_runs_queries(spark, data_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "sheet_inventory" in capsys.readouterr().out
    assert cli.main(["query", "sheet_inventory", "--data", data_dir]) == 0
    assert "broken" in capsys.readouterr().out
    assert cli.main(["query", "sheet_inventory", "--data", f"{data_dir}/nowhere"]) == 1
