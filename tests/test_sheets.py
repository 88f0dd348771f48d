"""Tests for parsing and unioning sheets. The malformed files are synthetic test data."""

import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.errors import ColumnError, NoSheetsError
from casemill.operators import sheets
from casemill.operators.cleaning import clean_columns
from casemill.operators.frames import union_sheets
from tests.support import make_df, rows


def make_sheet_files_df(spark, *contents, sheet="May"):
    return make_df(
        spark,
        "sheet_files",
        [(file_id, "desk", sheet, text) for file_id, text in enumerate(contents)],
    )


cell_strategy = st.text('a ,"\r\né\U0001f64f', max_size=5)
tables = st.lists(
    st.lists(cell_strategy, min_size=1, max_size=4), min_size=1, max_size=4
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    written=st.lists(tables, min_size=30, max_size=30),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_round_trip(spark, written, quoting):
    buffers = [io.StringIO() for _ in written]
    for buffer, records in zip(buffers, written, strict=True):
        csv.writer(buffer, quoting=quoting).writerows(records)
    parsed_df = sheets.read_records(
        make_sheet_files_df(spark, *(buffer.getvalue() for buffer in buffers))
    )
    assert rows(parsed_df, "file_id", "row_no", "cells") == [
        (file_id, row_no, [cell or None for cell in record])
        for file_id, records in enumerate(written)
        for row_no, record in enumerate(records)
    ]


def test_large_files_and_cells_are_not_truncated(spark):
    long_comment = 'said ""no"",\n' * 100_000
    merged_df = sheets.merge_sheets(
        make_sheet_files_df(spark, f'COMMENT\n"{long_comment}"\n' + "x\n" * 200_000)
    )
    assert merged_df.count() == 200_001
    assert merged_df.filter("row_no = 1").first().comment == long_comment.replace(
        '""', '"'
    )


def test_malformed_files_are_fully_rejected_with_reason(spark):
    expected_reasons = {
        None: "no_content",
        "": "no_record",
        "\ufeff\r\n\n": "no_record",
        'NAME\nAma\n"Kof': "unclosed_quote",
        'NAME\nAma\n"Kofi" Jr': "malformed_cell",
        "NAME\nAma\rKofi": "malformed_cell",
    }
    files_df = make_sheet_files_df(spark, *expected_reasons, "NAME\nYaw")
    assert (
        dict(
            rows(
                sheets.rejected_files(sheets.validate_files(files_df)),
                "content",
                "reason",
            )
        )
        == expected_reasons
    )
    assert rows(sheets.merge_sheets(files_df), "name") == [("Yaw",)]


def test_normalizes_headers(spark):
    header_line = (
        "\ufeffNAME OF CC REP,\xa0Log  Date ,LOGDATE,TAT,dob,, ,log date,S/N x-y"
    )
    headers_df = sheets.normalize_headers(make_sheet_files_df(spark, header_line))
    assert [
        row[1:] for row in rows(headers_df, "column_no", "column_name", "clash")
    ] == [
        ("nameOfCcRep", False),
        ("logDate", False),
        ("logdate", False),
        ("turnaroundTime", False),
        ("dateOfBirth", False),
        (None, False),
        (None, False),
        ("logDate", True),
        ("s/nX-Y", False),
    ]


def test_aligns_columns_by_header_and_keeps_first_duplicate_column(spark):
    files_df = make_sheet_files_df(
        spark, "NUMBER,S/N,name,Name \n1,x,,Ama\n2", "name,TAT\r\nYaw,4,extra\r\n,"
    )
    assert rows(
        sheets.merge_sheets(files_df),
        "file_id",
        "row_no",
        "number",
        "name",
        "turnaround_time",
    ) == [
        (0, 1, "1", None, None),
        (0, 2, "2", None, None),
        (1, 1, None, "Yaw", "4"),
        (1, 2, None, None, None),
    ]
    validation_results = rows(
        sheets.validate_files(files_df),
        "file_id",
        "ignored_headers",
        "clashing_headers",
    )
    assert validation_results == [(0, ["S/N"], ["Name "]), (1, [], [])]


def test_excluded_sheets_and_selected_columns_are_configurable(spark):
    files_df = make_sheet_files_df(spark, "NAME,Ticket No\nAma,7", sheet="Unresolved")
    assert sheets.merge_sheets(files_df).isEmpty()
    assert rows(
        sheets.merge_sheets(files_df, excluded_sheets=[], columns=["ticket_no"])
    ) == [(0, 1, "7")]


def test_typed_dataframes_are_unioned_as_strings_and_can_be_cleaned(spark):
    logged_at = datetime(2025, 3, 4, 12, 0, 0, 500, tzinfo=UTC)
    may_df = make_df(
        spark,
        "a double, b double, c timestamp",
        [(241234567.0, 2.5, logged_at), (float("nan"), 4.0, None)],
    )
    june_df = make_df(spark, "a string, b string", [("024 123 4568", " vip ")])
    unioned_df = union_sheets(
        {
            "May": may_df.toDF("NUMBER", "TAT", "Log Date "),
            "June": june_df.toDF("number", "Acc. Note"),
            "Unresolved": june_df,
        }
    )
    assert unioned_df.columns == [
        "number",
        "turnaround_time",
        "log_date",
        "sheet",
        "acc._note",
    ]
    assert rows(clean_columns(unioned_df)) == [
        (None, 4, None, "May", None),
        ("+233241234567", None, date(2025, 3, 4), "May", None),
        ("+233241234568", None, None, "June", "Vip"),
    ]


def test_union_raises_on_duplicate_headers_or_no_sheets(spark):
    sheet = make_df(spark, "a string, b string", []).toDF("Number", "number ")
    with pytest.raises(ColumnError, match="'Number', 'number '"):
        union_sheets({"May": sheet})
    with pytest.raises(NoSheetsError):
        union_sheets({"Unresolved": sheet})
