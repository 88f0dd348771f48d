from datetime import date

import pytest

from casemill.errors import ColumnError
from casemill.operators.cleaning import clean_cases, clean_columns
from casemill.operators.turnaround import repair_turnaround
from tests.support import assert_tables_equal, make_df, rows

EARLY, LATE = date(2025, 1, 5), date(2025, 1, 10)
TURNAROUND_SCHEMA = "log_date date, resolution_date date, turnaround_time bigint"


def test_clean_columns_skips_missing_columns_and_normalizes_other_text(spark):
    raw_df = make_df(
        spark,
        "note string, profile_id string, amount bigint, sheet string",
        [(" a b", " pX1 ", 7, " may")],
    )
    assert rows(clean_columns(raw_df)) == [("A B", "pX1", 7, " may")]


def test_deduplicates_normalized_cases_but_distinguishes_null_from_empty(spark):
    case = {
        "sheet": "May",
        "number": "0241234567",
        "name": "ama",
        "log_date": "2025-01-05",
        "region": "volta",
    }
    variant = {
        "sheet": "June",
        "number": "241 234 567",
        "name": "AMA ",
        "log_date": "1/5/2025",
        "region": "Volta Reg",
    }
    raw_df = make_df(
        spark,
        "case_rows",
        [
            {**case, "row_id": 1, "sheet": "Unresolved"},
            {**case, "row_id": 3},
            {**variant, "row_id": 2},
            {**case, "row_id": 4, "comment": ""},
        ],
    )
    assert rows(clean_cases(raw_df), "row_id", "copies") == [(2, 2), (4, 1)]
    assert rows(clean_cases(raw_df, keep=["name"])) == [(2, "Ama", 2), (4, "Ama", 1)]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ((LATE, EARLY, -5), (EARLY, LATE, 5, "swapped")),
        ((EARLY, LATE, -1), (EARLY, LATE, 5, "recomputed")),
        ((EARLY, EARLY, None), (EARLY, EARLY, 0, "filled")),
        ((LATE, EARLY, 3), (LATE, EARLY, 3, "none")),
        ((LATE, EARLY, None), (LATE, EARLY, None, "none")),
        ((EARLY, None, -2), (EARLY, None, -2, "none")),
        ((EARLY, LATE, 99), (EARLY, LATE, 99, "none")),
    ],
)
def test_repair_turnaround_is_correct_and_idempotent(spark, before, after):
    repaired_df = repair_turnaround(make_df(spark, TURNAROUND_SCHEMA, [before]))
    assert rows(repaired_df) == [after]
    assert_tables_equal(
        repair_turnaround(repaired_df).drop("repair"), repaired_df.drop("repair")
    )


def test_repair_turnaround_reports_missing_required_columns(spark):
    with pytest.raises(
        ColumnError,
        match="log_date, resolution_date, turnaround_time; missing: resolution_date",
    ):
        repair_turnaround(make_df(spark, TURNAROUND_SCHEMA, []).drop("resolution_date"))
