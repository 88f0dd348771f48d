"""Tests for report sort order, which the reference SQL comparisons ignore."""

import pytest

from casemill.queries import reports


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (reports.regional_stats, lambda row: (-row.total_complaints, row.region)),
        (
            reports.complaint_status,
            lambda row: (-row.complaint_count, row.status or ""),
        ),
        (reports.monthly_trends, lambda row: -row.month_start.toordinal()),
    ],
    ids=["busiest region first", "commonest status first", "latest month first"],
)
def test_report_rows_are_sorted(spark, sample_dir, query, order):
    report_rows = query(spark, sample_dir).collect()
    assert len(report_rows) > 3 and report_rows == sorted(report_rows, key=order)
