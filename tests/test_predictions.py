"""Tests for the predictive models: holdout accuracy, data leakage and handling of sparse data."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from casemill.learning.volume_forecast import forecast_volume
from tests.support import make_df, rows, write_tables


def test_oldest_day_of_history_affects_forecast(spark):
    start_date = date(2024, 10, 1)
    history = [
        {"region": "Oti", "log_date": start_date - timedelta(days_ago)}
        for days_ago in range(1, 1001)
    ]
    [(baseline_forecast,)], [(forecast_with_spike,)] = (
        rows(
            forecast_volume(
                make_df(spark, "complaint_records", records), start_date, start_date
            ),
            "forecast_count",
        )
        for records in (history, history + history[-1:] * 500)
    )
    assert baseline_forecast == pytest.approx(1)
    assert forecast_with_spike != pytest.approx(1)


def get_query_name(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def scant_dir(tmp_path_factory):
    """Write a minimal dataset with one training example and later rows that are mostly null."""
    example = {
        "complaint_id": 1,
        "customer_id": "A",
        "region": "Oti",
        "log_date": date(2023, 5, 1),
    }
    example |= {
        "nature_of_complaint": "App Fault",
        "details_of_complaint": "Menu Loops",
    }
    example |= {"status": "Resolved", "turnaround_time": 0}
    return write_tables(
        tmp_path_factory.mktemp("scant"),
        complaint_records=[
            example,
            {"complaint_id": 2, "log_date": date(2024, 11, 1)},
            {"complaint_id": 3},
        ],
        case_rows=[
            {"row_id": 1, "sheet": "May"},
            {"row_id": 2, "sheet": "October", "location": "New Town"},
        ],
        region_reviews=[(1, 1, "Oti Region")],
    )
