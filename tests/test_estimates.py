"""Tests that compare approximate aggregations and samples with exact results."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import year

from casemill.analytics.estimates import (
    build_customer_sketches,
    estimate_distinct_customers,
)
from casemill.analytics.staff import sample_for_review
from casemill.queries import analytics, inputs
from tests.support import make_df, rows, run_duckdb, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_is_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT region, date_trunc('month', log_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM complaint_records WHERE customer_id IS NOT NULL AND region IS NOT NULL AND log_date IS NOT NULL
        GROUP BY CUBE (region, month)
    """
    estimates = rows(analytics.approx_unique_customers(spark, data_dir))
    for actual, expected in zip(
        estimates, rows(run_duckdb(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_grand_total_is_zero_for_empty_input(spark, tmp_path):
    assert rows(analytics.approx_unique_customers(spark, write_tables(tmp_path))) == [
        (None, None, 0, 0)
    ]


def test_sketches_can_be_reaggregated_by_other_keys(spark):
    days = (date(2024, 1, 9), date(2024, 7, 9))
    records = [
        {"customer_id": customer_id, "region": "Oti", "log_date": day}
        for customer_id in ("A", "")
        for day in days
    ]
    sketches_df = build_customer_sketches(make_df(spark, "complaint_records", records))
    assert rows(
        estimate_distinct_customers(sketches_df.groupBy(year("month_start")))
    ) == [(2024, 4, 2)]


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT nature_of_complaint, complaint_source, list(turnaround_time)
        FROM complaint_records WHERE turnaround_time >= 0 GROUP BY ALL
    """
    groups = {
        (nature, source): times
        for nature, source, times in rows(run_duckdb(exact_sql, data_dir))
    }
    estimates = rows(analytics.approx_turnaround_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*group, percentile) for group in groups for percentile in (50, 90, 95, 99)
    ]
    for nature, source, percentile, count, days in estimates:
        times = groups[nature, source]
        assert count == len(times) and days in times
        assert (
            sum(time <= days for time in times) >= (percentile - 0.5) / 100 * count - 1
        )
        assert (
            sum(time < days for time in times) <= (percentile + 0.5) / 100 * count + 1
        )


def test_sample_is_unbiased_and_weights_sum_to_stratum_size(spark, data_dir):
    complaints = pd.read_parquet(f"{data_dir}/complaint_records.parquet")
    strata = (
        complaints[complaints.status == "Resolved"]
        .groupby("name_of_cc_rep")
        .complaint_id
    )
    complaints["position"] = (strata.rank() - 0.5) / strata.transform("size")
    sample = analytics.review_sample(spark, data_dir).toPandas()
    sample_by_rep = sample.groupby("name_of_cc_rep")
    assert (
        sample_by_rep.complaint_id.nunique().to_dict()
        == strata.size().clip(upper=20).to_dict()
    )
    assert sample_by_rep.weight.sum().to_dict() == pytest.approx(
        strata.size().to_dict()
    )
    percentile_ranks = complaints[
        complaints.complaint_id.isin(sample.complaint_id)
    ].position
    assert percentile_ranks.mean() == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    complaints = inputs.complaints(spark, sample_dir)
    assert rows(sample_for_review(complaints)) == rows(
        sample_for_review(complaints.repartition(5))
    )
    assert rows(sample_for_review(complaints)) != rows(
        sample_for_review(complaints, seed=1)
    )
