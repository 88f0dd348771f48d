"""Tests for the data model: customer/complaint splitting, record linkage, ID assignment and constraints."""

from datetime import date

import pytest

from casemill.errors import IntegrityError
from casemill.operators import clients
from casemill.operators.constraints import (
    count_constraint_violations,
    enforce_constraints,
)
from casemill.operators.reports import complaint_summary
from casemill.plans import modelling
from casemill.schema import COMPLAINT_COLUMNS, CUSTOMER_COLUMNS
from tests.support import make_df, make_records_with_ids, rows

RUN_DATE = date(2026, 1, 1)


@pytest.fixture
def client_list(spark):
    profiles = [
        ("P2", "n1", "z"),
        ("P1", "x", " n1 "),
        ("P1", "x", "y"),
        (None, "n2", None),
        ("P3", "n3\t", None),
    ]
    return make_df(spark, "client_profiles", profiles * 2)


def test_shared_phones_link_to_min_profile_id_without_fan_out(
    spark, warehouse, client_list
):
    case_rows = [(number, "Ama", "Open") for number in ("n1", "n1", "n2", "n3", None)]
    cases = make_df(spark, "number string, name string, status string", case_rows)
    counts = modelling.build_model(cases, client_list, warehouse)
    assert rows(warehouse.read("customers"), "number", "profile_id", "number2") == [
        (None, None, None),
        ("n1", "P1", " n1 "),
        ("n2", None, None),
        ("n3", None, None),
    ]
    assert counts == {
        "customers": 4,
        "customers_with_profile": 1,
        "complaints": 5,
        "complaints_with_profile": 2,
    }


def test_build_model_supports_custom_split_and_namespace_reset(
    spark, warehouse, client_list
):
    cases = warehouse.store(
        "leftover",
        make_df(spark, "number string, vip boolean", [("n1", True), ("n2", False)]),
    )
    modelling.build_model(
        cases,
        client_list,
        warehouse,
        split=lambda df: (df.filter("vip"), df),
        reset=True,
    )
    assert "leftover" not in warehouse.tables()
    assert rows(warehouse.read("customers"), "number", "profile_id", "vip") == [
        ("n1", "P1", True)
    ]


def test_sync_adds_missing_column_and_is_idempotent(spark, client_list):
    df = make_df(spark, "id bigint, number string", [(1, " n1"), (2, "n2")])
    for sync in (clients.sync_profile_ids, clients.sync_second_numbers):
        synced_df = sync(df, client_list, "id")
        assert rows(synced_df, "id", "changed") == [(1, True), (2, False)]
        df = synced_df.drop("changed")
        assert sync(df, client_list, "id").filter("changed").isEmpty()
    assert rows(df) == [(1, " n1", "P1", " n1 "), (2, "n2", None, None)]


def test_sync_clears_second_number_when_matched_profile_has_none(spark, client_list):
    df = make_df(
        spark,
        "id bigint, profile_id string, number2 string",
        [(1, "P3", "old"), (2, "P9", "old")],
    )
    assert rows(
        clients.sync_second_numbers(df, client_list, "id"), "id", "number2"
    ) == [(1, None), (2, "old")]


def test_links_complaints_to_customers_by_profile_then_phone(spark, warehouse):
    customer_keys = [
        ("P1", "n1"),
        ("P1", "n2"),
        (None, "n3"),
        ("P4", None),
        ("P4", "n4"),
        (None, None),
    ]
    complaint_keys = [
        ("P1", "n9"),
        (None, "n1"),
        ("P9", "n3"),
        ("P4", "n3"),
        ("P1", None),
    ]
    customers = make_df(
        spark,
        "customer_records",
        make_records_with_ids("record_id", ("profile_id", "number"), customer_keys),
    )
    complaints = make_df(
        spark,
        "complaint_records",
        make_records_with_ids("complaint_id", ("profile_id", "number"), complaint_keys),
    )
    counts = modelling.integrate_records(customers, complaints, warehouse, RUN_DATE)

    input_counts = {
        "customer_rows": 6,
        "customer_rows_with_profile": 4,
        "complaint_rows": 5,
    }
    assert counts == {**input_counts, "customers": 2, "complaints": 2}
    customers = warehouse.read("customers")
    complaints = warehouse.read("complaints")
    assert customers.columns == [*CUSTOMER_COLUMNS, "identity_key", "record_id"]
    assert complaints.columns == [*COMPLAINT_COLUMNS, "identity_key", "complaint_id"]
    assert rows(customers, "record_id", "identity_key", "name") == [
        (1, "P1", "Unknown"),
        (3, "number:n3", "Unknown"),
    ]
    assert rows(complaints, "complaint_id", "identity_key") == [
        (1, "P1"),
        (3, "number:n3"),
    ]
    assert set(rows(complaints, "log_date")) == {(RUN_DATE,)}
    assert rows(complaints, "identity_key", "customer_id") == rows(
        customers, "identity_key", "customer_id"
    )


def test_counts_and_reports_each_constraint_violation(spark):
    customers = make_df(
        spark,
        "customer_id string, number string, name string",
        [("A", "n", None), ("A", "n", "")],
    )
    records = [(customer_id, "n", RUN_DATE) for customer_id in ("A", "a", None)]
    complaints = make_df(
        spark, "customer_id string, number string, log_date date", records
    )
    assert rows(
        count_constraint_violations(customers, complaints).filter("violations > 0")
    ) == [
        ("foreign_key", "complaints", "customer_id", 1),
        ("not_null", "complaints", "customer_id", 1),
        ("not_null", "customers", "name", 1),
        ("primary_key", "customers", "customer_id", 1),
    ]
    with pytest.raises(
        IntegrityError,
        match=r"customers\.name \(not_null.*complaints\.customer_id \(foreign_key",
    ):
        enforce_constraints(customers, complaints)
    enforce_constraints(customers.dropna(), complaints.filter("customer_id = 'A'"))


@pytest.mark.parametrize(
    ("limits", "days"),
    [((24, 72), [-1, 24, 25, 72, 73, None]), ((1, 3), [0, 1, 2, 3, 4, None])],
)
def test_turnaround_categories(spark, limits, days):
    records = [
        {"complaint_id": n, "customer_id": "A", "turnaround_time": time}
        for n, time in enumerate(days)
    ]
    customers = make_df(spark, "customer_records", [{"customer_id": "A"}])
    summary_df = complaint_summary(
        customers,
        make_df(spark, "complaint_records", records),
        ["complaint_id"],
        limits,
    )
    categories = [
        category
        for _, category in rows(summary_df, "complaint_id", "turnaround_category")
    ]
    assert (
        categories == ["Within 1 day"] * 2 + ["Within 3 days"] * 2 + ["Over 3 days"] * 2
    )
