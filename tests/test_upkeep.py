"""Tests for the output and idempotency of the table maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from casemill.errors import IntegrityError
from casemill.operators import clients, merging, reports, sieves
from casemill.operators.constraints import count_constraint_violations
from casemill.plans import publishing, upkeep
from casemill.plans.incremental_run import incremental_run
from casemill.plans.monthly_summary import refresh_summary, get_summary_table
from casemill.queries import jobs
from casemill.queries import upkeep as queries
from casemill.queries.upkeep_sql import (
    UPDATED_CUSTOMERS_WITHOUT_NEW_IDS,
    UPSERTED_CUSTOMERS_WITHOUT_NEW_IDS,
)
from casemill.schema import CALLER_DETAILS
from tests.support import (
    assert_tables_equal,
    make_df,
    make_records_with_ids,
    rows,
    run_duckdb,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def customers(spark):
    data = [
        ("A", "n1", "Ama"),
        ("B", "n2", None),
        ("C", "n2", "Yaw"),
        (None, "n4", "Esi"),
    ]
    return make_df(
        spark,
        "customer_records",
        make_records_with_ids("record_id", ("customer_id", "number", "name"), data),
    )


@pytest.fixture
def complaints(spark):
    data = [
        ("C", "n2", MAY),
        (None, "n1", MAY),
        ("gone", "n2", None),
        (None, None, JUNE),
        ("C", "n2", MAY),
    ]
    records = make_records_with_ids(
        "complaint_id", ("customer_id", "number", "log_date"), data
    )
    return make_df(spark, "complaint_records", records).fillna({"status": "Open"})


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_upserted_customers_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    merged_df = queries.upsert_customers(spark, data_dir)
    existing_id = when(col("action") != "inserted", col("customer_id"))
    assert_tables_equal(
        merged_df.withColumn("customer_id", existing_id),
        run_duckdb(UPSERTED_CUSTOMERS_WITHOUT_NEW_IDS, data_dir),
    )
    new_ids = [
        customer_id
        for (customer_id,) in rows(
            merged_df.filter("action = 'inserted'"), "customer_id"
        )
    ]
    assert new_ids and all(len(customer_id) == 26 for customer_id in new_ids)
    assert merged_df.filter(col("customer_id").isin(new_ids)).count() == len(
        set(new_ids)
    )


def test_merge_callers_is_idempotent_and_never_reuses_ids(spark, warehouse, customers):
    callers = [
        {"number": "n1", "name": "Unknown", "branch": "Main"},
        {"number": "n9", "name": "Unknown"},
    ]
    cases_df = make_df(spark, "customer_records", callers).withColumn("row_id", lit(1))
    warehouse.write("customers", customers)
    first_merge_df = upkeep.merge_callers(cases_df, warehouse)
    changed_rows = rows(
        first_merge_df.filter("action <> 'unchanged'"),
        "number",
        "name",
        "branch",
        "action",
    )
    assert changed_rows == [
        ("n1", "Ama", "Main", "updated"),
        ("n9", "Unknown", None, "inserted"),
    ]
    assert_tables_equal(
        upkeep.merge_callers(cases_df, warehouse),
        first_merge_df.withColumn("action", lit("unchanged")),
    )

    warehouse.write("customers", first_merge_df.replace("n9", "edited"))
    new_ids = rows(
        upkeep.merge_callers(cases_df, warehouse).filter("record_id IS NULL"),
        "customer_id",
    )
    assert len(set(new_ids)) == 2


def test_merge_cases_updates_all_duplicates_and_is_idempotent(
    spark, warehouse, complaints
):
    data = [
        ("n2", MAY, "Pending"),
        ("n2", MAY, None),
        ("n7", MAY, "Open"),
        (None, JUNE, "Open"),
    ]
    records = make_records_with_ids(
        "complaint_id", ("number", "log_date", "status"), data
    )
    staged_df = make_df(spark, "complaint_records", records).withColumnRenamed(
        "complaint_id", "row_id"
    )
    warehouse.write("complaints", complaints)
    first_merge_df = upkeep.merge_cases(staged_df, warehouse)
    changed_rows = rows(
        first_merge_df.filter("action <> 'kept'"),
        "complaint_id",
        "row_id",
        "action",
        "status",
    )
    assert changed_rows == [
        (None, 3, "inserted", "Open"),
        (1, 2, "matched", None),
        (5, 2, "matched", None),
    ]
    assert rows(warehouse.read(upkeep.UNIDENTIFIED_CASES), "row_id") == [(4,)]
    assert_tables_equal(
        upkeep.merge_cases(staged_df, warehouse).drop("action"),
        first_merge_df.drop("action"),
    )


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_merge_uses_latest_entry_per_non_null_case_key(
    spark, monkeypatch, complaints, words
):
    monkeypatch.setattr(sieves, "_SIEVE_WORDS", words)
    data = [
        ("n2", MAY),
        ("n2", MAY),
        ("n7", MAY),
        ("n7", MAY),
        ("", JUNE),
        (None, JUNE),
        ("n2", None),
    ]
    records = make_records_with_ids("complaint_id", ("number", "log_date"), data)
    staged_df = make_df(spark, "complaint_records", records * 2).withColumnRenamed(
        "complaint_id", "row_id"
    )
    merged_df = merging.merge_complaints(complaints, staged_df)
    inserted_rows = [(None, 4), (None, 5)]
    existing_rows = [(1, 2), (2, None), (3, None), (4, None), (5, 2)]
    assert rows(merged_df, "complaint_id", "row_id") == inserted_rows + existing_rows
    assert_tables_equal(
        merging.merge_complaints(complaints, staged_df.limit(0)).drop(
            "row_id", "action"
        ),
        complaints,
    )


def test_orphans_are_relinked_or_quarantined(warehouse, customers, complaints):
    upkeep.relink_orphans(customers, complaints, warehouse)
    assert warehouse.read("complaints").columns == complaints.columns
    assert rows(warehouse.read("complaints"), "complaint_id", "customer_id") == [
        (1, "C"),
        (2, "A"),
        (5, "C"),
    ]
    quarantined_rows = rows(
        warehouse.read(upkeep.QUARANTINED_COMPLAINTS),
        "complaint_id",
        "customer_id",
        "reason",
    )
    assert quarantined_rows == [(3, "gone", "unknown_id"), (4, None, "missing_id")]


def test_repair_nulls_reports_remaining_nulls(warehouse, customers, complaints):
    null_counts = upkeep.repair_nulls(customers, complaints, warehouse, JUNE)
    assert {column: count for column, count in null_counts.items() if count} == {
        "complaints_without_customer_id": 1
    }


def test_profile_id_sync_preserves_other_columns(
    spark, warehouse, customers, complaints
):
    profiles_df = make_df(spark, "client_profiles", [("P2", "n2", None)])
    upkeep.sync_with_clients(
        clients.sync_profile_ids, customers, complaints, profiles_df, warehouse
    )
    for name, df in (("customers", customers), ("complaints", complaints)):
        assert_tables_equal(
            warehouse.read(name),
            df.withColumn("profile_id", when(col("number") == "n2", "P2")),
        )


def test_consolidation_remaps_complaints_and_leaves_orphans_unchanged(
    warehouse, customers, complaints
):
    id_mapping_df = upkeep.consolidate_customer_ids(customers, complaints, warehouse)
    assert rows(id_mapping_df) == [("A", "A", 1, 0), ("B", "B", 2, 2), ("C", "B", 2, 2)]
    assert_tables_equal(warehouse.read("complaints"), complaints.replace("C", "B"))


def test_strict_mode_raises_on_constraint_violations(spark, awkward_dir):
    with pytest.raises(IntegrityError, match="customers.customer_id"):
        queries.constraint_violations(spark, awkward_dir, strict=True)


def test_summary_refresh_is_idempotent_and_updates_only_affected_months(
    warehouse, complaints
):
    initial_df = complaints.filter("complaint_id < 5")
    incremental_df = complaints.filter("complaint_id = 5")
    for batch_df, load_id in (
        (initial_df, "a"),
        (incremental_df, "b"),
        (incremental_df, "b"),
        (initial_df, "a"),
        (incremental_df.limit(0), "c"),
    ):
        refresh_summary(batch_df, load_id, warehouse)
    summary_table = get_summary_table(warehouse)
    assert_tables_equal(summary_table.read(), reports.monthly_summary(complaints))
    assert rows(warehouse.read(summary_table.name), "month_start") == [
        (MAY,),
        (MAY,),
        (JUNE,),
    ]


@pytest.mark.parametrize("is_published", [True, False])
def test_summary_refresh_is_visible_in_catalog(
    spark, warehouse, customers, complaints, is_published
):
    initial_df = complaints.filter("complaint_id < 5")
    incremental_df = complaints.filter("complaint_id = 5")
    if is_published:
        warehouse.write_all({"customers": customers, "complaints": initial_df})
        publishing.publish_model(warehouse)
    else:
        refresh_summary(initial_df, "early", warehouse)
    refresh_summary(incremental_df, "late", warehouse)
    warehouse.catalog.clear()
    publishing.register_warehouse(warehouse)
    for name in ("monthly_summary", "mv_monthly_complaint_summary"):
        assert_tables_equal(spark.table(name), reports.monthly_summary(complaints))


def test_maintenance_jobs_can_be_chained(spark, warehouse, customers, complaints):
    input_df = make_df(
        spark,
        "complaint_records",
        make_records_with_ids("complaint_id", ("number",), [("n1",), ("n2",), ("n9",)]),
    )
    null_details = {
        name: lit(None).cast(dtype)
        for name, dtype in customers.dtypes
        if name in CALLER_DETAILS
    }
    staged_df = input_df.withColumnRenamed("complaint_id", "row_id").withColumns(
        {"log_date": lit(JUNE), **null_details}
    )
    warehouse.write_all({"customers": customers, "complaints": complaints})
    merged_df = upkeep.merge_callers(staged_df, warehouse)
    upkeep.relink_orphans(
        merged_df, upkeep.merge_cases(staged_df, warehouse), warehouse
    )
    id_mapping_df = upkeep.consolidate_customer_ids(
        merged_df, warehouse.read("complaints"), warehouse
    )

    [(new_id,)] = rows(merged_df.filter("number = 'n9'"), "customer_id")
    assert dict(rows(id_mapping_df, "customer_id", "surviving_id")) == {
        "A": "A",
        "B": "B",
        "C": "B",
        new_id: new_id,
    }
    result_df = warehouse.read("complaints")
    assert rows(result_df.filter("row_id IS NOT NULL"), "row_id", "customer_id") == [
        (1, "A"),
        (3, new_id),
    ]
    assert rows(
        warehouse.read(upkeep.QUARANTINED_COMPLAINTS).filter("row_id IS NOT NULL"),
        "row_id",
    ) == [(2,)]
    assert (
        count_constraint_violations(merged_df, result_df)
        .filter("table_name = 'complaints' AND violations > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("tables", "broadcast_limit"), [("sample_dir", "10m"), ("awkward_dir", "-1")]
)
def test_incremental_run_matches_sql(spark, request, settings, tables, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    data_dir = request.getfixturevalue(tables)
    result_df = jobs.incremental_run(spark, data_dir)
    assert_tables_equal(
        result_df.drop("customer_id"),
        run_duckdb(UPDATED_CUSTOMERS_WITHOUT_NEW_IDS, data_dir),
    )
    id_pairs = rows(result_df, "customer_id", "stored_customer_id")
    assert len(dict(id_pairs)) == len(id_pairs) and all(
        customer_id is not None and stored_id in (None, customer_id)
        for customer_id, stored_id in id_pairs
    )


def test_consolidation_keeps_first_record_and_relinks_by_retired_phone_numbers(
    spark, without_broadcast, warehouse
):
    customer_data = [
        ("A", "n1", "Ama"),
        ("B", "n1", "Abena"),
        ("B", "n2", "Yaw"),
        ("A", "n3", None),
        ("C", None, "Esi"),
    ]
    customers_df = make_df(
        spark,
        "customer_records",
        make_records_with_ids(
            "record_id", ("customer_id", "number", "name"), customer_data
        )
        * 2,
    )
    complaint_data = [("A", "n1"), ("B", "n1"), (None, "n2"), (None, "n9"), ("C", "n3")]
    complaints_df = make_df(
        spark,
        "complaint_records",
        make_records_with_ids(
            "complaint_id", ("customer_id", "number"), complaint_data
        ),
    )
    empty_cases_df = make_df(spark, "case_rows", [])
    empty_profiles_df = make_df(spark, "client_profiles", [])
    incremental_run(
        empty_cases_df,
        customers_df,
        complaints_df,
        empty_profiles_df,
        warehouse,
        run_date=JUNE,
    )
    assert rows(warehouse.read("customers"), "customer_id", "record_id", "name") == [
        ("A", 1, "Ama")
    ]
    assert rows(warehouse.read("retired_ids")) == [("B", "A")]
    assert rows(warehouse.read("complaints"), "complaint_id", "customer_id") == [
        (1, "A"),
        (2, "A"),
        (3, "A"),
        (5, "A"),
    ]
    assert rows(warehouse.read(upkeep.QUARANTINED_COMPLAINTS), "complaint_id") == [(4,)]
