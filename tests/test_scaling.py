"""Tests for the query plan properties that determine scalability on large, skewed tables."""

import re
from collections import Counter
from hashlib import sha512
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from casemill.operators import merging, sieves, skew
from casemill.operators.cleaning import clean_cases, deduplicate_records
from casemill.operators.sheets import merge_sheets
from casemill.operators.skew import join_lookup, min_per_group, ensure_parallelism
from casemill.plans import publishing, staging
from casemill.plans.full_run import full_run
from casemill.queries import (
    analytics,
    cleaning,
    identities,
    inputs,
    jobs,
    loading,
    quality,
    reports,
    upkeep,
)
from casemill.queries.catalogue import get_all_queries
from tests.support import assert_tables_equal, make_df, rows, write_tables

LAZY_MODULES = {module.__name__ for module in (analytics, quality, reports)}
LAZY_QUERIES = [
    query for query in get_all_queries().values() if query.__module__ in LAZY_MODULES
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def calls(spark):
    """Skewed data: a third of the rows share one join key and another third have a null key."""
    return spark.range(90_000).withColumn(
        "key", expr("CASE WHEN id < 30000 THEN 0 WHEN id < 60000 THEN id END")
    )


@pytest.fixture
def owners(spark):
    return spark.range(50_000).selectExpr("id AS key", "-id AS owner")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(without_broadcast, calls, owners, how):
    expected_df = calls.join(owners, "key", how).select("id", "key", "owner")
    assert_tables_equal(join_lookup(calls, owners, ["key"], ["id"], how), expected_df)


def test_salted_join_splits_hot_keys_across_partitions(
    settings, without_broadcast, calls, owners
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    joined_df = join_lookup(calls, owners, ["key"], ["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 15_000
    )


def test_small_lookup_table_is_broadcast_without_shuffle(calls, owners):
    plan = get_executed_plan(join_lookup(calls, owners, ["key"], ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_executed_plan(ensure_parallelism(spark.range(10), "id"))
    assert "Exchange" not in get_executed_plan(
        ensure_parallelism(spark.range(10**13), "id")
    )


@pytest.mark.parametrize(
    "query", [*LAZY_QUERIES, upkeep.constraint_violations, identities.similar_customers]
)
def test_plans_avoid_cross_joins_and_unpartitioned_windows(
    spark, awkward_dir, without_broadcast, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|Broadcast|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (loading.merge_sheets, 0, 0),
        (cleaning.clean_text, 0, 0),
        (cleaning.repair_turnaround, 0, 0),
        (cleaning.correct_regions, 0, 1),
        (cleaning.turnaround_metrics, 1, 1),
    ],
)
def test_large_input_is_shuffled_only_for_deduplication(
    spark, settings, sample_dir, query, shuffles, python_steps
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(
                200_000 // spark.sparkContext.defaultParallelism
            )
        }
    )
    plan = get_executed_plan(query(spark, sample_dir))
    assert (plan.count("Exchange hashpartitioning"), plan.count("ArrowEvalPython")) == (
        shuffles,
        python_steps,
    )


@pytest.mark.parametrize(
    "query",
    [analytics.caller_history, analytics.top_complainants, analytics.review_sample],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* (3|10|20), Partial",
        get_executed_plan(query(spark, sample_dir)),
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<row_id:bigint,region:string>" in get_executed_plan(
        cleaning.correct_regions(spark, sample_dir)
    )
    scorecard_plan = get_executed_plan(
        quality.sheet_quality_scorecard(spark, sample_dir)
    )
    regional_plan = get_executed_plan(reports.regional_stats(spark, sample_dir))
    assert "details_of_complaint" not in scorecard_plan + regional_plan
    assert "Not(EqualTo(region,Unknown))" in regional_plan


def test_published_complaint_view_uses_skew_join_for_hot_key(
    spark, settings, without_broadcast, warehouse, awkward_dir
):
    warehouse.write("customers", inputs.customers(spark, awkward_dir))
    warehouse.write("complaints", inputs.complaints(spark, awkward_dir).repartition(4))
    publishing.publish_model(warehouse)
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    view_df = warehouse.catalog.read("vw_complaint_summary")
    view_df.collect()
    assert "skew=true" in get_executed_plan(view_df)


def get_shuffle_read_bytes(node) -> list[list[int]]:
    """Return the bytes per reduce partition for each shuffle under a node of an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_read_bytes(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        stage_sizes = (
            [list(node.mapStats().get().bytesByPartitionId())]
            if node_type.startswith("Shuffle")
            else []
        )
        return stage_sizes + get_shuffle_read_bytes(node.plan())
    children = node.children()
    return [
        sizes
        for i in range(children.size())
        for sizes in get_shuffle_read_bytes(children.apply(i))
    ]


def test_report_sql_partitions_are_balanced_with_skew_join_disabled(
    spark, settings, without_broadcast, warehouse
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    customers_df = spark.range(60_000).selectExpr(
        "id AS record_id", "md5(string(id)) AS customer_id", "'Main' AS branch"
    )
    complaints_df = spark.range(90_000, numPartitions=2).selectExpr(
        "id AS complaint_id",
        "md5(string(if(id < 60000, id, 0))) AS customer_id",
        "id % 7 AS turnaround_time",
    )
    for table, df in (
        ("customer", customers_df),
        ("complaint", complaints_df.withColumn("region", lit("Oti"))),
    ):
        warehouse.write(
            f"{table}s",
            df.unionByName(
                make_df(spark, f"{table}_records", []), allowMissingColumns=True
            ),
        )
    publishing.publish_model(warehouse)

    result_df = publishing.run_sql(warehouse, jobs.SLOW_BRANCHES)
    assert [row.complaints for row in result_df.collect()] == [90_000]
    large_shuffles = [
        sizes
        for sizes in get_shuffle_read_bytes(
            result_df._jdf.queryExecution().executedPlan()
        )
        if sum(sizes) > 100_000
    ]
    assert large_shuffles and all(
        max(sizes) < sum(sizes) / 8 for sizes in large_shuffles
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    partition_counts_df = (
        warehouse.catalog.read("vw_complaint_summary")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in rows(partition_counts_df)) < 12_000


def test_staging_deduplicates_with_hash_aggregation(spark, awkward_dir):
    assert "Sort" not in get_executed_plan(
        deduplicate_records(merge_sheets(inputs.sheet_files(spark, awkward_dir)))
    )
    boundary_rows = [
        ("a", -(2**63), 7),
        ("a", -(2**63), 5),
        ("a", 0, 0),
        ("b", 2**63 - 1, 2**63 - 1),
    ]
    groups = make_df(
        spark, "name string, file_id bigint, row_no bigint", boundary_rows
    ).groupBy("name")
    assert rows(min_per_group(groups, ["file_id", "row_no"])) == boundary_rows[1::2]


def test_full_run_shuffles_only_duplicate_cases_and_aggregates_callers_once(
    spark, without_broadcast, warehouse, tmp_path
):
    lines = [f"Caller {i},{sha512(str(i).encode()).hexdigest()}" for i in range(3000)]
    sheet = (1, "desk", "May", "\n".join(["NAME,COMMENT", *lines, *[lines[0]] * 1500]))
    source = (
        f"{write_tables(tmp_path / 'data', sheet_files=[sheet])}/sheet_files.parquet"
    )
    with (
        patch.object(
            staging, "stage_cases", wraps=staging.stage_cases
        ) as stage_cases_spy,
        patch.object(skew, "lane_count", wraps=skew.lane_count) as lane_count_spy,
    ):
        full_run(
            source, make_df(spark, "client_profiles", []), warehouse, last_phase="model"
        )

    cases_df = stage_cases_spy.call_args.args[0]
    callers_df = lane_count_spy.call_args.args[0]
    assert Counter(case.copies for case in cases_df.collect()) == {1: 2999, 1501: 1}
    assert (
        sum(
            map(
                sum,
                get_shuffle_read_bytes(cases_df._jdf.queryExecution().executedPlan()),
            )
        )
        < 20_000
    )
    assert "name" in callers_df.columns and "Exchange" not in get_executed_plan(
        callers_df
    )


@pytest.mark.parametrize("keep_extra_columns", [False, True])
def test_prefilter_preserves_deduplication_results_for_malformed_and_duplicate_files(
    spark, keep_extra_columns
):
    # All sheets, including the truncated one, are synthetic test data.
    csv_texts = [
        "NAME,COMMENT,Ticket\nama,,t1\n AMA,,t2\nAma, ,t1\n,,\nYaw",
        "NAME",
        "",
        None,
        'NAME\n"Am',
    ]
    sheets = [(file_id, "desk", "May", text) for file_id, text in enumerate(csv_texts)]
    invalid_id_sheets = [
        (None, "desk", "May", "NAME\nEsi\nyaw"),
        (0, "desk", "June", "NAME\nKofi"),
    ]
    files_df = make_df(spark, "sheet_files", sheets * 2 + invalid_id_sheets)
    records_df = merge_sheets(
        files_df, columns=("name", "comment"), keep_extra_columns=keep_extra_columns
    )
    assert_tables_equal(
        deduplicate_records(records_df, sifted=True), deduplicate_records(records_df)
    )


def test_merge_does_not_shuffle_unmatched_cases(spark, without_broadcast):
    def make_cases_df(start, end, id_column, status):
        key_exprs = [
            "string(id) AS number",
            "DATE'2024-05-01' AS log_date",
            "'Late' AS subject",
        ]
        outcome_exprs = [
            f"'{status}' AS status",
            "date(NULL) AS resolution_date",
            "1L AS turnaround_time",
        ]
        details_expr = "sha2(string(id), 512) AS details_of_complaint"
        return spark.range(start, end).selectExpr(
            f"id AS {id_column}", *key_exprs, details_expr, *outcome_exprs
        )

    target_df = make_cases_df(0, 10_000, "complaint_id", "Pending")
    source_df = make_cases_df(9_990, 20_000, "row_id", "Resolved")
    merged_df = merging.merge_complaints(
        target_df, merging.get_latest_entries(source_df)
    )
    action_counts = Counter((row.action, row.status) for row in merged_df.collect())
    assert action_counts == {
        ("kept", "Pending"): 9_990,
        ("matched", "Resolved"): 10,
        ("inserted", "Resolved"): 10_000,
    }
    assert (
        sum(
            map(
                sum,
                get_shuffle_read_bytes(merged_df._jdf.queryExecution().executedPlan()),
            )
        )
        < 100_000
    )


def test_merge_scans_each_table_once(spark, without_broadcast, warehouse, awkward_dir):
    staged_df = warehouse.store(
        "entries", clean_cases(inputs.case_rows(spark, awkward_dir))
    )
    merged_df = merging.merge_complaints(
        inputs.complaints(spark, awkward_dir), staged_df
    )
    leaves = merged_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scanned_paths = " ".join(
        leaves.apply(i).relation().location().rootPaths().mkString()
        for i in range(leaves.size())
    )
    assert (
        scanned_paths.count("/complaint_records.parquet"),
        scanned_paths.count("/entries/"),
    ) == (1, 1)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_prefilter_preserves_cleaned_cases_at_any_saturation(
    spark, monkeypatch, awkward_dir, words
):
    monkeypatch.setattr(sieves, "_SIEVE_WORDS", words)
    raw_df = inputs.case_rows(spark, awkward_dir)
    assert_tables_equal(clean_cases(raw_df, sifted=True), clean_cases(raw_df))


def test_updating_distinct_links_matches_updating_all_complaints(
    spark, monkeypatch, without_broadcast, awkward_dir
):
    monkeypatch.setattr(sieves, "_SIEVE_WORDS", 4)
    customers_df = inputs.customer_records(spark, awkward_dir)
    complaints_df = inputs.complaints(spark, awkward_dir)
    updates = {
        "profile_id": expr("elt(pmod(hash(number), 3) + 1, profile_id, NULL, 'P-new')")
    }
    split_dfs = merging.split_orphans_by_links(
        complaints_df,
        merging.get_distinct_links(complaints_df).withColumns(updates),
        customers_df,
    )
    for actual_df, expected_df in zip(
        split_dfs,
        merging.split_orphans(complaints_df.withColumns(updates), customers_df),
        strict=True,
    ):
        assert not expected_df.isEmpty()
        assert_tables_equal(actual_df, expected_df)
