"""Incrementally refresh the materialized monthly summary on each load instead of rebuilding it."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, desc, expr

from casemill.functions.measures import (
    log_month,
    mean_turnaround,
    month_label_sql,
    turnaround_partial_aggs,
)
from casemill.plans.modelling import COMPLAINTS
from casemill.plans.publishing import MONTHLY_SUMMARY, register_warehouse
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse

MONTHLY_TALLIES = "monthly_tallies"


def get_summary_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "monthly_summary", ["month_start"])


def refresh_summary(batch: DataFrame, batch_id: str, warehouse: Warehouse) -> None:
    """Apply a batch of complaints to the summary, updating only the affected months. Idempotent per ``batch_id``.

    Distinct customer counts are not additive across batches, so each batch stores partial aggregates per month and
    customer. The affected months are re-aggregated from these, and the result overwrites the published summary (one
    row per month). Historical complaints are read only once after each model publish, to seed the aggregates.
    """
    summary = get_summary_table(warehouse)
    published = warehouse.current_writes(MONTHLY_SUMMARY)
    if published and not published[0].tag:
        register_warehouse(warehouse)
        seed_tag = f"published.{published[0].serial}"
        warehouse.write(
            MONTHLY_TALLIES,
            _compute_partial_aggregates(warehouse.catalog.read(COMPLAINTS)),
            "replace",
            seed_tag,
        )
        summary.replace(
            _aggregate_by_month(warehouse.read(MONTHLY_TALLIES, seed_tag)), seed_tag
        )
    warehouse.write(
        MONTHLY_TALLIES, _compute_partial_aggregates(batch), "append", batch_id
    )

    # Distinct months are few enough to collect. Filtering on literals lets the scan skip other months' data pages.
    affected_months = (
        warehouse.read(MONTHLY_TALLIES, batch_id)
        .agg(collect_set("month_start"))
        .first()[0]
    )
    summary.upsert(
        _aggregate_by_month(
            warehouse.read(MONTHLY_TALLIES).filter(
                col("month_start").isin(affected_months)
            )
        ),
        batch_id,
    )
    warehouse.write(
        MONTHLY_SUMMARY,
        summary.read().orderBy(desc("month_start")),
        "replace",
        batch_id,
    )
    warehouse.expose(MONTHLY_SUMMARY)
    warehouse.fold(MONTHLY_TALLIES)


def backfill_summary(
    complaints: DataFrame, warehouse: Warehouse, num_batches: int = 3
) -> DataFrame:
    """Backfill the summary from all existing complaints in ``num_batches`` consecutive id ranges, and return it."""
    min_id, max_id = (
        bound or 0
        for bound in complaints.agg(
            F.min("complaint_id"), F.max("complaint_id")
        ).first()
    )
    boundaries = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(boundaries):
        batch = complaints.filter(col("complaint_id").between(start, end - 1))
        refresh_summary(batch, f"{start}_{end - 1}", warehouse)
    return get_summary_table(warehouse).read()


def _compute_partial_aggregates(complaints: DataFrame) -> DataFrame:
    dated = complaints.dropna(subset=["log_date"])
    partial_aggs = dated.groupBy(log_month(), "customer_id").agg(
        count("*").alias("logged"), *turnaround_partial_aggs()
    )
    return partial_aggs.sortWithinPartitions("month_start")


def _aggregate_by_month(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy(
        "month_start", expr(month_label_sql("month_start")).alias("month")
    ).agg(
        F.sum("logged").alias("total_complaints"),
        count_distinct("customer_id").alias("unique_customers"),
        mean_turnaround(),
    )
