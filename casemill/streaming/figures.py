"""Streaming metrics for the live dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, window
from pyspark.sql.streaming import DataStreamWriter

from casemill.functions.measures import is_resolved, percentage_sql
from casemill.operators.cleaning import clean_columns
from casemill.schema import UNKNOWN
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse
from casemill.streaming.batches import deduplicate_stream, upsert_writer


def regional_figures(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "regional_figures", ["region"])


def keep_regional_figures(
    complaints: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update the regional report as complaints are loaded.

    Streaming aggregations do not support distinct counts, so each customer's first occurrence in a region is added
    to the aggregation as a separate row. This keeps the count exact without storing a customer set in any state entry.
    """
    regional_complaints = complaints.filter(col("region") != UNKNOWN)
    customers = regional_complaints.select(
        "complaint_id", "region", "customer_id"
    ).dropna()
    unique_customers = deduplicate_stream(
        customers, ["region", "customer_id"], "complaint_id"
    ).drop("complaint_id")
    metrics = (
        regional_complaints.select(
            "complaint_id", "region", "status", "turnaround_time"
        )
        .unionByName(unique_customers, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            count("complaint_id").alias("total_complaints"),
            count("customer_id").alias("unique_customers"),
            avg("turnaround_time").alias("avg_turnaround_time"),
            count_if(is_resolved()).alias("resolved_count"),
        )
        .withColumn(
            "resolution_rate",
            expr(percentage_sql("resolved_count", "total_complaints")),
        )
    )
    return upsert_writer(metrics, regional_figures(warehouse))


def intake_windows(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "intake_windows", ["window_start", "complaint_source"])


def keep_intake_windows(
    rows: DataFrame,
    warehouse: Warehouse,
    length: str = "1 hour",
    every: str = "15 minutes",
) -> DataStreamWriter:
    """Count entries per channel, and those without a valid phone number, over sliding event-time windows."""
    entries = clean_columns(rows.select("entered_at", "complaint_source", "number"))
    counts = entries.groupBy(
        window("entered_at", length, every), "complaint_source"
    ).agg(
        count("*").alias("entries"), count_if(isnull("number")).alias("without_number")
    )
    windows = counts.select(
        col("window.start").alias("window_start"), *counts.drop("window").columns
    )
    return upsert_writer(windows, intake_windows(warehouse))
