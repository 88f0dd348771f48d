"""Queries that validate, repair and update the stored customers and complaints tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from casemill.operators import clients, constraints
from casemill.operators.cleaning import clean_cases
from casemill.operators.merging import OUTCOME_COLUMNS
from casemill.plans import staging, upkeep
from casemill.plans.modelling import COMPLAINTS, CUSTOMERS
from casemill.plans.run_log import Run
from casemill.queries import inputs
from casemill.schema import CALLER_DETAILS
from casemill.sources.warehouse import Warehouse


def sync_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's profile ID after a phone lookup in the client list, with a ``changed`` flag."""
    return _sync(spark, data_dir, clients.sync_profile_ids, "profile_id")


def sync_second_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's secondary phone after syncing it from the client profile, with a ``changed`` flag."""
    return _sync(spark, data_dir, clients.sync_second_numbers, "number2")


def repair_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in required columns and return the rows of both tables with their stored and new customer IDs."""
    target = Warehouse.fresh(spark, "repair")
    customer_records = inputs.customer_records(spark, data_dir)
    complaints = inputs.complaints(spark, data_dir)
    Run(target).phase(
        "repair_nulls",
        lambda: upkeep.repair_nulls(
            customer_records, complaints, target, inputs.RUN_DATE
        ),
    )
    stored_id = col("customer_id").alias("stored_customer_id")
    customers = target.read(CUSTOMERS).join(
        customer_records.select("record_id", stored_id), "record_id"
    )
    combined_df = upkeep.union_tables(
        customers, target.read(COMPLAINTS).select("*", stored_id)
    )
    new_id = when(isnull("stored_customer_id"), col("customer_id")).alias(
        "new_customer_id"
    )
    return combined_df.select(
        "table_name", "source_id", "name", "log_date", "stored_customer_id", new_id
    )


def constraint_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each not-null, primary key and foreign key constraint. If ``strict``, raise on any."""
    tables = inputs.customer_records(spark, data_dir), inputs.complaints(
        spark, data_dir
    )
    if strict:
        constraints.enforce_constraints(*tables)
    return constraints.count_constraint_violations(*tables)


def relink_orphan_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned complaints, with a new customer ID where the phone number matches exactly one customer."""
    customers = inputs.customer_records(spark, data_dir)
    complaints = inputs.complaints(spark, data_dir)
    return upkeep.relink_orphans(
        customers, complaints, Warehouse.fresh(spark, "relink")
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this year's callers into a copy of the stored customers and return the result."""
    target = Warehouse.fresh(spark, "merge")
    target.write(CUSTOMERS, inputs.customer_records(spark, data_dir))
    cases = clean_cases(
        inputs.repartitioned_case_rows(spark, data_dir),
        keep=("number", *CALLER_DETAILS),
    )
    return upkeep.merge_callers(cases, target).select(
        "record_id", "number", "customer_id", *CALLER_DETAILS, "action"
    )


def merge_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this year's cases into a copy of the stored complaints and return the result."""
    target = Warehouse.fresh(spark, "merge")
    target.write(COMPLAINTS, inputs.complaints(spark, data_dir))
    staging.stage_cases(
        clean_cases(inputs.repartitioned_case_rows(spark, data_dir)), target
    )
    merged_df = upkeep.merge_cases(target.read(staging.STAGED_CASES), target)
    return merged_df.select(
        "complaint_id", "row_id", "action", "number", "log_date", *OUTCOME_COLUMNS
    )


def _sync(
    spark: SparkSession, data_dir: str, sync: upkeep.SyncFunction, column: str
) -> DataFrame:
    tables = inputs.customer_records(spark, data_dir), inputs.complaints(
        spark, data_dir
    )
    synced_df = upkeep.sync_with_clients(
        sync, *tables, inputs.clients(spark, data_dir), Warehouse.fresh(spark, "sync")
    )
    return synced_df.select("table_name", "source_id", column, "changed")
