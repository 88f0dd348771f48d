"""Entity resolution queries: golden records and attribute history per caller, and duplicate id detection."""

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import callers, identities, name_matching
from casemill.operators.cleaning import clean_cases
from casemill.plans import upkeep
from casemill.queries import inputs
from casemill.schema import CALLER_DETAILS
from casemill.sources.warehouse import Warehouse


def best_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record per phone number from its most frequent values, with a count of conflicting attributes."""
    return callers.build_golden_records(
        clean_cases(
            inputs.repartitioned_case_rows(spark, data_dir),
            keep=("number", *CALLER_DETAILS),
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of account type and branch for each phone number."""
    cases = clean_cases(
        inputs.repartitioned_case_rows(spark, data_dir),
        keep=("number", "log_date", *callers.TRACKED_ATTRIBUTES),
    )
    return Warehouse.fresh(spark, "history").store(
        "customer_history", callers.build_attribute_history(cases)
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored customers with similar names and the same birth date and branch."""
    return name_matching.find_similar_customers(inputs.customers(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client profiles that are connected by shared phone numbers."""
    return identities.cluster_profiles(inputs.clients(spark, data_dir))


def consolidate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complaints remapped to surviving customer ids, and return each stored customer's surviving id."""
    customers = inputs.customer_records(spark, data_dir)
    complaints = inputs.complaints(spark, data_dir)
    return upkeep.consolidate_customer_ids(
        customers, complaints, Warehouse.fresh(spark, "consolidation")
    )
