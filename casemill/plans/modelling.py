"""Model and integrate phases: split cases into customers and complaints, link them to clients, and assign ids."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from casemill.concurrency import run_concurrently
from casemill.operators.clients import link_profiles, build_phone_lookup
from casemill.operators.constraints import enforce_constraints
from casemill.operators.model import (
    SplitRule,
    deduplicate_by_identity,
    reorder_columns,
    integrate_complaints,
    integrate_customers,
    split_cases,
)
from casemill.operators.skew import can_broadcast
from casemill.plans.run_log import Counts
from casemill.schema import COMPLAINT_COLUMNS, CUSTOMER_COLUMNS
from casemill.sources.scratch import materialize
from casemill.sources.warehouse import Warehouse

CUSTOMERS = "customers"
COMPLAINTS = "complaints"
PHONE_DIRECTORY = "phone_directory"

COLUMN_ORDER = {
    CUSTOMERS: (*CUSTOMER_COLUMNS, "identity_key"),
    COMPLAINTS: (*COMPLAINT_COLUMNS, "identity_key"),
}

# Columns that staff use for point lookups on the final tables.
SEARCH_COLUMNS = ("customer_id", "profile_id", "number")


def write_phone_lookup(clients: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Persist the client phone lookup so that all tables join to the same snapshot and its size is known."""
    return warehouse.store(PHONE_DIRECTORY, build_phone_lookup(clients))


def write_linked_rows(rows: DataFrame, warehouse: Warehouse, table: str) -> Counts:
    """Overwrite ``table`` with rows linked to the client list, and count how many matched a profile."""
    observation = Observation()
    row_count = warehouse.write(
        table,
        rows.observe(observation, count("profile_id").alias(f"{table}_with_profile")),
    )
    return {table: row_count, **observation.get}


def build_model(
    cases: DataFrame,
    clients: DataFrame,
    warehouse: Warehouse,
    split: SplitRule = split_cases,
    tables: Sequence[str] = (CUSTOMERS, COMPLAINTS),
    reset: bool = False,
) -> Counts:
    """Split cleaned cases, link both outputs to the client list by phone, and overwrite the selected ``tables``.

    ``split`` accepts a custom split rule. ``reset`` empties the namespace first.
    """
    outputs = dict(zip((CUSTOMERS, COMPLAINTS), split(cases), strict=True))
    if reset:
        warehouse.reset()
    phone_lookup = write_phone_lookup(clients, warehouse)
    if CUSTOMERS in tables and not can_broadcast(phone_lookup):
        # Materialize so that hot key detection does not repeat the cleaning and the shuffle that deduplicates callers.
        outputs[CUSTOMERS] = materialize(outputs[CUSTOMERS])
    counts: dict[str, int] = {}
    for table in tables:
        linked = link_profiles(outputs[table], phone_lookup)
        counts |= write_linked_rows(
            reorder_columns(linked, COLUMN_ORDER[table]), warehouse, table
        )
    return counts


def write_model(
    warehouse: Warehouse, customers: DataFrame, complaints: DataFrame | None = None
) -> Counts:
    """Overwrite the model tables, then raise if the written data violates any constraint."""
    tables = (
        {CUSTOMERS: customers}
        if complaints is None
        else {CUSTOMERS: customers, COMPLAINTS: complaints}
    )
    ordered = {
        table: reorder_columns(rows, COLUMN_ORDER[table])
        for table, rows in tables.items()
    }
    if complaints is not None:
        # Sort by date so that a month filter can skip the data pages of other months.
        ordered[COMPLAINTS] = ordered[COMPLAINTS].sortWithinPartitions("log_date")
    counts = warehouse.write_all(ordered, searched_by=SEARCH_COLUMNS)
    enforce_constraints(*map(warehouse.read, tables))
    return counts


def integrate_records(
    customers: DataFrame, complaints: DataFrame, warehouse: Warehouse, run_date: date
) -> Counts:
    """Rebuild the ids of existing customer and complaint records from their profiles and phone numbers."""

    def count_inputs() -> Counts:
        row_count, linked_count = customers.agg(count("*"), count("profile_id")).first()
        return {
            "customer_rows": row_count,
            "customer_rows_with_profile": linked_count,
            "complaint_rows": complaints.count(),
        }

    def rebuild_model() -> Counts:
        unique_customers = materialize(
            deduplicate_by_identity(customers, ["record_id"])
        )
        linked_complaints = integrate_complaints(
            complaints, unique_customers, "complaint_id", run_date
        )
        return write_model(
            warehouse, integrate_customers(unique_customers), linked_complaints
        )

    input_counts, output_counts = run_concurrently(
        warehouse.spark, count_inputs, rebuild_model
    )
    return {**input_counts, **output_counts}
