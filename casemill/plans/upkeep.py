"""Maintenance jobs that keep the customer and complaint tables consistent and up to date.

Customers are keyed by ``record_id`` and complaints by ``complaint_id``, except for rows inserted by a merge, which
have no key. The inputs may be the warehouse's own tables, since these stay readable until the overwrite is
complete.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, isnull, lit

from casemill.operators import constraints, identities, merging
from casemill.operators.model import deduplicate_customers
from casemill.plans.modelling import COMPLAINTS, CUSTOMERS
from casemill.plans.run_log import Counts
from casemill.schema import ROW_KEY_COLUMNS
from casemill.sources.scratch import materialize
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Signature of the ``sync_`` operators: (stored table, client list, the table's row key).
SyncFunction = Callable[[DataFrame, DataFrame, str], DataFrame]

ROW_KEYS = {CUSTOMERS: "record_id", COMPLAINTS: "complaint_id"}

ORPHAN_LOG = "orphan_log"
QUARANTINED_COMPLAINTS = "quarantined_complaints"
UNIDENTIFIED_CASES = "unidentified_cases"
SURVIVING_IDS = "surviving_ids"


def union_tables(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Union customers and complaints, tagging each row with ``table_name`` and ``source_id``."""
    tagged_customers, tagged_complaints = (
        df.withColumns({"table_name": lit(table), "source_id": col(ROW_KEYS[table])})
        for table, df in ((CUSTOMERS, customers), (COMPLAINTS, complaints))
    )
    return tagged_customers.unionByName(tagged_complaints, allowMissingColumns=True)


def sync_with_clients(
    sync_fn: SyncFunction,
    customers: DataFrame,
    complaints: DataFrame,
    clients: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Apply ``sync_fn`` to both tables, write them, and return their union with the ``changed`` flag."""
    synced_tables = {
        CUSTOMERS: sync_fn(customers, clients, ROW_KEYS[CUSTOMERS]),
        COMPLAINTS: sync_fn(complaints, clients, ROW_KEYS[COMPLAINTS]),
    }
    warehouse.write_all(
        {table: df.drop("changed") for table, df in synced_tables.items()}
    )
    return union_tables(*synced_tables.values())


def repair_nulls(
    customers: DataFrame, complaints: DataFrame, warehouse: Warehouse, run_date: date
) -> Counts:
    """Fill nulls in the required columns, write both tables, and return the remaining null counts."""
    repaired_tables = {
        CUSTOMERS: constraints.fill_customer_ids(
            constraints.repair_customer_nulls(customers), ROW_KEYS[CUSTOMERS]
        ),
        COMPLAINTS: constraints.repair_complaint_nulls(complaints, run_date),
    }
    observations = {table: Observation() for table in repaired_tables}
    observed_tables = {
        table: df.observe(observations[table], *constraints.null_count_exprs(table))
        for table, df in repaired_tables.items()
    }
    warehouse.write_all(observed_tables)
    null_counts = observations[CUSTOMERS].get | observations[COMPLAINTS].get
    if any(null_counts.values()):
        log.warning(
            "Required columns still hold nulls: %s",
            {name: n for name, n in null_counts.items() if n},
        )
    return null_counts


def relink_orphans(
    customers: DataFrame, complaints: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write complaints that have a customer or can be relinked, quarantine the rest, and return the orphan log."""
    # Write the quarantine table first so that a failure between the two writes cannot lose complaints.
    warehouse.write(COMPLAINTS, quarantine_orphans(customers, complaints, warehouse))
    return warehouse.read(ORPHAN_LOG)


def quarantine_orphans(
    customers: DataFrame,
    complaints: DataFrame,
    warehouse: Warehouse,
    links: DataFrame | None = None,
) -> DataFrame:
    """Log all orphans, quarantine those whose phone does not identify a customer, and return the other complaints.

    If given, ``links`` is the updated ``get_distinct_links`` output, whose values are applied to the complaints first.
    """
    if links is None:
        valid_complaints, orphans = merging.split_orphans(complaints, customers)
    else:
        valid_complaints, orphans = merging.split_orphans_by_links(
            complaints, links, customers
        )
    log_columns = [
        name
        for name in complaints.columns
        if name in (*ROW_KEY_COLUMNS, "customer_id", "number")
    ]
    quarantined = orphans.filter(isnull("new_customer_id")).select(
        *complaints.columns, "reason"
    )
    orphan_log = orphans.select(*log_columns, "reason", "candidates", "new_customer_id")
    warehouse.write_all({ORPHAN_LOG: orphan_log, QUARANTINED_COMPLAINTS: quarantined})
    relinked = orphans.dropna(subset=["new_customer_id"]).withColumn(
        "customer_id", col("new_customer_id")
    )
    return valid_complaints.unionByName(relinked.select(*complaints.columns))


def merge_callers(cases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the callers from cleaned cases into the customers table and return the merged table."""
    callers = materialize(merging.get_latest_callers(cases))
    return warehouse.store(
        CUSTOMERS, merging.upsert_customers(warehouse.read(CUSTOMERS), callers)
    )


def merge_cases(staged_cases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge staged cases into the complaints table and return it. Store cases missing a phone or date separately."""
    warehouse.write(UNIDENTIFIED_CASES, merging.get_unidentified_cases(staged_cases))
    merged = merging.merge_complaints(
        warehouse.read(COMPLAINTS), merging.get_latest_entries(staged_cases)
    )
    return warehouse.store(COMPLAINTS, merged)


def consolidate_customer_ids(
    customers: DataFrame, complaints: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the mapping from customer id to surviving id, remap the complaints table, and return the mapping."""
    id_mapping = warehouse.store(
        SURVIVING_IDS,
        identities.resolve_surviving_ids(deduplicate_customers(customers), complaints),
    )
    warehouse.write(COMPLAINTS, identities.remap_customer_ids(complaints, id_mapping))
    return id_mapping
