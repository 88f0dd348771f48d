"""The whole upkeep job: bring new cases into a stored model without rebuilding it, check it and republish."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casemill.operators import constraints, merging
from casemill.operators.cleaning import clean_cases
from casemill.operators.clients import (
    CLIENT_PHONE_COLUMNS,
    sync_profile_ids,
    sync_second_numbers,
)
from casemill.operators.identities import remap_customer_ids
from casemill.operators.model import retired_ids, split_duplicate_candidates
from casemill.plans.modelling import COMPLAINTS, CUSTOMERS, write_model
from casemill.plans.publishing import register_warehouse, publish_model
from casemill.plans.run_log import Counts, Run
from casemill.plans.staging import STAGED_CASES, stage_cases
from casemill.plans.upkeep import ROW_KEYS, UNIDENTIFIED_CASES, quarantine_orphans
from casemill.sources.scratch import materialize
from casemill.sources.warehouse import Warehouse

MERGED_CUSTOMERS = "merged_customers"
MERGED_COMPLAINTS = "merged_complaints"
COMPLAINT_LINKS = "complaint_links"
RETIRED_IDS = "retired_ids"


def incremental_run(
    case_rows: DataFrame,
    customers: DataFrame,
    complaints: DataFrame,
    clients: DataFrame,
    target: Warehouse,
    *,
    run_date: date | None = None,
    run_id: str | None = None,
) -> Run:
    """Merge raw ``case_rows`` into the stored ``customers`` and ``complaints``, and publish the result in ``target``.

    Stored customers keep their ids, which also stay in ``stored_customer_id``. Where several turn out to have one
    profile or phone the most senior survives, and ``retired_ids`` maps the others to it. The client list, which may
    come from ``Database.read``, is read once. The stored tables may be the target's own. A run that stopped carries
    on from its first unfinished phase when started with its ``run_id``.
    """
    run = Run(target, run_id, {"run_date": run_date})
    if run.has_finished("publish"):
        register_warehouse(target)
    run.phase("stage", lambda: stage_cases(clean_cases(case_rows, sifted=True), target))
    run.phase(
        "merge",
        lambda: _merge(
            customers, complaints, clients, target, run_date or date.today()
        ),
    )
    run.phase("reconcile", lambda: _reconcile(target))
    run.phase("publish", lambda: publish_model(target))
    return run


def _merge(
    customers: DataFrame,
    complaints: DataFrame,
    clients: DataFrame,
    target: Warehouse,
    today: date,
) -> Counts:
    """Fold the staged cases into both tables, bring their client links up to date and fill required columns.

    The complaints' links are updated in a narrow table of their own, and reach the complaints in the next phase.
    """
    staged, clients = target.read(STAGED_CASES), materialize(
        clients.select("profile_id", *CLIENT_PHONE_COLUMNS)
    )

    def linked(rows: DataFrame, row_key: str) -> DataFrame:
        with_profiles = materialize(
            sync_profile_ids(rows, clients, row_key).drop("changed")
        )
        return sync_second_numbers(with_profiles, clients, row_key).drop(
            "changed", "identity_key"
        )

    stored = _ensure_row_key(customers, CUSTOMERS).withColumn(
        "stored_customer_id", col("customer_id")
    )
    # Finding the hot keys of each join reads its input again, which should not repeat the join before it.
    callers = materialize(
        merging.upsert_customers(
            stored, materialize(merging.get_latest_callers(staged))
        )
    )
    callers = linked(callers, ROW_KEYS[CUSTOMERS])
    cases = merging.merge_complaints(_ensure_row_key(complaints, COMPLAINTS), staged)
    unlinked = {
        name: lit(None).cast("string")
        for name in merging.LINK_COLUMNS
        if name not in cases.columns
    }
    cases = cases.withColumns(unlinked).drop("changed", "identity_key")
    tables = {
        MERGED_CUSTOMERS: constraints.fill_customer_ids(
            constraints.repair_customer_nulls(callers), "record_id"
        ),
        MERGED_COMPLAINTS: constraints.repair_complaint_nulls(cases, today),
        UNIDENTIFIED_CASES: merging.get_unidentified_cases(staged),
    }
    counts = target.write_all(tables)
    target.write(
        COMPLAINT_LINKS,
        linked(merging.get_distinct_links(target.read(MERGED_COMPLAINTS)), "link"),
    )
    return counts


def _reconcile(target: Warehouse) -> Counts:
    """Leave one customer per identity and give every complaint one. The phones of retired rows still relink orphans.

    A survivor's first row is senior to all the rows that take its id, so the first rows are picked only once.
    """
    records = target.read(MERGED_CUSTOMERS)
    sharing, alone = split_duplicate_candidates(records)
    retired = target.store(RETIRED_IDS, retired_ids(sharing))
    # Stacked, the customers' phones and the complaints' links take their surviving ids in one step.
    phones = records.select("customer_id", "number", lit(False).alias("is_link"))
    links = target.read(COMPLAINT_LINKS).withColumn("is_link", lit(True))
    moved = remap_customer_ids(
        links.unionByName(phones, allowMissingColumns=True), retired
    )
    phones = moved.filter("NOT is_link")
    links = moved.filter("is_link").drop("is_link")
    complaints = quarantine_orphans(
        phones, target.read(MERGED_COMPLAINTS), target, links
    )
    return write_model(
        target,
        alone.unionByName(sharing.join(retired, "customer_id", "anti")),
        complaints,
    )


def _ensure_row_key(rows: DataFrame, table: str) -> DataFrame:
    """A model that was built from sheets has no row keys, just as inserted rows have none."""
    return (
        rows
        if ROW_KEYS[table] in rows.columns
        else rows.withColumn(ROW_KEYS[table], lit(None).cast("bigint"))
    )
