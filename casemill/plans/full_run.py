"""Full load pipeline: build a validated customer and complaint model and its reports from the source sheets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casemill.errors import IntegrityError
from casemill.functions.regions import STANDARD_REGION_RULE, RegionRule
from casemill.operators.clients import link_profiles
from casemill.operators.constraints import repair_complaint_nulls
from casemill.operators.model import (
    deduplicate_by_identity,
    integrate_customers,
    split_cases,
    with_customer_id,
)
from casemill.operators.sheets import RECORD_ORDER
from casemill.operators.skew import can_broadcast, ensure_parallelism
from casemill.plans.modelling import (
    PHONE_DIRECTORY,
    write_linked_rows,
    write_model,
    write_phone_lookup,
)
from casemill.plans.publishing import register_warehouse, publish_model
from casemill.plans.run_log import Counts, Run
from casemill.plans.staging import STAGED_CASES, stage_sheets
from casemill.schema import EXCLUDED_SHEETS
from casemill.sources.files import Folder
from casemill.sources.scratch import materialize
from casemill.sources.sheet_files import SourceFormat, read_sheet_source
from casemill.sources.warehouse import Warehouse

PHASES = ("stage", "model", "integrate", "publish")

CUSTOMER_ROWS = "customer_rows"
RUN_AUDIT = "run_audit"

# Metrics for row count reconciliation: rows_merged = duplicates_removed + rows_without_number + complaints.
AUDIT_METRICS = (
    "files",
    "files_rejected",
    "rows_merged",
    "duplicates_removed",
    "rows_staged",
    "customer_rows",
    "customer_rows_with_profile",
    "rows_without_number",
    "customers",
    "complaints",
)


def full_run(
    source: str,
    clients: DataFrame,
    target: Warehouse,
    *,
    source_format: SourceFormat = "table",
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
    run_date: date | None = None,
    regions: RegionRule = STANDARD_REGION_RULE,
    keep_extra_columns: bool = False,
    run_id: str | None = None,
    last_phase: str = PHASES[-1],
) -> Run:
    """Load the sheets at ``source`` into ``target``, up to and including ``last_phase``.

    Undated complaints get ``run_date``, which defaults to today. Phases share data only through persisted tables,
    so an interrupted run resumes from its first incomplete phase when restarted with the same ``run_id``, source
    and settings. ``keep_extra_columns`` retains the sheets' non-standard columns in staging.
    """
    if last_phase not in PHASES:
        raise ValueError(
            f"Unknown phase {last_phase!r}: use one of {', '.join(PHASES)}"
        )

    def stage() -> Counts:
        files = ensure_parallelism(
            read_sheet_source(target.spark, source, source_format), "file_id"
        )
        return stage_sheets(files, target, excluded_sheets, regions, keep_extra_columns)

    phase_handlers = {
        "stage": stage,
        "model": lambda: _link_callers(clients, target),
        "integrate": lambda: _integrate(target, run_date or date.today()),
        "publish": lambda: publish_model(target),
    }
    settings = {
        "source": Folder(target.spark, source).path,
        "source_format": source_format,
        "excluded_sheets": sorted(excluded_sheets),
        "run_date": run_date,
        "regions": regions,
        "keep_extra_columns": keep_extra_columns,
    }
    run = Run(target, run_id, settings)
    if run.has_finished("publish"):
        register_warehouse(target)
    for phase in PHASES[: PHASES.index(last_phase) + 1]:
        run.phase(phase, phase_handlers[phase])
    return run


def audit_run(run: Run) -> DataFrame:
    """Idempotently append an integrated run's ``AUDIT_METRICS`` to the audit table and return the run's audit rows.

    Raises ``IntegrityError`` after the append if the counts do not reconcile with the merged row count.
    """
    if not run.has_finished("integrate"):
        raise ValueError(
            f"Run {run.run_id} cannot be audited before it has finished the phase integrate"
        )
    counts = run.counts().filter(col("metric").isin(*AUDIT_METRICS))
    run.warehouse.write(
        RUN_AUDIT,
        counts.select(lit(run.run_id).alias("run_id"), "*"),
        "append",
        run.run_id,
    )
    audit = run.warehouse.read(RUN_AUDIT).filter(col("run_id") == run.run_id)
    totals = dict(audit.select("metric", "total").collect())
    reconciled_count = (
        totals["duplicates_removed"]
        + totals["rows_without_number"]
        + totals["complaints"]
    )
    if reconciled_count != totals["rows_merged"]:
        raise IntegrityError(
            f"Run {run.run_id} merged {totals['rows_merged']} rows but accounts for {reconciled_count}"
        )
    return audit


def _link_callers(clients: DataFrame, target: Warehouse) -> Counts:
    callers, _ = split_cases(target.read(STAGED_CASES), RECORD_ORDER)
    phone_lookup = write_phone_lookup(clients, target)
    if not can_broadcast(phone_lookup):
        # Materialize so that hot key detection does not repeat the shuffle that deduplicates callers.
        callers = materialize(callers)
    return write_linked_rows(
        link_profiles(callers, phone_lookup), target, CUSTOMER_ROWS
    )


def _integrate(target: Warehouse, run_date: date) -> Counts:
    """Assign customer ids and write the model. Both tables come from the same rows, so they need not be joined."""
    _, complaints = split_cases(target.read(STAGED_CASES))
    linked = link_profiles(
        repair_complaint_nulls(complaints, run_date), target.read(PHONE_DIRECTORY)
    )
    unique_customers = deduplicate_by_identity(target.read(CUSTOMER_ROWS), RECORD_ORDER)
    return write_model(
        target, integrate_customers(unique_customers), with_customer_id(linked)
    )
