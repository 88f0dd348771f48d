"""Queries that run the pipeline end to end, or one of its four phases in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, map_keys, map_values

from casemill.functions.identifiers import identity_key
from casemill.functions.measures import is_resolved
from casemill.operators import model
from casemill.operators.cleaning import clean_cases
from casemill.operators.model import SplitRule, reorder_columns, split_cases
from casemill.plans import full_run as job
from casemill.plans import incremental_run as upkeep_job
from casemill.plans import modelling, publishing, staging
from casemill.plans.modelling import COMPLAINTS, CUSTOMERS
from casemill.plans.run_log import Run
from casemill.queries import inputs
from casemill.schema import CALLER_DETAILS, EXTRA
from casemill.sources.files import get_table_path
from casemill.sources.warehouse import Warehouse

# Pre-aggregate before each join to avoid data skew from hot customer keys and large regions.
SLOW_BRANCHES = """
    WITH by_customer AS (
        SELECT customer_id, region, turnaround_time, count(*) AS logged FROM vw_complaint_summary GROUP BY ALL
    ),
    by_branch AS (
        SELECT branch, region, turnaround_time, sum(logged) AS logged
        FROM by_customer JOIN customers USING (customer_id)
        GROUP BY ALL
    )
    SELECT branch, sum(logged) AS complaints,
           sum(if(turnaround_time > avg_turnaround_time, logged, 0)) AS slower_than_region
    FROM by_branch JOIN vw_regional_stats USING (region)
    GROUP BY branch
"""


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the sheet files and return the published customer overview."""
    run = _run_job(data_dir, Warehouse.fresh(spark, "full_run"))
    overview = run.warehouse.catalog.read("vw_customer_overview")
    return overview.select(
        identity_key(col("profile_id"), col("number")).alias("identity_key"), "*"
    )


def resume_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after staging, resume it, and return the published monthly trends."""
    partial_run = _run_job(
        data_dir, Warehouse.fresh(spark, "resumed_run"), last_phase="stage"
    )
    resumed_run = _run_job(data_dir, partial_run.warehouse, run_id=partial_run.run_id)
    return resumed_run.warehouse.catalog.read("vw_monthly_trends")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the row count reconciliation from its audit table."""
    return job.audit_run(
        _run_job(data_dir, Warehouse.fresh(spark, "audited_run"))
    ).drop("run_id")


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this year's cases into the stored model and return each surviving customer with its complaint counts."""
    target = Warehouse.fresh(spark, "incremental_run")
    cases = inputs.repartitioned_case_rows(spark, data_dir)
    stored_tables = inputs.customer_records(spark, data_dir), inputs.complaints(
        spark, data_dir
    )
    upkeep_job.incremental_run(
        cases,
        *stored_tables,
        inputs.clients(spark, data_dir),
        target,
        run_date=inputs.RUN_DATE
    )
    count_exprs = {
        "total_complaints": count("*"),
        "inserted_complaints": count_if(col("action") == "inserted"),
        "resolved_complaints": count_if(is_resolved()),
    }
    agg_exprs = {**count_exprs, "last_complaint_date": F.max("log_date")}
    complaint_stats = (
        target.read(COMPLAINTS)
        .groupBy("customer_id")
        .agg(*(agg_exprs[name].alias(name) for name in agg_exprs))
    )
    customers = (
        target.read(CUSTOMERS)
        .join(complaint_stats, "customer_id", "left")
        .fillna(0, list(count_exprs))
    )
    id_columns = (
        "identity_key",
        "record_id",
        "stored_customer_id",
        "customer_id",
        "profile_id",
    )
    return customers.select(*id_columns, "name", "number", "number2", *agg_exprs)


def load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase one: merge, clean, deduplicate and repair the sheet records, and return the staging table."""
    target = Warehouse.fresh(spark, "staging")
    Run(target).phase(
        "stage",
        lambda: staging.stage_sheets(inputs.sheet_files(spark, data_dir), target),
    )
    return target.read(staging.STAGED_CASES)


def stage_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase one: build the staging table, returning extra columns added by desks as arrays of names and values."""
    target = Warehouse.fresh(spark, "staging")
    files = inputs.sheet_files(spark, data_dir)
    Run(target).phase(
        "stage", lambda: staging.stage_sheets(files, target, keep_extra_columns=True)
    )
    array_columns = {"extra_names": map_keys(EXTRA), "extra_values": map_values(EXTRA)}
    return target.read(staging.STAGED_CASES).withColumns(array_columns).drop(EXTRA)


def build_model_customers(
    spark: SparkSession, data_dir: str, split: SplitRule = split_cases
) -> DataFrame:
    """Phase two: extract distinct caller details from the cleaned cases and link them to client profiles."""
    target = Warehouse.fresh(spark, "model")
    cases = clean_cases(inputs.repartitioned_case_rows(spark, data_dir))
    clients = inputs.clients(spark, data_dir)
    Run(target).phase(
        "model",
        lambda: modelling.build_model(
            cases, clients, target, split, [CUSTOMERS], reset=True
        ),
    )
    return target.read(CUSTOMERS).select(
        "number", *CALLER_DETAILS, "profile_id", "number2"
    )


def build_model_complaints(
    spark: SparkSession, data_dir: str, split: SplitRule = split_cases
) -> DataFrame:
    """Phase two: build one complaint per cleaned and repaired case, linked to client profiles."""
    target = Warehouse.fresh(spark, "model")
    run = Run(target)
    run.phase(
        "stage",
        lambda: staging.stage_cases(
            clean_cases(inputs.repartitioned_case_rows(spark, data_dir)), target
        ),
    )
    cases = target.read(staging.STAGED_CASES)
    clients = inputs.clients(spark, data_dir)
    run.phase(
        "model",
        lambda: modelling.build_model(cases, clients, target, split, [COMPLAINTS]),
    )
    return reorder_columns(target.read(COMPLAINTS), ["row_id"])


def integrate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase three: deduplicate customers by profile or phone, assign new ids, and return the validated table."""
    target = Warehouse.fresh(spark, "integration")
    deduplicated_customers = model.deduplicate_by_identity(
        inputs.customer_records(spark, data_dir), ["record_id"]
    )
    modelling.write_model(target, model.integrate_customers(deduplicated_customers))
    return target.read(CUSTOMERS)


def integrate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase three: remap complaints to the new customer ids and return the validated table."""
    target = Warehouse.fresh(spark, "integration")
    customers = inputs.customer_records(spark, data_dir)
    complaints = inputs.complaints(spark, data_dir)
    Run(target).phase(
        "integrate",
        lambda: modelling.integrate_records(
            customers, complaints, target, inputs.RUN_DATE
        ),
    )
    return target.read(COMPLAINTS)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase four: publish the five views and the monthly summary over the stored records, and count their rows."""
    return publishing.count_report_rows(_publish_records(spark, data_dir))


def run_sql_statement(
    spark: SparkSession, data_dir: str, statement: str = SLOW_BRANCHES
) -> DataFrame:
    """Run a SQL statement against the stored records and their reports. The default compares branch turnaround."""
    return publishing.run_sql(_publish_records(spark, data_dir), statement)


def _run_job(data_dir: str, target: Warehouse, **options: str) -> Run:
    source_path = get_table_path(target.spark, data_dir, "sheet_files")
    clients = inputs.clients(target.spark, data_dir)
    return job.full_run(
        source_path, clients, target, run_date=inputs.RUN_DATE, **options
    )


def _publish_records(spark: SparkSession, data_dir: str) -> Warehouse:
    target = Warehouse.fresh(spark, "reports")
    target.write(CUSTOMERS, inputs.customers(spark, data_dir))
    target.expose(CUSTOMERS)
    complaints_path = get_table_path(spark, data_dir, "complaint_records")
    target.catalog.put_table(
        COMPLAINTS, complaints_path, spark.read.parquet(complaints_path).schema
    )
    publishing.publish_reports(target)
    return target
