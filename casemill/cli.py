"""Command-line interface to build, update, query or export the model, or run a predefined query."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casemill.errors import CasemillError
from casemill.functions.regions import RegionRule
from casemill.plans.full_run import PHASES, audit_run, full_run
from casemill.plans.incremental_run import incremental_run
from casemill.plans.modelling import COMPLAINTS, CUSTOMERS
from casemill.plans.publishing import export_tables, register_warehouse, run_sql
from casemill.queries.catalogue import get_all_queries
from casemill.schema import EXCLUDED_SHEETS
from casemill.session import start_session
from casemill.sources.database import Database
from casemill.sources.files import require_path
from casemill.sources.warehouse import Warehouse

log = logging.getLogger("casemill")

# A password passed on the command line would be visible in the process list.
PASSWORD_ENV_VAR = "CASEMILL_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(options.log_level)
    try:
        options.command(options)
    except (CasemillError, AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    spark = start_session()
    run = full_run(
        options.source,
        _read_clients(spark, options),
        Warehouse(spark, options.target, options.namespace),
        source_format=options.format,
        excluded_sheets=options.exclude_sheets,
        run_date=options.run_date,
        regions=RegionRule(exact_first=options.keep_exact_regions),
        keep_extra_columns=options.keep_extra_columns,
        run_id=options.run_id,
        last_phase=options.last_phase,
    )
    if run.has_finished("integrate"):
        audit_run(run).show(truncate=False)


def _update(options: argparse.Namespace) -> None:
    spark = start_session()
    target = Warehouse(spark, options.target, options.namespace)
    if not (options.customers and options.complaints):
        register_warehouse(target)
    existing_tables = (
        (
            spark.read.parquet(require_path(spark, path))
            if path
            else target.catalog.read(table)
        )
        for table, path in (
            (CUSTOMERS, options.customers),
            (COMPLAINTS, options.complaints),
        )
    )
    cases = spark.read.parquet(require_path(spark, options.cases))
    clients = _read_clients(spark, options)
    run = incremental_run(
        cases,
        *existing_tables,
        clients,
        target,
        run_date=options.run_date,
        run_id=options.run_id,
    )
    run.counts().show(100, truncate=False)


def _read_clients(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.clients_url:
        return spark.read.parquet(require_path(spark, options.clients))
    database = Database(
        options.clients_url, options.clients_user, os.environ.get(PASSWORD_ENV_VAR)
    )
    return database.read(spark, options.clients, options.clients_hash)


def _sql(options: argparse.Namespace) -> None:
    warehouse = Warehouse(start_session(), options.target, options.namespace)
    register_warehouse(warehouse)
    _write_or_show(run_sql(warehouse, options.statement), options)


def _export(options: argparse.Namespace) -> None:
    warehouse = Warehouse(start_session(), options.target, options.namespace)
    database = Database(options.url, options.user, os.environ.get(PASSWORD_ENV_VAR))
    export_tables(warehouse, options.names, database, options.mode)


def _query(options: argparse.Namespace) -> None:
    _write_or_show(
        get_all_queries()[options.name](start_session(), options.data), options
    )


def _list(_: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--target", required=True, help="root folder of the warehouse")
    target.add_argument(
        "--namespace",
        default="support",
        help="namespace in the warehouse (default: %(default)s)",
    )
    job = argparse.ArgumentParser(add_help=False, parents=[target])
    job.add_argument(
        "--clients",
        required=True,
        help="path of the client list as Parquet, or its table in a database",
    )
    job.add_argument(
        "--clients-url", help="JDBC address of the database that holds the client list"
    )
    job.add_argument(
        "--clients-user",
        help=f"its user, whose password is read from ${PASSWORD_ENV_VAR}",
    )
    job.add_argument(
        "--clients-hash",
        default="hashtext(profile_id)",
        help="its SQL for a number to share rows out by",
    )
    job.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="date for undated complaints (default: today)",
    )
    job.add_argument(
        "--run-id", help="name of the run; that of a stopped run resumes it"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of printing it",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="casemill", description="Clean, link and report on customer-support cases."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run",
        parents=[job],
        help="load sheets into a checked model and publish its reports",
    )
    run.add_argument("--source", required=True, help="path of the sheets")
    run.add_argument(
        "--format",
        default="table",
        choices=("table", "csv", "xlsx"),
        help="how the sheets are stored",
    )
    run.add_argument(
        "--exclude-sheets",
        nargs="*",
        default=EXCLUDED_SHEETS,
        metavar="SHEET",
        help="sheets to skip",
    )
    run.add_argument(
        "--last-phase", default=PHASES[-1], choices=PHASES, help="stop after this phase"
    )
    run.add_argument(
        "--keep-exact-regions",
        action="store_true",
        help="never change a region that is spelt officially",
    )
    run.add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="stage the columns that desks have added too",
    )
    run.set_defaults(command=_run)

    update = commands.add_parser(
        "update",
        parents=[job],
        help="merge new cases into a stored model and republish it",
    )
    update.add_argument(
        "--cases", required=True, help="path of the new case rows, as Parquet"
    )
    update.add_argument(
        "--customers",
        help="path of the stored customers (default: those that the target published)",
    )
    update.add_argument(
        "--complaints", help="path of the stored complaints (default: likewise)"
    )
    update.set_defaults(command=_update)

    sql = commands.add_parser(
        "sql",
        parents=[target, output],
        help="run SQL on a warehouse's tables and reports",
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_sql)

    export = commands.add_parser(
        "export",
        parents=[target],
        help="copy tables or reports to a relational database",
    )
    export.add_argument(
        "names",
        nargs="+",
        metavar="NAME",
        help="what to copy to the schema named like the namespace",
    )
    export.add_argument("--url", required=True, help="JDBC address of the database")
    export.add_argument(
        "--user", help=f"its user, whose password is read from ${PASSWORD_ENV_VAR}"
    )
    export.add_argument(
        "--mode",
        default="fail",
        choices=("fail", "replace", "append"),
        help="if a table is present",
    )
    export.set_defaults(command=_export)

    query = commands.add_parser(
        "query", parents=[output], help="run a ready-made query"
    )
    query.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.set_defaults(command=_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser
