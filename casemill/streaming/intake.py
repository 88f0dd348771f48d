"""Streaming jobs that ingest and clean cases and link them to customers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from casemill.concurrency import run_concurrently
from casemill.functions.identifiers import fingerprint
from casemill.functions.phones import format_phone
from casemill.operators.cleaning import clean_columns, content_columns
from casemill.operators.clients import link_profiles
from casemill.operators.model import with_customer_id
from casemill.operators.sheets import (
    is_excluded,
    merge_sheets,
    rejected_files,
    validate_files,
)
from casemill.operators.turnaround import repair_turnaround
from casemill.plans.modelling import PHONE_DIRECTORY
from casemill.plans.staging import REJECTED_FILES, STAGED_CASES
from casemill.schema import EXCLUDED_SHEETS
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse
from casemill.streaming.batches import (
    append_batch,
    batch_writer,
    cached,
    deduplicate_stream,
)

RAW_CASES = "raw_cases"
LINKED_CASES = "linked_cases"
UNLINKED_CASES = "unlinked_cases"


def load_sheet_inbox(
    files: DataFrame,
    warehouse: Warehouse,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
) -> DataStreamWriter:
    """Append schema-aligned rows from incoming sheet files to the raw table, and quarantine rejected files."""

    def write_batch(batch: DataFrame, target: Warehouse, tag: str) -> None:
        append_batch(REJECTED_FILES, rejected_files(validate_files(batch)), target, tag)
        append_batch(RAW_CASES, merge_sheets(batch, excluded_sheets), target, tag)

    return batch_writer(files, warehouse, RAW_CASES, write_batch)


def stage_new_cases(
    rows: DataFrame,
    warehouse: Warehouse,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
) -> DataStreamWriter:
    """Clean and deduplicate cases, repair their turnaround times and append them to the staging table.

    The deduplication state stores only fingerprints.
    """
    columns = content_columns(rows)
    cases = clean_columns(rows.filter(~is_excluded(excluded_sheets))).withColumn(
        "case", fingerprint(*columns)
    )
    new_cases = repair_turnaround(
        deduplicate_stream(cases.select(*columns, "case"), ["case"])
    ).select(*columns)
    return batch_writer(
        new_cases, warehouse, STAGED_CASES, partial(append_batch, STAGED_CASES)
    )


def linked_customers(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "linked_customers", ["identity_key"])


def link_arriving_cases(
    rows: DataFrame,
    warehouse: Warehouse,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
) -> DataStreamWriter:
    """Append each case with its profile and customer ID, and upsert one row per customer.

    Profiles are looked up in a snapshot of the phone directory taken at job start. IDs are derived from the identity
    alone, so the job is stateless. Rows without a valid phone number are quarantined unchanged.
    """
    phone_directory = warehouse.read(PHONE_DIRECTORY)
    phone = format_phone(col("number"))

    def write_batch(batch: DataFrame, target: Warehouse, tag: str) -> None:
        with cached(batch.select("row_id", phone.alias("number"))) as case_phones:
            linked_cases = with_customer_id(
                link_profiles(case_phones.dropna(), phone_directory)
            )
            tables = {
                LINKED_CASES: linked_cases,
                UNLINKED_CASES: batch.filter(phone.isNull()),
            }
            run_concurrently(
                target.spark,
                *(
                    partial(append_batch, *table, target, tag)
                    for table in tables.items()
                )
            )
        linked_customers(target).upsert(
            target.read(LINKED_CASES, tag).drop("row_id", "number").distinct(), tag
        )

    return batch_writer(
        rows.filter(~is_excluded(excluded_sheets)),
        warehouse,
        linked_customers(warehouse).name,
        write_batch,
    )
