"""Incrementally merge new cases into stored tables and repair stored complaints without rebuilding the model."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from casemill.functions.identifiers import fingerprint, phone_key, ulid_of
from casemill.operators.sieves import (
    build_bloom_filter,
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
    sifted_first_per_key,
)
from casemill.operators.skew import first_per_key, join_lookup, get_salt_columns
from casemill.schema import CALLER_DETAILS, CASE_KEY, UNKNOWN
from casemill.sources.scratch import materialize

# Columns of a stored complaint that a follow-up entry overwrites.
OUTCOME_COLUMNS = ("status", "resolution_date", "turnaround_time")

# Columns that link a complaint to a customer and a client. Each combination is a *link*, often shared by many rows.
LINK_COLUMNS = ("customer_id", "profile_id", "number", "number2")


def has_case_key() -> Column:
    """Return whether a cleaned entry has the phone number and log date that identify a case."""
    return col("number").isNotNull() & col("log_date").isNotNull()


def get_unidentified_cases(cases: DataFrame) -> DataFrame:
    """Return the cleaned entries with an incomplete case key, each with a ``reason``."""
    reason = when(isnull("number"), "no_number").otherwise("no_log_date")
    return cases.filter(~has_case_key()).withColumn("reason", reason)


def get_latest_callers(cases: DataFrame) -> DataFrame:
    """Return the caller details from the latest entry for each phone number."""
    callers = cases.select("row_id", "number", *CALLER_DETAILS).dropna(
        subset=["number"]
    )
    return first_per_key(callers, ["number"], [desc("row_id")]).drop("row_id")


def get_latest_entries(cases: DataFrame, sifted: bool = True) -> DataFrame:
    """Return the latest entry per complete case key. ``sifted`` rescans ``cases``, so materialize them first."""
    deduplicate = sifted_first_per_key if sifted else first_per_key
    return deduplicate(cases.filter(has_case_key()), CASE_KEY, [desc("row_id")])


def upsert_customers(customers: DataFrame, callers: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_callers`` into customers by phone number, tagging each row's ``action``.

    Existing rows keep their ids and are updated with every detail the caller provided. Ids for new numbers also
    depend on a checksum of the existing ids, to avoid colliding with an earlier insert whose number was since edited.
    """
    target = customers.drop("action")
    source = callers.withColumn("name", nullif("name", lit(UNKNOWN)))
    updates = source.select("number", struct(*CALLER_DETAILS).alias("given"))
    joined = join_lookup(target, updates, ["number"], get_salt_columns(target))
    details = {name: coalesce(col("given")[name], name) for name in CALLER_DETAILS}
    is_unchanged = reduce(
        operator.and_, (value.eqNullSafe(col(name)) for name, value in details.items())
    )
    updated = joined.withColumns(
        {**details, "action": when(is_unchanged, "unchanged").otherwise("updated")}
    )

    checksum = target.agg(F.sum(xxhash64("customer_id").cast("decimal(28)"))).scalar()
    new_id = ulid_of(concat_ws("/", phone_key(col("number")), checksum))
    new_callers = callers.join(target.select("number").distinct(), "number", "anti")
    inserted = new_callers.withColumns(
        {"customer_id": new_id, "action": lit("inserted")}
    )
    return updated.drop("given").unionByName(inserted, allowMissingColumns=True)


def merge_complaints(complaints: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert each case's latest entry into complaints, tagging rows with their ``action`` and the entry's ``row_id``.

    Every existing row of a case takes the entry's outcome columns, including nulls; new cases are inserted. A single
    Bloom filter finds the cases that may have several entries or appear on both sides. Only those rows are ranked and
    joined, and they are materialized so that each step does not rescan the full tables.
    """
    case_hash = fingerprint(*CASE_KEY)
    key_columns = [col(name).cast("string") for name in CASE_KEY]
    valid_entries = entries.filter(has_case_key())
    bloom = build_duplicate_bloom_filter([complaints, valid_entries], key_columns)
    target, unmatched = split_by_bloom_filter(
        complaints.drop("row_id", "action").withColumn("case", case_hash),
        key_columns,
        bloom,
    )
    candidates, unique_entries = split_by_bloom_filter(
        valid_entries.withColumn("case", case_hash), key_columns, bloom
    )
    target, source = materialize(target), materialize(
        get_latest_entries(candidates, sifted=False)
    )
    outcomes = source.select(
        "case", "row_id", struct(*OUTCOME_COLUMNS).alias("outcome")
    )
    is_matched = col("row_id").isNotNull()
    updates = {
        name: when(is_matched, col("outcome")[name]).otherwise(col(name))
        for name in OUTCOME_COLUMNS
    }
    updated = join_lookup(
        target, outcomes, ["case"], get_salt_columns(target)
    ).withColumns({**updates, "action": when(is_matched, "matched").otherwise("kept")})
    shared_columns = [name for name in target.columns if name in source.columns]
    new_cases = source.join(
        target.select("case").distinct(), "case", "anti"
    ).unionByName(unique_entries)
    inserted = new_cases.select(
        *shared_columns, "row_id", lit("inserted").alias("action")
    )
    unchanged = unmatched.withColumn("action", lit("kept"))
    remaining = unchanged.unionByName(inserted, allowMissingColumns=True)
    return updated.unionByName(remaining, allowMissingColumns=True).drop(
        "case", "outcome"
    )


def split_orphans(
    complaints: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split complaints into those that reference an existing customer and orphans. No unique row key is required.

    Orphans also get a ``reason``, the number of customers with the same phone number (``candidates``), and a
    ``new_customer_id`` if there is exactly one such customer.
    """
    customers_with_id = customers.dropna(subset=["customer_id"])
    referenced_ids, known_ids = (
        df.select("customer_id").dropna().distinct()
        for df in (complaints, customers_with_id)
    )
    unknown_ids = materialize(
        referenced_ids.join(known_ids, "customer_id", "anti").withColumn(
            "is_unknown", lit(True)
        )
    )
    phone_lookup = customers_with_id.groupBy("number").agg(
        count_distinct("customer_id").alias("candidates"),
        F.min("customer_id").alias("owner"),
    )
    flagged = join_lookup(
        complaints, unknown_ids, ["customer_id"], get_salt_columns(complaints)
    )
    is_orphan = isnull("customer_id") | isnotnull("is_unknown")
    valid = flagged.filter(~is_orphan).drop("is_unknown")
    orphans = materialize(flagged.filter(is_orphan))
    return valid, join_lookup(
        orphans, phone_lookup, ["number"], get_salt_columns(orphans)
    ).select(
        *complaints.columns,
        when(isnull("customer_id"), "missing_id")
        .otherwise("unknown_id")
        .alias("reason"),
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("owner")).alias("new_customer_id"),
    )


def get_distinct_links(complaints: DataFrame) -> DataFrame:
    """Return distinct ``LINK_COLUMNS`` rows to update instead of the complaints, with the original values in ``link``."""
    return materialize(complaints.select(*LINK_COLUMNS).distinct()).withColumn(
        "link", struct(*LINK_COLUMNS)
    )


def split_orphans_by_links(
    complaints: DataFrame, links: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply updated links from ``get_distinct_links`` to the complaints, then split them as in ``split_orphans``.

    Regardless of how many joins produced the links, a complaint is joined once, and only if its link may have changed.
    """
    current_link = struct(*LINK_COLUMNS)
    orphan_columns = ("reason", "candidates", "new_customer_id")
    valid_links, orphan_links = split_orphans(links, customers)
    changes = orphan_links.unionByName(
        valid_links.filter(current_link != col("link")), allowMissingColumns=True
    )
    changes = materialize(
        changes.select(
            col("link").alias("_link"), current_link.alias("_updated"), *orphan_columns
        )
    )

    affected, unaffected = split_by_bloom_filter(
        complaints, [current_link], build_bloom_filter(changes, ["_link"])
    )
    keyed = affected.withColumn("_link", current_link).drop(*LINK_COLUMNS)
    link_values = {name: coalesce("_updated", "_link")[name] for name in LINK_COLUMNS}
    updated = join_lookup(
        keyed, changes, ["_link"], get_salt_columns(keyed)
    ).withColumns(link_values)
    flagged = materialize(updated.select(*complaints.columns, *orphan_columns))
    # Rows with a null customer_id are always affected. This redundant filter lets the scan skip files of inserted rows.
    unchanged = unaffected.filter(isnotnull("customer_id"))
    return unchanged.unionByName(
        flagged.filter("reason IS NULL").drop(*orphan_columns)
    ), flagged.filter("reason IS NOT NULL")
