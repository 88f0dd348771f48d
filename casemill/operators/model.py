"""Build the two-table data model: customers and their complaints, linked by customer id."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, struct

from casemill.functions.identifiers import identity_key, phone_key, ulid_of
from casemill.operators.cleaning import LINEAGE_COLUMNS
from casemill.operators.constraints import repair_complaint_nulls, repair_customer_nulls
from casemill.operators.sieves import split_possible_duplicates, sifted_first_per_key
from casemill.operators.skew import first_per_key, join_lookup, min_per_group
from casemill.schema import CALLER_DETAILS, COMPLAINT_DETAILS
from casemill.sources.scratch import materialize

# Splits cleaned cases into customers and complaints, both with a ``number`` column.
SplitRule = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def split_cases(
    cases: DataFrame, order: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split cases into distinct caller details and one complaint per case, skipping columns absent from the input.

    With ``order``, each set of caller details also includes those columns from its first occurrence.
    """
    caller_columns = _existing_columns(cases, ("number", *CALLER_DETAILS))
    customers = (
        min_per_group(cases.groupBy(*caller_columns), order)
        if order
        else cases.select(*caller_columns).distinct()
    )
    return customers, cases.select(
        *_existing_columns(cases, (*LINEAGE_COLUMNS, "number", *COMPLAINT_DETAILS))
    )


def with_identity_key(df: DataFrame) -> DataFrame:
    return df.withColumn("identity_key", identity_key(col("profile_id"), col("number")))


def with_customer_id(df: DataFrame) -> DataFrame:
    """Add an ``identity_key`` from each row's profile id or phone number, and the ``customer_id`` derived from it."""
    return with_identity_key(df).withColumn("customer_id", ulid_of(col("identity_key")))


def deduplicate_by_identity(customers: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``identity_key`` (profile id or phone number) and keep the first customer row for each non-null key."""
    keyed = with_identity_key(customers).filter(col("identity_key").isNotNull())
    return first_per_key(keyed, ["identity_key"], order)


def integrate_customers(unique_customers: DataFrame) -> DataFrame:
    """Assign new ids to the output of ``deduplicate_by_identity`` and fill nulls in required columns.

    A customer whose first row has no phone number is dropped.
    """
    return repair_customer_nulls(with_customer_id(unique_customers))


def integrate_complaints(
    complaints: DataFrame, unique_customers: DataFrame, row_key: str, run_date: date
) -> DataFrame:
    """Link each complaint to a customer from ``integrate_customers`` by profile id, falling back to phone number.

    Complaints with no matching customer or no phone number are dropped, and missing dates default to ``run_date``.
    ``unique_customers`` is the output of ``deduplicate_by_identity``, and ``row_key`` identifies each complaint.
    """
    identities = unique_customers.select(
        "identity_key", col("number").isNotNull().alias("is_kept")
    )
    repaired = repair_complaint_nulls(complaints, run_date).drop("identity_key")
    # Resolving identities takes two joins. Run them on the distinct keys so that the wide rows are joined only once.
    join_key = struct("profile_id", "number").alias("claim")
    resolved = _resolve_identity_keys(
        repaired.select("profile_id", "number").distinct(),
        identities,
        ["profile_id", "number"],
    )
    identity_lookup = materialize(resolved.select(join_key, "identity_key"))
    keyed = join_lookup(
        repaired.select("*", join_key), identity_lookup, ["claim"], [row_key], "inner"
    )
    return keyed.drop("claim").withColumn("customer_id", ulid_of(col("identity_key")))


def deduplicate_customers(customers: DataFrame, sifted: bool = False) -> DataFrame:
    """Return the earliest stored row for each non-null ``customer_id``.

    With ``sifted``, possible duplicate ids are detected eagerly, and only their rows are shuffled.
    """
    deduplicate = sifted_first_per_key if sifted else first_per_key
    return deduplicate(
        customers.filter(col("customer_id").isNotNull()),
        ["customer_id"],
        insertion_order(),
    )


def insertion_order() -> list[Column]:
    """Return sort keys for customer insertion order. Rows inserted by a merge have no ``record_id`` and sort last."""
    return [asc_nulls_last("record_id"), asc("number")]


def split_duplicate_candidates(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by id, then split into customers who may share an ``identity_key`` (materialized) and the rest."""
    candidates, unique = split_possible_duplicates(
        with_identity_key(deduplicate_customers(customers, sifted=True)),
        ["identity_key"],
    )
    return materialize(candidates), unique


def retired_ids(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` that shares an earlier customer's ``identity_key`` to the ``surviving_id``.

    ``customers`` must have one row per id and is rescanned, so pass the first result of ``split_duplicate_candidates``.
    """
    earliest = first_per_key(customers, ["identity_key"], insertion_order())
    survivors = earliest.select(
        "identity_key", col("customer_id").alias("surviving_id")
    )
    joined = join_lookup(
        customers, survivors, ["identity_key"], ["customer_id"], "inner"
    )
    return joined.filter("customer_id <> surviving_id").select(
        "customer_id", "surviving_id"
    )


def reorder_columns(df: DataFrame, leading: Sequence[str]) -> DataFrame:
    """Move the ``leading`` columns that exist in ``df`` to the front, preserving the order of the rest."""
    return df.select(
        *_existing_columns(df, leading),
        *(name for name in df.columns if name not in leading)
    )


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def _resolve_identity_keys(
    df: DataFrame, identities: DataFrame, salt: Sequence[str]
) -> DataFrame:
    """Look up ``identity_key`` by profile id, then by phone number, keeping rows that match a retained customer."""
    customer = struct("identity_key", "is_kept")
    joined = df.withColumn("phone_key", phone_key(col("number")))
    for key, match_column in (("profile_id", "by_profile"), ("phone_key", "by_phone")):
        joined = join_lookup(
            joined,
            identities.select(
                col("identity_key").alias(key), customer.alias(match_column)
            ),
            [key],
            salt,
        )
    match = coalesce("by_profile", "by_phone")
    return joined.filter(match["is_kept"]).select(
        *df.columns, match["identity_key"].alias("identity_key")
    )
