"""Link cases, customers and complaints to profiles in the client list.

The list comes from an external system and has ``profile_id``, ``phone_number`` and ``phone_number2``. Profiles can
be duplicated and can share phone numbers, so the list is always deduplicated on the join key first. Both phone
columns are exploded into rows so that matching on either one remains an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, trim, when

from casemill.operators.skew import join_lookup, get_salt_columns

CLIENT_PHONE_COLUMNS = ("phone_number", "phone_number2")


def filter_linkable_clients(clients: DataFrame) -> DataFrame:
    """Return the client rows with a non-null ``profile_id``."""
    return clients.filter(col("profile_id").isNotNull())


def explode_client_phones(clients: DataFrame) -> DataFrame:
    """Explode non-empty phone numbers into (``profile_id``, ``phone``) rows, trimmed but not reformatted."""
    phones = explode(array(*map(trim, CLIENT_PHONE_COLUMNS))).alias("phone")
    return (
        filter_linkable_clients(clients)
        .select("profile_id", phones)
        .filter(col("phone") != "")
    )


def map_phones_to_profiles(clients: DataFrame) -> DataFrame:
    """Map each ``phone`` to its smallest ``profile_id``, so shared numbers resolve deterministically."""
    return (
        explode_client_phones(clients)
        .groupBy("phone")
        .agg(F.min("profile_id").alias("profile_id"))
    )


def get_secondary_phones(clients: DataFrame) -> DataFrame:
    """Return the smallest raw secondary phone per ``profile_id`` as ``number2``, or null if there is none."""
    return (
        filter_linkable_clients(clients)
        .groupBy("profile_id")
        .agg(F.min("phone_number2").alias("number2"))
    )


def build_phone_lookup(clients: DataFrame) -> DataFrame:
    """Build a lookup from ``number`` to ``profile_id`` and ``number2``, so a large table needs only one join."""
    phone_profiles = map_phones_to_profiles(clients).withColumnRenamed(
        "phone", "number"
    )
    return join_lookup(
        phone_profiles, get_secondary_phones(clients), ["profile_id"], salt=["number"]
    )


def link_profiles(df: DataFrame, phone_lookup: DataFrame) -> DataFrame:
    """Enrich newly cleaned rows with ``profile_id`` and ``number2`` by formatted ``number``, or nulls if unmatched."""
    unlinked = df.drop("profile_id", "number2")
    return join_lookup(unlinked, phone_lookup, ["number"], get_salt_columns(unlinked))


def sync_profile_ids(table: DataFrame, clients: DataFrame, row_key: str) -> DataFrame:
    """Refresh an existing table's ``profile_id`` by phone number, and flag updated rows in ``changed``.

    Unmatched rows keep their current value. The column is added if missing.
    """
    df = _ensure_column(table, "profile_id").withColumn("_phone", trim("number"))
    lookup = map_phones_to_profiles(clients).select(
        col("phone").alias("_phone"), struct("profile_id").alias("_listed")
    )
    return _apply_lookup_value(
        join_lookup(df, lookup, ["_phone"], [row_key, *get_salt_columns(table)]).drop(
            "_phone"
        ),
        "profile_id",
    )


def sync_second_numbers(
    table: DataFrame, clients: DataFrame, row_key: str
) -> DataFrame:
    """Refresh an existing table's ``number2`` by profile, and flag updated rows in ``changed``.

    A matched profile with no secondary phone sets it to null, while unmatched rows keep their current value.
    The column is added if missing.
    """
    lookup = get_secondary_phones(clients).select(
        "profile_id", struct("number2").alias("_listed")
    )
    joined = join_lookup(
        _ensure_column(table, "number2"),
        lookup,
        ["profile_id"],
        [row_key, *get_salt_columns(table)],
    )
    return _apply_lookup_value(joined, "number2")


def _ensure_column(table: DataFrame, name: str) -> DataFrame:
    return (
        table
        if name in table.columns
        else table.withColumn(name, lit(None).cast("string"))
    )


def _apply_lookup_value(joined: DataFrame, name: str) -> DataFrame:
    current_value = col(name)
    lookup_row = col("_listed")
    new_value = when(lookup_row.isNull(), current_value).otherwise(lookup_row[name])
    return joined.withColumns(
        {name: new_value, "changed": ~new_value.eqNullSafe(current_value)}
    ).drop("_listed")
