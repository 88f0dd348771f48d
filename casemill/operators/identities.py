"""Entity resolution for profiles and customers that represent the same person under different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
)

from casemill.functions.measures import sum_or_zero
from casemill.functions.phones import format_phone
from casemill.operators.clients import CLIENT_PHONE_COLUMNS, filter_linkable_clients
from casemill.operators.components import find_connected_components
from casemill.operators.name_matching import (
    NAME_THRESHOLD,
    build_name_blocks,
    find_similar_names,
)
from casemill.operators.sieves import build_bloom_filter, split_by_bloom_filter
from casemill.operators.skew import can_broadcast, join_lookup, get_salt_columns
from casemill.sources.scratch import materialize


def cluster_profiles(clients: DataFrame) -> DataFrame:
    """Cluster profiles by shared formatted phone numbers.

    Returns each profile with its cluster's smallest profile id, profile count and phone count.
    """
    phones = explode(array(*(format_phone(col(name)) for name in CLIENT_PHONE_COLUMNS)))
    profile_phones = filter_linkable_clients(clients).select(
        col("profile_id").alias("member"), phones.alias("token")
    )
    edges = profile_phones.dropna()
    # Attribute each phone to a single profile so that summing per cluster does not double count.
    attributed = (
        edges.groupBy("token")
        .agg(F.min("member").alias("member"))
        .select("member", lit(1).alias("phones"))
    )
    profiles = profile_phones.select("member", lit(0).alias("phones")).unionByName(
        attributed
    )
    return _with_component_aggregates(
        profiles.groupBy("member").agg(F.sum("phones").alias("phones")),
        edges,
        F.min("member").alias("cluster_id"),
        count("*").alias("profile_count"),
        F.sum("phones").alias("phone_count"),
    ).withColumnRenamed("member", "profile_id")


def resolve_surviving_ids(
    customers: DataFrame, complaints: DataFrame, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Map each customer to the oldest id among those transitively matched by profile, phone or similar name.

    Customers inserted by a merge have no ``record_id``. They are treated as the newest and ordered by id.
    """
    member = col("customer_id").alias("member")
    contacts = array(
        _match_token("profile", "profile_id"),
        _match_token("phone", "number"),
        _match_token("phone", "number2"),
    )
    contact_edges = customers.select(member, explode(contacts).alias("token")).dropna()

    # Customers with the same name share a token, and one representative per name also gets the tokens of similar
    # names. This yields the same components as pairwise edges, with far fewer rows.
    name_blocks = build_name_blocks(customers)
    representatives = name_blocks.groupBy(col("name_id").alias("name_a")).agg(
        F.min("customer_id").alias("customer_id")
    )
    matches = (
        find_similar_names(name_blocks, threshold)
        .join(representatives, "name_a")
        .select("customer_id", "name_b")
    )
    names = name_blocks.select("customer_id", "name_id").union(matches)
    name_edges = names.select(
        member, _match_token("name", F.hex("name_id")).alias("token")
    )

    complaint_counts = complaints.groupBy("customer_id").count()
    return _with_component_aggregates(
        customers.join(complaint_counts, "customer_id", "left").select(
            member, "record_id", "count"
        ),
        contact_edges.unionByName(name_edges),
        min_by("member", struct(isnull("record_id"), "record_id", "member")).alias(
            "surviving_id"
        ),
        count("*").alias("group_size"),
        sum_or_zero("count").alias("group_complaints"),
    ).withColumnRenamed("member", "customer_id")


def remap_customer_ids(df: DataFrame, surviving_ids: DataFrame) -> DataFrame:
    """Replace ``customer_id`` with its ``surviving_id`` in complaint or customer rows. Unmapped ids are unchanged."""
    id_mapping = surviving_ids.filter("customer_id <> surviving_id").select(
        "customer_id", "surviving_id"
    )

    def apply_mapping(source_df: DataFrame) -> DataFrame:
        joined = join_lookup(
            source_df, id_mapping, ["customer_id"], get_salt_columns(source_df)
        )
        return joined.withColumn(
            "customer_id", coalesce("surviving_id", "customer_id")
        ).drop("surviving_id")

    if can_broadcast(id_mapping):
        return apply_mapping(df)
    id_type = df.schema["customer_id"].dataType
    candidates, unchanged = split_by_bloom_filter(
        df,
        ["customer_id"],
        build_bloom_filter(id_mapping, [col("customer_id").try_cast(id_type)]),
    )
    # Materialize the candidates so that hot key detection does not rescan the full input.
    return unchanged.unionByName(materialize(apply_mapping(materialize(candidates))))


def _match_token(prefix: str, value: Column | str) -> Column:
    return concat(lit(f"{prefix}:"), nullif(value, lit("")))


def _with_component_aggregates(
    members: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return each ``member`` with aggregates over its connected component. Component sizes may be heavily skewed."""
    joined = members.join(find_connected_components(edges), "member", "left")
    components = materialize(joined.withColumn("group", coalesce("group", "member")))
    aggregates = components.groupBy("group").agg(*agg_exprs)
    return join_lookup(
        components.select("member", "group"), aggregates, ["group"], ["member"]
    ).drop("group")
