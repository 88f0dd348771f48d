"""Phone number analytics for raw case rows: profile match rates, ambiguous matches and caller history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    row_number,
    trim,
    when,
)

from casemill.functions.phones import format_phone
from casemill.operators.clients import explode_client_phones, filter_linkable_clients
from casemill.operators.skew import join_lookup


def frequent_callers(cases: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return phones on at least ``1 / one_in_n`` of rows with a valid phone, e.g. switchboard or agent numbers."""
    counts = _count_rows_by_phone(cases).dropna(subset=["number"])
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("row_count")).scalar()
    )
    return with_total.filter(col("row_count") * one_in_n >= col("total_rows"))


def shared_client_phones(cases: DataFrame, clients: DataFrame) -> DataFrame:
    """Return phones shared by several profiles, with the profile chosen by linking and the affected case count."""
    client_phones = explode_client_phones(clients).distinct()
    phones = client_phones.groupBy("phone").agg(
        count("*").alias("profile_count"),
        F.min("profile_id").alias("chosen_profile_id"),
    )
    case_counts = _count_rows_by_phone(cases).toDF("phone", "case_count")
    return (
        phones.filter("profile_count > 1")
        .join(case_counts, "phone", "left")
        .fillna({"case_count": 0})
    )


def profile_match_stats(cases: DataFrame, clients: DataFrame) -> DataFrame:
    """Count rows per sheet by profile match outcome, including those that need client phones normalized to match."""
    outcomes = ["first_phone", "second_phone", "after_formatting", "after_formatting"]
    primary = col("phone_number")
    secondary = col("phone_number2")
    variants = array(
        trim(primary), trim(secondary), format_phone(primary), format_phone(secondary)
    )
    client_phones = filter_linkable_clients(clients).select(
        posexplode(variants).alias("form", "number")
    )
    best_variants = client_phones.groupBy("number").agg(F.min("form").alias("form"))
    no_match = when(isnull("number"), "no_number").otherwise("unmatched")
    counts = (
        _count_rows_by_phone(cases, "sheet")
        .join(best_variants, "number", "left")
        .groupBy(
            "sheet", coalesce(get(lit(outcomes), "form"), no_match).alias("outcome")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            count("number").alias("distinct_numbers"),
        )
    )
    return counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy("sheet"))
    )


def caller_history(
    cases: DataFrame, complaints: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the latest stored complaints and total count for each phone in ``cases``, matching either phone column.

    Each task applies the top-N limit and a partial count per phone before shuffling, which limits hot-key skew.
    """
    callers = cases.select(format_phone(col("number")).alias("number")).distinct()
    detail_columns = (
        "complaint_id",
        "customer_id",
        "log_date",
        "nature_of_complaint",
        "status",
    )
    phones = explode(array("number", nullif("number2", "number"))).alias("number")
    exploded = complaints.select(phones, *detail_columns).dropna(subset=["number"])
    matched = join_lookup(exploded, callers, ["number"], ["complaint_id"], "inner")
    recency_window = Window.partitionBy("number").orderBy(
        desc_nulls_last("log_date"), desc("complaint_id")
    )
    latest = matched.withColumn("place", row_number().over(recency_window)).filter(
        col("place") <= top_n
    )
    totals = matched.groupBy("number").agg(count("*").alias("total_complaints"))
    return latest.join(totals, "number").select(
        "number", "place", "total_complaints", *detail_columns
    )


def _count_rows_by_phone(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys, format_phone(col("number")).alias("number")).agg(
        count("*").alias("row_count")
    )
