"""Customer-level complaint analytics. ``customers`` always has one row per ``customer_id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    day,
    desc,
    explode,
    lit,
    month,
    months_between,
    row_number,
    when,
    year,
)

from casemill.functions.measures import (
    is_resolved,
    log_month,
    mean_turnaround,
    sum_or_zero,
    turnaround_partial_aggs,
)
from casemill.operators.skew import join_lookup
from casemill.schema import UNKNOWN

# Inclusive (min, max) age of each band. Higher ages come from placeholder birth dates.
AGE_BANDS = ((0, 24), (25, 39), (40, 59), (60, 110))


def branch_stats(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Aggregate customer counts, complainant counts and resolution metrics by branch and account type."""
    per_customer = complaints.groupBy("customer_id").agg(
        count("*").alias("logged"),
        count_if(is_resolved()).alias("resolved"),
        *turnaround_partial_aggs(),
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .groupBy("branch", "account_type")
        .agg(
            count("*").alias("customers"),
            count("logged").alias("complainants"),
            sum_or_zero("logged").alias("total_complaints"),
            sum_or_zero("resolved").alias("resolved_count"),
            mean_turnaround(),
        )
    )


def age_band(birth_date: Column, as_of: Column) -> Column:
    """Bucket age in completed years into a band. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = month(as_of) * 100 + day(as_of) < month(birth_date) * 100 + day(
        birth_date
    )
    age = year(as_of) - year(birth_date) - before_birthday.cast("int")
    bands = (
        when(age.between(min_age, max_age), f"{min_age}-{max_age}")
        for min_age, max_age in AGE_BANDS
    )
    return coalesce(*bands, lit(UNKNOWN))


def complaints_by_demographic(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Count complaints by gender, age band and type, using the customer's age on the log date."""
    facts = complaints.select(
        "complaint_id", "customer_id", "log_date", "nature_of_complaint"
    )
    demographics = customers.select("customer_id", "gender", "date_of_birth")
    band = age_band(col("date_of_birth"), col("log_date")).alias("age_band")
    counts = (
        join_lookup(facts, demographics, ["customer_id"], ["complaint_id"], "inner")
        .groupBy("gender", band, "nature_of_complaint")
        .agg(
            count("*").alias("total_complaints"),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )
    band_total = F.sum("total_complaints").over(
        Window.partitionBy("gender", "age_band")
    )
    return counts.withColumn("share", col("total_complaints") / band_total)


def top_complainants(
    customers: DataFrame, complaints: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by complaint count in each known region, with their share of the regional total.

    Each task applies the top-N limit before the window shuffle, so no task receives all of a region's customers.
    """
    eligible = complaints.filter(
        col("customer_id").isNotNull() & (col("region") != UNKNOWN)
    )
    counts = eligible.groupBy("region", "customer_id").agg(
        count("*").alias("total_complaints")
    )
    rank_window = Window.partitionBy("region").orderBy(
        desc("total_complaints"), "customer_id"
    )
    top_customers = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    region_totals = counts.groupBy("region").agg(
        F.sum("total_complaints").alias("region_total")
    )
    share = (col("total_complaints") / col("region_total")).alias("share")
    return (
        top_customers.join(region_totals, "region")
        .join(customers.select("customer_id", "name"), "customer_id", "left")
        .select("region", "place", "customer_id", "name", "total_complaints", share)
    )


def customer_cohorts(complaints: DataFrame) -> DataFrame:
    """Group customers into cohorts by first complaint month and count those active at each month offset."""
    dated = complaints.dropna(subset=["customer_id", "log_date"])
    # The collected set is bounded by the number of calendar months, regardless of complaint volume.
    per_customer = dated.groupBy("customer_id").agg(
        collect_set(log_month()).alias("months")
    )
    activity = per_customer.withColumn("cohort_month", array_min("months")).withColumn(
        "month", explode("months")
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    cohorts = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn(
        "return_rate", col("active_customers") / col("cohort_size")
    )
