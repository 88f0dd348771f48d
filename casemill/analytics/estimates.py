"""Approximate metrics from fixed-size sketches, so dashboards avoid a full shuffle of customers or cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from casemill.functions.measures import log_month, sum_or_zero

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_customer_sketches(complaints: DataFrame) -> DataFrame:
    """Return the complaint count and a mergeable HyperLogLog ``sketch`` of customers per region and month."""
    return (
        complaints.dropna(subset=["customer_id", "region", "log_date"])
        .groupBy("region", log_month())
        .agg(
            count("*").alias("total_complaints"),
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: GroupedData) -> DataFrame:
    """Sum complaints and estimate distinct customers for any grouping or cube of ``build_customer_sketches``."""
    return sketches.agg(
        sum_or_zero("total_complaints").alias("total_complaints"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )


def turnaround_quantiles(
    complaints: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of turnaround time in days, by complaint type and channel."""
    group_keys = ("nature_of_complaint", "complaint_source")
    quantiles = percentile_approx(
        "turnaround_time", [level / 100 for level in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), quantiles)
    return (
        complaints.filter("turnaround_time >= 0")
        .groupBy(*group_keys)
        .agg(count("*").alias("value_count"), percentile_map.alias("by_level"))
        .select("*", explode("by_level").alias("percent_level", "approx_days"))
        .select(*group_keys, "percent_level", "value_count", "approx_days")
    )
