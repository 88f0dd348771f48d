"""Region inference for cases that the region rule leaves Unknown, trained on staff call-back reviews."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from casemill.functions.regions import STANDARD_REGION_RULE, RegionRule
from casemill.operators.cleaning import clean_text
from casemill.operators.regions import with_confirmed_regions
from casemill.operators.sheets import is_excluded
from casemill.operators.skew import join_lookup
from casemill.schema import UNKNOWN
from casemill.sources.scratch import materialize

FEATURE_COLUMNS = ("location", "branch", "region")

# Pseudo-count added to each feature value, distributed across regions according to the prior.
_SMOOTHING = 2.0


def suggest_regions(
    df: DataFrame,
    reviews: DataFrame,
    held_out_sheets: Sequence[str] = (),
    rule: RegionRule = STANDARD_REGION_RULE,
) -> DataFrame:
    """Predict each Unknown row's region and its probability, using naive Bayes on location, branch and region text.

    The model is a table of counts per feature that is joined to the rows, so it scales to any number of locations.
    """
    features_df = clean_text(df.select("row_id", "sheet", *FEATURE_COLUMNS))
    labelled_df = with_confirmed_regions(
        features_df.filter(~is_excluded(held_out_sheets)), reviews
    )
    long_df = labelled_df.unpivot(
        ["confirmed_region", "reviews"], FEATURE_COLUMNS, "clue", "value"
    )
    counts = materialize(
        long_df.groupBy("clue", "value", "confirmed_region").agg(
            F.sum("reviews").alias("reviews")
        )
    )
    count_map = map_from_entries(
        sort_array(collect_list(struct("confirmed_region", "reviews")))
    )
    region_totals = (
        counts.groupBy("confirmed_region")
        .agg(F.sum("reviews").alias("reviews"))
        .agg(count_map)
        .scalar()
    )

    unknown_df = materialize(
        features_df.filter(rule.correct(F.col("region")) == UNKNOWN)
    )
    for col in FEATURE_COLUMNS:
        lookup = (
            counts.filter(F.col("clue") == col)
            .groupBy(F.col("value").alias(col))
            .agg(count_map.alias(f"by_{col}"))
        )
        unknown_df = join_lookup(unknown_df, lookup, [col], ["row_id"])

    def score_region(region: Column, review_count: Column) -> Column:
        prior = review_count / F.col("all_reviews")
        lifts = (
            1 + zeroifnull(try_element_at(f"by_{col}", region)) / (_SMOOTHING * prior)
            for col in FEATURE_COLUMNS
        )
        return math.prod(lifts, start=prior)

    scored_df = (
        unknown_df.withColumn("overall", region_totals)
        .withColumn("all_reviews", _sum_map_values("overall"))
        .withColumn(
            "odds",
            when(F.col("all_reviews") > 0, transform_values("overall", score_region)),
        )
    )
    best = array_max(
        arrays_zip(map_values("odds").alias("odds"), map_keys("odds").alias("region"))
    )
    confidence = zeroifnull(best["odds"] / _sum_map_values("odds"))
    return scored_df.select(
        "row_id",
        best["region"].alias("predicted_region"),
        confidence.alias("confidence"),
    )


def _sum_map_values(map_column: str) -> Column:
    return aggregate(map_values(map_column), lit(0.0), lambda acc, x: acc + x)
