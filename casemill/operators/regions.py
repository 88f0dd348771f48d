"""Standardize region names by fuzzy matching, and evaluate the matching rule against staff reviews."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from casemill.functions.measures import sum_or_zero
from casemill.functions.regions import STANDARD_REGION_RULE, RegionRule
from casemill.functions.similarity import token_set_score
from casemill.functions.text import tidy_text
from casemill.operators.skew import ensure_parallelism

THRESHOLDS = range(50, 101, 5)


def correct_regions(
    df: DataFrame, rule: RegionRule = STANDARD_REGION_RULE
) -> DataFrame:
    """Replace ``region`` with its official name or Unknown, and add the ``score`` of the closest match."""
    matched = df.withColumn("match", rule.closest(_normalized_region()))
    corrected = {
        "region": rule.correct(_normalized_region(), col("match")),
        "score": col("match.score"),
    }
    return matched.withColumns(corrected).drop("match")


def score_region_spellings(
    df: DataFrame, rule: RegionRule = STANDARD_REGION_RULE
) -> DataFrame:
    """Score each distinct spelling against each official name, and include the spelling's row count."""
    raw_counts = df.filter(col("region").isNotNull()).groupBy("region").count()
    spellings = raw_counts.groupBy(_normalized_region().alias("spelling")).agg(
        F.sum("count").alias("row_count")
    )
    official_names = posexplode(lit(list(rule.names))).alias("index", "official_name")
    return (
        ensure_parallelism(spellings, "spelling")
        .select("*", official_names)
        .select(
            "spelling",
            "official_name",
            (col("index") + 1).alias("list_position"),
            token_set_score("spelling", "official_name").alias("score"),
            "row_count",
        )
    )


def find_uncertain_spellings(
    df: DataFrame, rule: RegionRule = STANDARD_REGION_RULE
) -> DataFrame:
    """Return spellings whose best score is below the threshold (``unmatched``) or is tied (``ambiguous``)."""
    ordered_names = sort_array(
        collect_list(struct("list_position", "official_name", "score"))
    )
    scored = (
        score_region_spellings(df, rule)
        .groupBy("spelling", "row_count")
        .agg(F.max("score").alias("score"), ordered_names.alias("names"))
    )
    best_names = F.filter(
        "names", lambda candidate: candidate["score"] == col("score")
    )["official_name"]
    problem = when(col("score") < rule.threshold, "unmatched").when(
        size(best_names) > 1, "ambiguous"
    )
    flagged = scored.select(
        "spelling",
        problem.alias("problem"),
        "score",
        best_names.alias("best_names"),
        "row_count",
    )
    return flagged.filter(col("problem").isNotNull())


def with_confirmed_regions(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the rows verified by staff callbacks, once per ``confirmed_region``, with its count of ``reviews``."""
    confirmed = reviews.filter(col("confirmed_region").isNotNull())
    return df.join(
        confirmed.groupBy("row_id", "confirmed_region").agg(
            count("*").alias("reviews")
        ),
        "row_id",
    )


def evaluate_rule_accuracy(
    df: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    rule: RegionRule = STANDARD_REGION_RULE,
) -> DataFrame:
    """Compute the rule's match counts, precision and accuracy against the confirmed regions at each threshold."""
    reviewed = with_confirmed_regions(df.select("row_id", "region"), reviews)
    matched = correct_regions(reviewed, replace(rule, threshold=0))
    is_correct = col("region") == col("confirmed_region")

    def count_matches(threshold: int) -> Column:
        is_matched = col("score") >= threshold
        return struct(
            lit(threshold).alias("threshold"),
            sum_or_zero("reviews").alias("reviews"),
            sum_or_zero(when(is_matched, col("reviews"))).alias("matched"),
            sum_or_zero(when(is_matched & is_correct, col("reviews"))).alias("correct"),
        )

    counts = matched.agg(array(*map(count_matches, thresholds)).alias("counts")).select(
        inline("counts")
    )
    return counts.withColumns(
        {
            "match_precision": try_divide("correct", "matched"),
            "accuracy": try_divide("correct", "reviews"),
        }
    )


def _normalized_region() -> Column:
    return tidy_text(col("region"))
