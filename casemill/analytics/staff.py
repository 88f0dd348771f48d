"""Support rep performance metrics and review sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from casemill.functions.measures import is_resolved, log_month, resolution_days

_REP_COLUMN = "name_of_cc_rep"


def rep_performance(complaints: DataFrame) -> DataFrame:
    """Return handled and resolved counts, exact median and p90 resolution days, and rank for each month and rep.

    Percentiles are computed from a histogram of days and ranks from a histogram of resolved counts, so no window
    partition holds all of a rep's cases or all of a month's reps.
    """
    histogram = (
        complaints.dropna(subset=[_REP_COLUMN, "log_date"])
        .groupBy(log_month(), _REP_COLUMN, resolution_days().alias("days"))
        .agg(count("*").alias("cases"), count_if(is_resolved()).alias("resolved"))
    )
    window = Window.partitionBy("month_start", _REP_COLUMN)
    n_timed = F.sum(when(col("days").isNotNull(), col("cases")))
    cumulative = histogram.withColumns(
        {"within": n_timed.over(window.orderBy("days")), "timed": n_timed.over(window)}
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("within") >= percent * col("timed"), col("days")))

    rep_stats = cumulative.groupBy("month_start", _REP_COLUMN).agg(
        F.sum("cases").alias("handled"),
        F.sum("resolved").alias("resolved_count"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("resolved_count"))
    rank = (F.sum("count").over(rank_window) - col("count") + 1).cast("int")
    ranks = (
        rep_stats.groupBy("month_start", "resolved_count")
        .count()
        .withColumn("place", rank)
    )
    return rep_stats.join(ranks, ["month_start", "resolved_count"]).select(
        *rep_stats.columns, "place"
    )


def sample_for_review(
    complaints: DataFrame, per_rep: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each rep's resolved complaints, with a ``weight`` to scale it to the population.

    Rows are ordered by a hash of the seed and complaint id, so the sample is independent of partitioning and
    retries. Each task applies the per-rep limit before the shuffle.
    """
    pool = (
        complaints.filter(is_resolved())
        .dropna(subset=[_REP_COLUMN])
        .select("complaint_id", _REP_COLUMN, "log_date")
    )
    hash_window = Window.partitionBy(_REP_COLUMN).orderBy(
        xxhash64(lit(seed), "complaint_id"), "complaint_id"
    )
    sampled = pool.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= per_rep
    )
    pool_sizes = pool.groupBy(_REP_COLUMN).agg(count("*").alias("pool_size"))
    weight = (col("pool_size") / least("pool_size", lit(per_rep))).alias("weight")
    return sampled.join(pool_sizes, _REP_COLUMN).select(
        *pool.columns, "pool_size", weight
    )
