"""Daily complaint volume forecasts by region, used for staffing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    day,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    weekday,
    zeroifnull,
)

from casemill.sources.scratch import materialize

# The day of the month on which payday traffic starts.
MONTH_END_START_DAY = 26


def forecast_volume(
    complaints: DataFrame,
    start: date,
    end: date,
    half_life_days: float = 182,
    trend_shrinkage_days: float = 120,
    daily_damping: float = 0.995,
) -> DataFrame:
    """Return forecast and actual daily complaints per region from ``start`` to ``end``, fitted on earlier data.

    The forecast is the product of the region's level, trend growth and a seasonal factor for weekday and month end.
    All days before ``start`` are used, with weights that halve every ``half_life_days``. Trend and seasonality are
    pooled across regions, since most are too small for separate estimates. The trend is a ridge regression that
    shrinks towards zero when the history is short relative to ``trend_shrinkage_days``, and is damped each day ahead.
    """
    valid_df = complaints.dropna(subset=["region", "log_date"])
    daily = materialize(
        valid_df.groupBy("region", col("log_date").alias("day")).count()
    )
    history = daily.filter(col("day") < start)
    t = datediff("day", lit(start))
    weight = F.pow(lit(2.0), t / half_life_days)

    def ewma(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    cutoff = start - timedelta(1)
    count = col("count").cast("double")
    calendar = daily.sparkSession.range(1).select(
        _explode_date_range(history.agg(F.min("day")).first()[0] or cutoff, cutoff)
    )
    national = calendar.join(
        history.groupBy("day").agg(F.sum("count").alias("count")), "day", "left"
    ).fillna(0)
    moments = (F.sum(weight), ewma(count), ewma(t), ewma(t * count), ewma(F.pow(t, 2)))
    total_weight, mean_count, mean_t, mean_t_count, mean_t_squared = national.agg(
        *moments
    ).first()
    slope = (mean_t_count - mean_t * mean_count) / (
        mean_t_squared - mean_t**2 + trend_shrinkage_days**2
    )

    seasonal_means = national.groupBy(_day_type()).agg(ewma(count).alias("mean"))
    levels = history.groupBy("region").agg(
        (F.sum(weight * count) / total_weight).alias("level")
    )
    forecast_grid = levels.select("*", _explode_date_range(start, end)).select(
        "*", _day_type()
    )
    damped_horizon = (1 - F.pow(lit(daily_damping), t)) / (1 - daily_damping) - mean_t
    growth = greatest(1 + try_divide(slope * damped_horizon, lit(mean_count)), lit(0.0))
    forecast = (
        col("level") * growth * coalesce(try_divide("mean", lit(mean_count)), lit(1.0))
    )
    return (
        forecast_grid.join(seasonal_means, "kind_of_day", "left")
        .join(daily, ["region", "day"], "left")
        .select(
            "region",
            col("day").alias("forecast_date"),
            zeroifnull("count").alias("actual_count"),
            forecast.alias("forecast_count"),
        )
    )


def _explode_date_range(start: date, end: date) -> Column:
    return explode(sequence(lit(start), lit(end))).alias("day")


def _day_type() -> Column:
    return struct(weekday("day"), day("day") >= MONTH_END_START_DAY).alias(
        "kind_of_day"
    )
