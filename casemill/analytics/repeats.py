"""Repeat complaint detection."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    row_number,
    shiftright,
    struct,
    unix_date,
    when,
)

from casemill.functions.measures import is_resolved

_SERIES_KEYS = ["customer_id", "nature_of_complaint"]
_DAY_KEYS = [*_SERIES_KEYS, "log_date"]
_BLOCK_KEYS = [*_DAY_KEYS, "block"]


def repeat_complaints(
    complaints: DataFrame, lookback_days: int = 30, block_bits: int = 14
) -> DataFrame:
    """Return complaints that repeat a customer and type within ``lookback_days``, each with its latest predecessor.

    A single window per customer and type would send a hot key, such as the switchboard, through one task. To avoid
    that skew, predecessors are counted at three levels of bounded size: within the complaint's own block of
    ``2 ** block_bits`` consecutive ids, in earlier blocks of the same day, and on earlier days.
    """
    entry = struct(
        "complaint_id",
        "log_date",
        when(is_resolved(), col("resolution_date")).alias("settled_on"),
    )
    entries = complaints.dropna(subset=_DAY_KEYS).select(
        *_DAY_KEYS,
        shiftright("complaint_id", block_bits).alias("block"),
        "complaint_id",
        entry.alias("entry"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("complaint_id")
    day_window = Window.partitionBy(*_DAY_KEYS).orderBy("block")
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(unix_date("log_date"))

    per_block = entries.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("size"), F.max("entry").alias("last")
    )
    per_day = per_block.groupBy(*_DAY_KEYS).agg(
        F.sum("size").alias("size"), F.max("last").alias("last")
    )
    blocks = _aggregate_preceding(
        per_block,
        _BLOCK_KEYS,
        day_window,
        day_window.rowsBetween(Window.unboundedPreceding, -1),
        "blocks",
    )
    days = _aggregate_preceding(
        per_day,
        _DAY_KEYS,
        series_window,
        series_window.rangeBetween(-lookback_days, -1),
        "days",
    )
    block_cols = {
        "in_block": row_number().over(block_window) - 1,
        "last_in_block": lag("entry").over(block_window),
    }
    preceding = blocks.join(days.filter("in_days > 0"), _DAY_KEYS, "left").filter(
        "in_blocks > 0 OR in_days > 0"
    )
    joined = (
        entries.withColumns(block_cols)
        .join(preceding, _BLOCK_KEYS, "left")
        .fillna(0, ["in_blocks", "in_days"])
    )

    previous = coalesce("last_in_block", "last_in_blocks", "last_in_days")
    return joined.select(
        "complaint_id",
        "customer_id",
        (col("in_block") + col("in_blocks") + col("in_days")).alias("earlier_count"),
        previous["complaint_id"].alias("previous_id"),
        datediff("log_date", previous["log_date"]).alias("gap_days"),
        (previous["settled_on"] <= col("log_date"))
        .eqNullSafe(True)
        .alias("after_resolution"),
    ).filter("earlier_count > 0")


def _aggregate_preceding(
    df: DataFrame, keys: list[str], window: WindowSpec, frame: WindowSpec, suffix: str
) -> DataFrame:
    """For each group, return the preceding complaint count over ``frame`` and the previous group's last complaint."""
    return df.select(
        *keys,
        F.sum("size").over(frame).alias(f"in_{suffix}"),
        lag("last").over(window).alias(f"last_in_{suffix}"),
    )
