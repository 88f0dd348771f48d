"""Derive caller attributes from all cleaned cases per phone number, whereas the model keeps only the first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from casemill.schema import CALLER_DETAILS, UNKNOWN

# A change in any of these attributes starts a new version of the customer.
TRACKED_ATTRIBUTES = ("account_type", "branch")


def build_golden_records(cases: DataFrame) -> DataFrame:
    """Return the most frequent value of each attribute per phone number, and a count of conflicting attributes.

    Ties go to the most recently entered value. Empty values and the placeholder name Unknown are ignored.
    """
    string_cols = (col(name).cast("string") for name in CALLER_DETAILS)
    cells = cases.select("number", "row_id", *string_cols).unpivot(
        ["number", "row_id"], CALLER_DETAILS, "detail", "value"
    )
    counts = cells.groupBy("number", "detail", "value").agg(
        count("*").alias("votes"), F.max("row_id").alias("last")
    )
    attribute, value = col("detail"), col("value")
    is_populated = (value != "") & ~((attribute == "name") & (value == UNKNOWN))
    rank = struct("votes", "last")
    mode_exprs = (
        max_by(value, when(is_populated & (attribute == name), rank))
        .cast(cases.schema[name].dataType)
        .alias(name)
        for name in CALLER_DETAILS
    )
    conflicts = sum(
        (count_if(is_populated & (attribute == name)) > 1).cast("int")
        for name in CALLER_DETAILS
    )
    case_count = F.sum(when(attribute == "name", col("votes")))
    records = counts.groupBy("number").agg(
        *mode_exprs, case_count.alias("case_count"), conflicts.alias("conflicts")
    )
    return records.dropna(subset=["number"])


def build_attribute_history(cases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of account type and branch per phone number.

    Each numbered version is valid until the next one starts. Only the last entry of each day is used, so even a
    hot key contributes just one row per day to the window.
    """
    tracked = struct(*TRACKED_ATTRIBUTES)
    complete = cases.dropna(subset=["number", "log_date", *TRACKED_ATTRIBUTES])
    daily = complete.groupBy("number", "log_date").agg(
        max_by(tracked, "row_id").alias("details")
    )
    window = Window.partitionBy("number").orderBy("log_date")
    changes = daily.withColumn("before", lag("details").over(window)).filter(
        "details IS DISTINCT FROM before"
    )
    return changes.select(
        "number",
        row_number().over(window).alias("version"),
        "details.*",
        col("log_date").alias("valid_from"),
        lead("log_date").over(window).alias("valid_to"),
    )
