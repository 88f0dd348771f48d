"""Skew-resistant joins for data where a hot key, such as the switchboard number, accounts for many of the rows."""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
)

from casemill.schema import ROW_KEY_COLUMNS
from casemill.sources.scratch import materialize

# Hot keys are salted into buckets a quarter the size of an average shuffle partition, subject to a minimum row count.
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_LANE_ROWS = 1000

# Fraction of rows sampled to estimate key frequencies.
_SAMPLE_FRACTION = 0.02


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that has fewer file splits than the cluster has cores, before expensive per-row work.

    Larger inputs already use every core and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= cores * _get_conf_bytes(
        df, "spark.sql.files.maxPartitionBytes"
    ):
        return df
    return df.repartition(cores, *keys)


def lane_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    return expr(salt_bucket_count_sql(rows, keys))


def salt_bucket_count_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression over ``keys`` for each key's salt bucket count, which is 1 unless the key is hot.

    The number of hot keys and their total bucket count are bounded in proportion to the shuffle partition count. Key
    frequencies are estimated; a bad estimate can leave skew but never loses rows.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_counts = (
        rows.selectExpr(f"{key_hash} AS key")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    num_buckets = _SALT_BUCKETS_PER_PARTITION * _get_shuffle_partitions(rows)
    bucket_size = key_counts.agg(
        greatest(F.sum("count") / num_buckets, lit(_MIN_LANE_ROWS * _SAMPLE_FRACTION))
    ).scalar()
    hot_keys = dict(
        key_counts.select("key", ceil(col("count") / bucket_size).alias("lanes"))
        .filter("lanes > 1")
        .collect()
    )
    if not hot_keys:
        return "1"
    hashes = ", ".join(f"{key}L" for key in hot_keys)
    counts = ", ".join(map(str, hot_keys.values()))
    return f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{key_hash}], 1)"


def get_salt_columns(rows: DataFrame) -> list[str]:
    """Return narrow columns of a case, customer, complaint or link table that together have high cardinality.

    Any single row key can be null on all rows inserted by a merge, so none is sufficient on its own.
    """
    candidates = (*ROW_KEY_COLUMNS, "link", "name", "number", "log_date")
    return [name for name in rows.columns if name in candidates] or rows.columns


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``table``, a lookup with one or a few rows per key.

    A small lookup is broadcast. Otherwise the rows of each hot key, including null, are salted by a hash of their
    ``salt`` columns, and only that key's lookup rows are replicated to each bucket. The hash is deterministic, so
    a retried task assigns each row to the same bucket. Hot key detection scans the key columns of ``rows`` an
    extra time, so materialize ``rows`` first if it is expensive to compute.
    """
    columns = [*rows.columns, *(name for name in table.columns if name not in keys)]
    if can_broadcast(table):
        return rows.join(broadcast(table), list(keys), how).select(*columns)
    num_buckets = lane_count(rows, keys)
    salted = rows.withColumn("_lane", pmod(F.hash(*salt), num_buckets))
    replicated = table.withColumn("_lane", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_lane"], how).select(*columns)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt: str
) -> DataFrame:
    """Inner join two DataFrames in which a key may be heavily skewed on both sides.

    A hot key's rows in ``right`` are salted into fixed-size buckets, and its rows in ``left`` are replicated to each
    bucket. The join does far more work than its input size suggests, so an explicit repartition stops AQE coalescing.
    """
    num_buckets = ceil(count("*") / _MIN_LANE_ROWS).cast("int").alias("_lanes")
    hot_keys = materialize(right.groupBy(*keys).agg(num_buckets).filter("_lanes > 1"))

    def partition_by_bucket(rows: DataFrame, bucket: Column) -> DataFrame:
        with_counts = join_lookup(rows, hot_keys, keys, salt=rows.columns).fillna(
            {"_lanes": 1}
        )
        return (
            with_counts.withColumn("_lane", bucket)
            .drop("_lanes")
            .repartition(_get_shuffle_partitions(rows), *keys, "_lane")
        )

    replicated = partition_by_bucket(left, explode(sequence(lit(0), col("_lanes") - 1)))
    salted = partition_by_bucket(right, pmod(F.hash(salt), "_lanes"))
    return replicated.join(salted.hint("merge"), [*keys, "_lane"]).drop("_lane")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Spark keeps one row per key in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def min_per_group(
    groups: GroupedData, order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's minimum of ``order``: one integer column, or two where the second is non-negative.

    Two columns are packed into one decimal so that Spark can use hash aggregation. A struct would require a sort.
    """
    if len(order) == 1:
        return groups.agg(F.min(order[0]).alias(order[0]), *extra_aggs)
    (major, minor), base = order, f"{10**19}BD"
    packed = groups.agg(
        F.min(expr(f"{major} * {base} + {minor}")).alias("_first"), *extra_aggs
    )
    remainder = f"pmod(_first, {base})"
    unpacked = {
        major: expr(f"(_first - {remainder}) DIV {base}"),
        minor: expr(f"bigint({remainder})"),
    }
    return packed.withColumns(unpacked).drop("_first")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(df: DataFrame, name: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", df.sparkSession.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
