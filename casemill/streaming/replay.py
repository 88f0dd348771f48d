"""Backfill a streaming job from a stored table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from casemill.operators.skew import ensure_parallelism
from casemill.sources.files import Folder
from casemill.sources.scratch import new_shared_path
from casemill.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they are moved into ``path`` or any of its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(path)


def replay(
    df: DataFrame,
    schema: str,
    row_key: str,
    job: StreamJob,
    target: Warehouse,
    num_batches: int = 3,
) -> None:
    """Replay all rows of ``df`` through a streaming job, out of order, in about ``num_batches`` micro-batches.

    The job is stopped after the first half of the batches and restarted from its checkpoint, as it would be by
    a scheduler, so a backfill also verifies checkpoint recovery. The data is first copied to the shared
    directory, so pass only the columns of ``schema`` that the job reads.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_shared_path(spark, "replay"))
    folder.create_for_session()
    bucketed = ensure_parallelism(df, row_key).withColumn(
        "delivery", pmod(xxhash64(row_key), lit(num_batches))
    )
    bucketed.write.partitionBy("delivery").parquet(f"{folder.path}/waiting")
    if not folder.find("waiting/delivery=*"):
        # Write an empty partition so that the job still creates its tables.
        df.write.parquet(f"{folder.path}/waiting/delivery=0")

    read_schema = StructType(
        [field for field in StructType.fromDDL(schema) if field.name in df.columns]
    )
    partitions = folder.find("waiting/delivery=*")
    midpoint = len(partitions) // 2
    for run_partitions in filter(None, (partitions[:midpoint], partitions[midpoint:])):
        num_files = sum(
            len(folder.find(f"{partition}/*.parquet")) for partition in run_partitions
        )
        for partition in run_partitions:
            folder.move(partition, partition.replace("waiting/", "inbox/"))
        stream = read_parquet_stream(
            spark,
            f"{folder.path}/inbox",
            read_schema,
            math.ceil(num_files / len(run_partitions)),
        )
        query = job(stream, target).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
