"""Shared micro-batch write, deduplication and caching helpers for the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from casemill.errors import SourceMissingError
from casemill.session import STATE_STORE_SETTINGS
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse

# Must not change for the lifetime of a stream, because the salt buckets are part of its checkpointed state.
_DEDUPLICATION_SALT_BUCKETS = 256


def batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, Warehouse, str], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build an idempotent ``foreachBatch`` writer that calls ``write_batch(batch, target, tag)``.

    A micro-batch is skipped once ``table`` has its tag, so ``write_batch`` must write that table last.

    The checkpoint is stored alongside the tables, and a new one is used after a reset drops them. If the table
    has data but its checkpoint is missing, the job refuses to start: batch IDs would restart at zero and be treated
    as already committed. State is stored in RocksDB unless the session configures another provider.
    """
    target = warehouse.as_sole_writer()
    checkpoint = (
        f"_streams/{table}.{generation}"
        if (generation := target.generation(table))
        else f"_streams/{table}"
    )
    if target.has_tag(table, f"{table}.0") and not target.folder.exists(checkpoint):
        raise SourceMissingError(
            f"The saved progress {target.folder.path}/{checkpoint} of the table {table} is gone"
        )
    for setting, value in STATE_STORE_SETTINGS.items():
        if stream.sparkSession.conf.get(setting, None) is None:
            stream.sparkSession.conf.set(setting, value)

    def write_once(batch: DataFrame, batch_id: int) -> None:
        tag = f"{table}.{batch_id}"
        if target.has_tag(table, tag):
            # Force evaluation: Spark only commits a batch's state if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, target, tag)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_once)
    return writer.option("checkpointLocation", f"{target.folder.path}/{checkpoint}")


def upsert_writer(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the results of a streaming aggregation into a keyed table."""

    def write_batch(batch: DataFrame, target: Warehouse, tag: str) -> None:
        KeyedTable(target, table.name, table.keys, table.fold_after).upsert(batch, tag)

    return batch_writer(updates, table.warehouse, table.name, write_batch, "update")


def append_batch(table: str, batch: DataFrame, target: Warehouse, tag: str) -> None:
    """Append a batch once per tag, compacting periodically so that readers do not scan many small appends."""
    target.write(table, batch, "append", tag)
    target.fold(table)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], salt_column: str | None = None
) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine. Rows are therefore deduplicated locally before the shuffle, so
    even a hot key that makes up a third of a micro-batch shuffles only one row per Arrow batch. With ``salt_column``,
    the first pass uses salt buckets instead, which avoids Python but adds a second shuffle and state store.
    """
    if salt_column is None:
        return _deduplicate_within_batches(stream, list(keys)).dropDuplicates(
            list(keys)
        )
    salted = stream.withColumn(
        "_lane", pmod(F.hash(salt_column), lit(_DEDUPLICATION_SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*keys, "_lane"]).dropDuplicates(list(keys)).drop("_lane")
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch to avoid recomputing it on repeated reads, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key within each Arrow batch. No state is carried across batches."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_place", pa.array(range(batch.num_rows), pa.int64())
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)
