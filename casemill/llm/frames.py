"""DataFrame helpers shared by the corpus operators.

Operators reduce documents to narrow intermediate results, process those, and join back to the text only to apply
them. Documents are keyed by ``doc_id`` and a hash of the text, so ids may be null or duplicated.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from casemill.sources.scratch import materialize, materialized

DOCUMENT_KEY = ("doc_id", "text_key")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def utf8(column: Column | str) -> Column:
    """Cast a text column to bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(frame):
        return materialize(frame)


@contextmanager
def stored(frame: DataFrame) -> Iterator[DataFrame]:
    """``store`` a large DataFrame until the ``with`` block exits. Results needed later must be stored inside it."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(frame):
            materialized_df = stack.enter_context(materialized(frame))
        yield materialized_df


@contextmanager
def _shuffle_cleanup_enabled(frame: DataFrame) -> Iterator[None]:
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_by_document(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the document key, wrapped in a ``document`` struct to make the join null-safe."""
    join_key = struct(*DOCUMENT_KEY)
    keyed_df = (
        left if "document" in left.columns else left.withColumn("document", join_key)
    )
    return keyed_df.join(
        right.withColumn("document", join_key).drop(*DOCUMENT_KEY), "document", how
    ).drop("document")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add the document key."""
    return docs.select(struct("*").alias("doc"), *document_key()).withColumn(
        "document", struct(*DOCUMENT_KEY)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the output of ``pack_documents`` to ``results``, which must be unique by document key."""
    return join_by_document(pack_documents(docs), results, how)


def merge_spans(spans: DataFrame, keys: Sequence[str] = DOCUMENT_KEY) -> DataFrame:
    """Merge overlapping or adjacent half-open (``start``, ``end``) intervals into a sorted ``spans`` array per key.

    Starts and ends are sorted independently; a merged span ends wherever the next start exceeds the current end.
    """
    grouped_df = spans.groupBy(*keys).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    bounds_df = grouped_df.withColumns(
        {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    return bounds_df.select(
        *keys, arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def bounded_sample(
    frame: DataFrame, size: Column, max_rows: int, max_size: int
) -> pa.Table:
    """Collect a training sample of at most ``max_rows`` distinct rows with a total ``size`` of at most ``max_size``.

    Rows are sampled and ordered by a hash of their content, so the sample does not depend on partitioning.
    """
    hashed_df = frame.withColumn("lot", xxhash64(*frame.columns))
    sampled_hashes, remaining_size = [], max_size
    for row_hash, row_size in (
        hashed_df.select("lot", size)
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
        .collect()
    ):
        if row_size <= remaining_size:
            sampled_hashes.append(row_hash)
            remaining_size -= row_size
    sample_keys = frame.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sampled_hashes, pa.int64())})
    )
    sample = hashed_df.join(broadcast(sample_keys), "lot", "left_semi").distinct()
    return sample.toArrow().sort_by("lot").drop_columns("lot")
