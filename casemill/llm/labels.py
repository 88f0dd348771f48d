"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from casemill.llm.frames import store

FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` outside the holdout set. Nulls are ignored; conflicts resolve to 1."""
    train_df = labels.filter(
        col("doc_id").isNotNull() & col(label_col).isNotNull() & ~is_held_out()
    )
    return train_df.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") != 0).cast("int")).alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Sample at most ``max_ids`` labelled ids by hash and join their documents to ``labels`` (one row per id).

    Sampling uses only the ids and the sampled labels are broadcast, so no text is shuffled.
    """
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_ids)
    return store(docs.join(broadcast(sampled_labels), "doc_id"))
