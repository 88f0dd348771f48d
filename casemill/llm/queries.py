"""Predefined ``(spark, data_dir)`` queries that run each corpus operator over its full input table.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from casemill.llm.bpe import Tokenizer, encode_documents
from casemill.llm.labels import is_held_out, sample_labelled_documents, training_labels
from casemill.llm.learned_index import build_index, search_index
from casemill.llm.mixing import DomainModel, fit_domains, build_mixing_plan
from casemill.llm.paragraph_dedup import remove_duplicate_paragraphs
from casemill.llm.quality import fit_quality, score_quality
from casemill.llm.simhash import near_duplicate_groups
from casemill.llm.suffix_dedup import remove_duplicate_substrings
from casemill.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, classify_toxicity
from casemill.llm.vectors import is_finite
from casemill.llm.voronoi_search import exact_top_k
from casemill.llm.warc import build_payload_index, read_archives, write_archives
from casemill.operators.skew import ensure_parallelism
from casemill.sources.files import read_table
from casemill.sources.scratch import new_shared_path

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
LANGUAGE_EXAMPLES = 8000
MIN_QUALITY = 0.3
NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTIZATION_STEPS = 64
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# WARC records require a capture timestamp, which the pages table does not have.
CRAWL_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often to sample each document so token shares by predicted language match ``LANGUAGE_WEIGHTS``."""
    plan = build_mixing_plan(
        read_documents(spark, data_dir),
        fit_language_classifier(spark, data_dir),
        LANGUAGE_WEIGHTS,
    )
    return plan.drop("text_key")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a learned index to find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(_is_query()), NEIGHBOURS
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, read them back and return their payload index."""
    files = write_archives(
        read_table(spark, data_dir, "pages"),
        new_shared_path(spark, "archives"),
        CRAWL_TIME,
    )
    return build_payload_index(read_archives(files))


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, and return each text with its removal counts."""
    deduplicated = remove_duplicate_paragraphs(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "text",
        _total_span_length().alias("n_removed"),
        _span_count().alias("n_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality(docs, read_labels(spark, data_dir, "quality"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", _predicted(MIN_QUALITY)
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, and return each document's removal counts and a digest of what remains."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        _span_count().alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.5 (``predicted``) and its language's threshold (``rejected``)."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic")
    return classify_toxicity(docs, fit_toxicity(docs, labels), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        _predicted(DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ID in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours by inner product for every 20th embedding, quantized as ``floor(64 * x)``."""
    finite = read_table(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    quantized = transform(
        "embedding",
        lambda component: floor(component.cast("double") * QUANTIZATION_STEPS),
    )
    embeddings = finite.select("vec_id", quantized.alias("embedding"))
    return exact_top_k(embeddings.filter(_is_query()), embeddings, NEIGHBOURS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded bytes."""
    return encode_documents(
        read_documents(spark, data_dir), load_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return training_labels(read_table(spark, data_dir, "labels"), column)


def fit_language_classifier(spark: SparkSession, data_dir: str) -> DomainModel:
    """Fit a classifier that predicts ``lang``, using at most ``LANGUAGE_EXAMPLES`` labelled documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", col("lang").alias("domain")
    )
    train_ids = (
        read_table(spark, data_dir, "labels")
        .select("doc_id")
        .filter(~is_held_out())
        .distinct()
    )
    return fit_domains(
        sample_labelled_documents(docs, train_ids, LANGUAGE_EXAMPLES),
        list(LANGUAGE_WEIGHTS),
    )


def load_tokenizer(vocab_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``vocab_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def _is_query() -> Column:
    return col("vec_id") % QUERY_STRIDE == 0


def _predicted(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _total_span_length() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _span_count() -> Column:
    return size("spans").cast("long")
