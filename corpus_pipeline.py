"""Pipeline that turns raw documents into a tokenized training set.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
directory, whose ``documents`` and ``labels`` tables are used to train the classifiers. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from casemill.llm import queries
from casemill.llm.bpe import encode_documents
from casemill.llm.frames import store
from casemill.llm.mixing import sample_mixture, build_mixing_plan
from casemill.llm.paragraph_dedup import drop_duplicate_paragraphs
from casemill.llm.simhash import drop_near_duplicates
from casemill.llm.toxicity import drop_toxic, fit_toxicity
from casemill.operators.skew import ensure_parallelism
from casemill.sources.files import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as an empty string."""
    labels = queries.read_labels(spark, sf_dir, "toxic")
    return drop_toxic(
        ensure_parallelism(docs, "doc_id"),
        fit_toxicity(read_table(spark, sf_dir, "documents"), labels),
        labels,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier paragraphs and passages, drop rows left empty, and recompute ``n_chars``."""
    deduplicated = drop_duplicate_paragraphs(ensure_parallelism(docs, "doc_id"))
    return deduplicated.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that token shares match the language weights, roughly preserving the total token count."""
    plan = build_mixing_plan(
        ensure_parallelism(docs, "doc_id"),
        queries.fit_language_classifier(spark, sf_dir),
        queries.LANGUAGE_WEIGHTS,
    )
    return sample_mixture(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text has no tokens."""
    encoded = encode_documents(
        ensure_parallelism(docs, "doc_id"), queries.load_tokenizer()
    )
    return encoded.select(
        "doc_id", "token_ids", size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("mixing", mix_languages),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
