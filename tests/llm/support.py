"""Helpers for building small synthetic test corpora with a seeded random generator."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "data",
        "doc",
        "text_key",
        "document",
        "spans",
        "fingerprint",
        "group",
        "groups",
        "rank",
    ),
    *(
        "copies",
        "rate",
        "number",
        "bucket",
        "word",
        "payload",
        "digest",
        "token_ids",
        "remaining",
        "lot",
        "_lane",
    ),
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abdeiklmnorstu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and blank text, null and duplicate IDs, duplicate rows, and long texts and words."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\n"),
        (None, generate_text("no id", 60)),
        (None, None),
        (903, generate_text("twice", 60)),
        (903, generate_text("twice", 60)),
        (904, generate_text("shared id", 60)),
        (904, generate_text("shared id too", 60)),
        (905, "\n".join(generate_text(("long", line), 50) for line in range(1500))),
        (906, "ab" * 3000),
        (907, "Ünï \x00 😀\r\nzwei Wörter\n"),
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [
        (doc_id, text, *(lang or [None]), None, text and len(text) or 0)
        for doc_id, text, *lang in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=True)) for row in records],
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows)).coalesce(3)
    )


def embeddings(
    spark: SparkSession, vectors: Sequence[tuple], dtype: str = "double"
) -> DataFrame:
    element_type = {"double": pa.float64(), "long": pa.int64()}[dtype]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.table(
        [[row[0] for row in vectors], [row[1] for row in vectors]], schema=schema
    )
    return add_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def brute_force_top_k(
    queries: Iterable[tuple], vectors: Sequence[tuple], k: int
) -> list[tuple]:
    """Return the exact top-k neighbors by inner product as sorted ``(query_id, rank, vec_id, score)`` tuples."""
    results = []
    for query_id, query in queries:
        scores = []
        for vec_id, vector in vectors:
            score = 0
            for left, right in zip(query, vector, strict=False):
                score += left * right
            if vec_id != query_id:
                scores.append((-score, vec_id))
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
