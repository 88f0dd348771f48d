"""Shared vector search utilities: input filtering and exact inner-product search within groups of any size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from casemill.llm.arrays import enumerate_items
from casemill.llm.frames import bounded_sample, store
from casemill.operators.skew import join_lookup

TILE_ROWS = 8192

_QUERIES_PER_BATCH = 128
_VECTORS_PER_BATCH = 1024
_SAMPLE_COMPONENTS = 1 << 23


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``vec_id`` and finite ``embedding``, cast to long or double components."""
    is_integral = df.select("embedding").schema[0].dataType.elementType.typeName() in (
        "byte",
        "short",
        "integer",
        "long",
    )
    embedding = (
        col("embedding")
        .cast("array<long>" if is_integral else "array<double>")
        .alias("embedding")
    )
    typed = df.select(col("vec_id").cast("long").alias("vec_id"), embedding)
    return store(
        typed.filter(col("vec_id").isNotNull() & is_finite("embedding")).distinct()
    )


def squared_norm() -> Column:
    return aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``dim`` columns."""
    components = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if len(components) == len(vectors) * dim:
        return components.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[enumerate_items(pc.list_value_length(vectors).to_numpy())] = components
    return matrix


def map_vector_batches(
    batch_fn: Callable[[np.ndarray], pa.Array], return_type: str, dim: int
) -> Column:
    """Apply ``batch_fn`` to ``embedding``. It must return one value of SQL type ``return_type`` per matrix row."""

    @arrow_udf(return_type)
    def apply(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, dim).astype(np.float64)
        batch_starts = range(0, len(matrix), _VECTORS_PER_BATCH)
        return pa.concat_arrays(
            [
                batch_fn(matrix[start : start + _VECTORS_PER_BATCH])
                for start in batch_starts
            ]
        )

    return apply("embedding")


def sample_vectors(corpus: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most ``max_rows`` rows, capped at about eight million vector components in total."""
    return bounded_sample(
        corpus.select("vec_id", "embedding"),
        size("embedding"),
        max_rows,
        _SAMPLE_COMPONENTS,
    )


def top_k_in_groups(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product, among the rows that share a group with it.

    Both inputs must be materialized and have ``vec_id``, ``embedding`` and a ``groups`` array; a query and a row may
    share at most one group. The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller
    id, and rows with the query's own id are excluded. Each group is partitioned into tiles of about ``tile_rows``
    queries by ``tile_rows`` corpus rows, and each tile emits only its local top ``k`` per query.
    """
    membership_cols = ("vec_id", "embedding", explode("groups").alias("group"))
    members = {
        "query": queries.select(*membership_cols),
        "row": corpus.select(*membership_cols),
    }
    side_counts = [
        df.groupBy("group").agg(
            ceil(count("*") / tile_rows).cast("int").alias(f"{side}_lanes")
        )
        for side, df in members.items()
    ]
    bucket_counts = store(side_counts[0].join(side_counts[1], "group"))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        with_counts = join_lookup(
            members[side], bucket_counts, ["group"], salt=["vec_id"], how="inner"
        )
        hash_bucket = pmod(F.hash("vec_id", "embedding"), f"{side}_lanes").alias(
            f"{side}_lane"
        )
        replica_bucket = explode(
            sequence(lit(0), col(f"{other_side}_lanes") - 1)
        ).alias(f"{other_side}_lane")
        return with_counts.select(
            "vec_id", "embedding", "group", hash_bucket, replica_bucket
        )

    def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, candidates, k)

    tile_keys = ("group", "query_lane", "row_lane")
    tiled_queries = assign_tiles("query", "row").withColumn(
        "query_key", xxhash64("embedding")
    )
    tiled_queries = tiled_queries.withColumnsRenamed(
        {"vec_id": "query_id", "embedding": "query"}
    )
    cogrouped = tiled_queries.groupBy(*tile_keys).cogroup(
        assign_tiles("row", "query").groupBy(*tile_keys)
    )
    local_top_k = cogrouped.applyInArrow(
        search_tile,
        f"query_id long, query_key long, vec_id long, score {_score_type(corpus)}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def empty_search_result(corpus: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the search result schema, for when either input is empty."""
    return corpus.sparkSession.createDataFrame(
        [], f"query_id long, rank int, vec_id long, score {_score_type(corpus)}"
    )


def _score_type(corpus: DataFrame) -> str:
    return corpus.schema["embedding"].dataType.elementType.simpleString()


def _top_k_in_tile(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Find each query's top ``k`` in a tile: select candidates by matrix product, then rescore them component-wise.

    Rounding in the matrix product depends on row position, which would break ties between equal vectors arbitrarily.
    """
    dim = max(
        pc.max(pc.list_value_length(side)).as_py() or 0
        for side in (queries["query"], corpus["embedding"])
    )
    query_matrix = as_matrix(queries["query"], dim)
    corpus_matrix = as_matrix(corpus["embedding"], dim)
    query_ids = queries["query_id"].to_numpy()
    row_ids = corpus["vec_id"].to_numpy()
    columns = np.ascontiguousarray(corpus_matrix.T)
    float_columns = columns.astype(np.float64)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(float_columns, axis=0).max(initial=0)
    )

    results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, corpus_matrix.dtype))
    ]
    for start in range(0, len(query_matrix), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        is_candidate = query_ids[batch, None] != row_ids
        if len(corpus_matrix) > k:
            approx_scores = np.where(
                is_candidate,
                query_matrix[batch].astype(np.float64) @ float_columns,
                -np.inf,
            )
            is_candidate &= (
                approx_scores
                >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance[batch])[
                    :, None
                ]
            )
        query_idx, row_idx = np.nonzero(is_candidate)
        scores = np.zeros(len(query_idx), corpus_matrix.dtype)
        for query_components, row_components in zip(
            query_matrix[batch].T, columns, strict=True
        ):
            scores += query_components[query_idx] * row_components[row_idx]
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            enumerate_items(is_candidate.sum(axis=1))[1] < k
        ]
        results.append(
            (start + query_idx[order], row_ids[row_idx[order]], scores[order])
        )
    query_idx, vec_id, score = map(np.concatenate, zip(*results, strict=True))
    keys = queries["query_key"].to_numpy()
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_key": keys[query_idx],
            "vec_id": vec_id,
            "score": score,
        }
    )
