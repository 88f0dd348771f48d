"""Approximate nearest neighbour search by inner product, using learned partitions.

Based on Dong, Indyk, Razenshteyn and Wagner 2020, "Learning space partitions for nearest neighbor search". The k-NN
graph of a bounded sample is split into balanced partitions, and a small network is trained to predict the partitions
of a vector's neighbours. Each row is indexed under its most probable partition, and a query is scored exactly
against the rows in its top partitions. The number of partitions to probe is calibrated on the data: clustered
vectors need only a few, while unstructured vectors need most of them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_distinct,
    exists,
    lit,
    size,
    xxhash64,
)

from casemill.llm.arrays import enumerate_items
from casemill.llm.fitting import Adam, minibatches, softmax
from casemill.llm.frames import store
from casemill.llm.texts import to_list_array
from casemill.llm.vectors import (
    as_matrix,
    top_k_in_groups,
    empty_search_result,
    map_vector_batches,
    sample_vectors,
    filter_valid_vectors,
)

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_SWEEPS = 12
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_MINIBATCH_SIZE = 256


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer and a linear skip connection that maps a unit vector to partition logits."""

    shortcut: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @property
    def parts(self) -> int:
        return len(self.outer_bias)

    def forward(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(unit_vectors @ self.inner + self.inner_bias, 0)
        return (
            hidden,
            unit_vectors @ self.shortcut + hidden @ self.outer + self.outer_bias,
        )

    def with_parts(self, vectors: DataFrame, top_n: int) -> DataFrame:
        """Add a ``groups`` column with the ``top_n`` partitions in descending order of probability."""
        dim, top_n = len(self.shortcut), min(top_n, self.parts)

        def predict_partitions(matrix: np.ndarray) -> pa.ListArray:
            ranked = np.argsort(
                -self.forward(_l2_normalize(matrix))[1], axis=1, kind="stable"
            )[:, :top_n]
            return to_list_array(
                np.arange(len(matrix) + 1) * top_n, ranked.ravel().astype(np.int32)
            )

        # Truncating to the index dimension is safe: extra components would only be multiplied by zero.
        truncated_df = vectors.withColumn("embedding", F.slice("embedding", 1, dim))
        return store(
            truncated_df.withColumn(
                "groups", map_vector_batches(predict_partitions, "array<int>", dim)
            )
        )


@dataclass(frozen=True)
class LearnedIndex:
    """``rows`` holds every valid row with its assigned partition. An empty index has no router."""

    rows: DataFrame
    router: Router | None


def build_index(
    vectors: DataFrame, parts: int = 128, sample_rows: int = 16_384
) -> LearnedIndex:
    """Index all (``vec_id``, ``embedding``) rows using a router trained on at most ``sample_rows`` of them.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite component. Rows with
    the same id and vector count once, shorter vectors are zero-padded, and other columns are ignored. For small
    inputs, ``parts`` is reduced so that the target partition size stays around one graph neighbourhood or more.
    """
    vectors = _filter_nonzero_vectors(vectors)
    if vectors.isEmpty():
        return LearnedIndex(vectors, None)
    dim = vectors.agg(F.max(size("embedding"))).first()[0]
    sample = as_matrix(sample_vectors(vectors, sample_rows)["embedding"], dim)
    parts = min(parts, math.ceil(len(sample) / _GRAPH_DEGREE))
    graph = build_knn_graph(sample, _GRAPH_DEGREE)
    router = _train_router(
        _l2_normalize(sample), graph, balanced_partition(graph, parts), parts
    )
    return LearnedIndex(router.with_parts(vectors, 1), router)


def search_index(
    index: LearnedIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    probes: int | None = None,
    trial_queries: int = 256,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    ``probes`` defaults to the fewest partitions at which a sample of ``trial_queries`` queries reaches
    ``target_recall`` against brute-force search. It is increased if small partitions could yield too few results.
    Ties are broken by the smaller id, and rows with the query's own id are excluded. Queries are filtered as in
    ``build_index``, and queries with the same id but different vectors get separate results.
    """
    queries = _filter_nonzero_vectors(queries)
    if index.router is None or queries.isEmpty():
        return empty_search_result(index.rows)
    if probes is None:
        probes = (
            int(
                np.searchsorted(
                    recall_by_probes(index, queries, k, trial_queries), target_recall
                )
            )
            + 1
        )
    sizes = dict(
        index.rows.groupBy(col("groups")[0]).agg(count_distinct("vec_id")).collect()
    )
    min_candidates = np.cumsum(
        sorted(
            max(sizes.get(partition, 0) - 1, 0)
            for partition in range(index.router.parts)
        )
    )
    probes = max(probes, int(np.searchsorted(min_candidates, k)) + 1)
    return top_k_in_groups(index.router.with_parts(queries, probes), index.rows, k)


def recall_by_probes(
    index: LearnedIndex, queries: DataFrame, k: int, trial_queries: int
) -> np.ndarray:
    """Estimate recall@k for each probe count, starting at 1, on a sample of valid queries."""
    sample = queries.orderBy(xxhash64(lit("trial"), "vec_id", "embedding")).limit(
        trial_queries
    )
    sample = index.router.with_parts(sample, index.router.parts)
    ground_truth = store(top_k_in_groups(sample, index.rows, k))
    neighbours = index.rows.select("vec_id", col("groups")[0].alias("part")).join(
        broadcast(ground_truth), "vec_id"
    )
    neighbours = neighbours.join(
        broadcast(sample.select(col("vec_id").alias("query_id"), "groups")), "query_id"
    )
    hits_by_probe = dict(
        neighbours.groupBy(array_position("groups", col("part"))).count().collect()
    )
    cumulative_hits = np.cumsum(
        [hits_by_probe.get(probes, 0) for probes in range(1, index.router.parts + 1)]
    )
    return (
        cumulative_hits / cumulative_hits[-1]
        if hits_by_probe
        else np.ones(index.router.parts)
    )


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector and its ``degree`` nearest neighbours by inner product."""
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    k, batches = min(degree + 1, len(vectors)), []
    for start in range(0, len(vectors), _MINIBATCH_SIZE):
        scores = scaled[start : start + _MINIBATCH_SIZE] @ scaled.T
        np.fill_diagonal(scores[:, start:], np.inf)
        batches.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
    return np.vstack(batches)


def balanced_partition(graph: np.ndarray, parts: int) -> np.ndarray:
    """Assign each node to a partition, keeping the edge cut small and sizes at most 5% above the mean.

    Each partition is seeded with one node. Every sweep propagates membership two hops along the edges, then assigns
    each node to its highest-affinity partition with remaining capacity.
    """
    num_nodes = len(graph)
    capacity = math.ceil(_MAX_IMBALANCE * num_nodes / parts)
    assignments, membership = np.zeros(num_nodes, np.int64), np.eye(
        num_nodes, parts, dtype=np.float32
    )
    for sweep in range(_SWEEPS):
        # The first sweep needs extra hops to propagate the seeds across the whole graph.
        for _ in range(2 if sweep else 6):
            membership = sum(membership[neighbours] for neighbours in graph.T)
        assignments = _assign_partitions(
            membership / membership.sum(axis=0).clip(1e-9), capacity
        )
        membership = np.eye(parts, dtype=np.float32)[assignments]
    return assignments


def _assign_partitions(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign nodes to their best non-full partition, filling each in descending order of affinity."""
    assignments = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        preferred = np.where(free_slots > 0, affinity[unassigned], -1).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        partition_ids, ranks = enumerate_items(
            np.bincount(preferred, minlength=len(free_slots))
        )
        accepted = order[ranks < free_slots[partition_ids]]
        assignments[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return assignments


def _train_router(
    unit_vectors: np.ndarray, graph: np.ndarray, assignments: np.ndarray, parts: int
) -> Router:
    """Train the router with cross-entropy on soft labels: the partition distribution of each vector's neighbourhood."""
    rng = np.random.default_rng(0)
    dim = unit_vectors.shape[1]
    centroids = _l2_normalize(
        np.eye(parts, dtype=np.float32)[assignments].T @ unit_vectors
    )
    hidden_weights = rng.normal(0, 1, (dim, _HIDDEN_UNITS)).astype(np.float32)
    zeros = (
        np.zeros(shape, np.float32)
        for shape in (_HIDDEN_UNITS, (_HIDDEN_UNITS, parts), parts)
    )
    router = Router(10 * centroids.T, hidden_weights, *zeros)
    optimizer = Adam(
        [
            router.shortcut,
            router.inner,
            router.inner_bias,
            router.outer,
            router.outer_bias,
        ],
        rate=0.002,
    )
    for batch in minibatches(len(unit_vectors), _MINIBATCH_SIZE, _TRAINING_STEPS, rng):
        inputs = unit_vectors[batch]
        hidden, logits = router.forward(inputs)
        d_out = softmax(logits)
        np.subtract.at(
            d_out,
            (np.arange(len(batch))[:, None], assignments[graph[batch]]),
            1 / graph.shape[1],
        )
        d_out /= len(batch)
        d_hidden = (d_out @ router.outer.T) * (hidden > 0)
        optimizer.step(
            inputs.T @ d_out,
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_out,
            d_out.sum(axis=0),
        )
    return router


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        "vec_id", col("embedding").cast("array<double>").alias("embedding")
    )
    return filter_valid_vectors(
        vectors.filter(exists("embedding", lambda component: component != 0))
    )
