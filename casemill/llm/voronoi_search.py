"""Exact top-k inner-product search, implemented as a Voronoi kNN join.

The method follows Lu, Shen, Chen and Ooi 2012, "Efficient processing of k nearest neighbor joins using MapReduce".
Corpus rows and queries are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance to a
query's k-th neighbour, and a row is replicated only to the groups of query cells for which it may be within that bound.

The bounds require a metric, so rows are scaled into the unit ball and lifted onto the unit sphere with an extra
dimension, and queries are normalized. The nearest row on that sphere has the largest inner product (Bachrach et al.
2014). Pruning effectiveness depends on the data: unclustered high-dimensional vectors are replicated to every group.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    row_number,
    size,
    sqrt,
    struct,
)

from casemill.llm.arrays import sizes_to_offsets
from casemill.llm.frames import store
from casemill.llm.texts import to_list_array, to_struct_array
from casemill.llm.vectors import (
    TILE_ROWS,
    as_matrix,
    top_k_in_groups,
    empty_search_result,
    map_vector_batches,
    sample_vectors,
    squared_norm,
    filter_valid_vectors,
)

# Well above the rounding error of summing a few distances on the unit sphere.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Routes:
    """Queries and corpus rows, each with a ``groups`` column of assigned search groups."""

    queries: DataFrame
    rows: DataFrame


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    max_pivots: int = 2048,
    min_groups: int = 8,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Embeddings must be integer on both sides (giving exact long scores)
    or on neither. Ties go to the smaller id, and rows with the query's own id are excluded. Null ids, null vectors and
    vectors with a null or non-finite component are dropped. Rows are deduplicated by id and vector, queries with the
    same id but different vectors are ranked separately, and shorter vectors are zero-padded. Other columns are
    ignored. The remaining parameters affect only performance, never the result.
    """
    queries = filter_valid_vectors(queries)
    corpus = filter_valid_vectors(corpus)
    if queries.isEmpty() or corpus.isEmpty():
        return empty_search_result(corpus)
    routes = route_to_groups(queries, corpus, k, max_pivots, min_groups, tile_rows)
    return top_k_in_groups(routes.queries, routes.rows, k, tile_rows)


def route_to_groups(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    max_pivots: int,
    min_groups: int,
    tile_rows: int,
) -> Routes:
    """Assign each valid query to one group, and each valid corpus row to every group it cannot be pruned from.

    The statistics collected to the driver have at most ``k + 1`` values per pivot.
    """
    num_rows, max_norm, dim = corpus.agg(
        count("*"), sqrt(F.max(squared_norm())), F.max(size("embedding"))
    ).first()
    dim = max(dim, queries.agg(F.max(size("embedding"))).first()[0])
    sample = sample_vectors(corpus, min(max_pivots, math.ceil(2 * math.sqrt(num_rows))))
    pivots = np.unique(
        _lift_rows(as_matrix(sample["embedding"], dim), max_norm), axis=0
    )

    schema = "struct<cell: int, distance: double>"
    row_assignment = map_vector_batches(
        lambda matrix: _nearest_pivot(_lift_rows(matrix, max_norm), pivots), schema, dim
    )
    query_assignment = map_vector_batches(
        lambda matrix: _nearest_pivot(_lift_queries(matrix), pivots), schema, dim
    )
    corpus = store(
        corpus.withColumn("place", row_assignment).select(
            "vec_id", "embedding", "place.*"
        )
    )
    queries = store(
        queries.withColumn("place", query_assignment).select(
            "vec_id", "embedding", "place.*"
        )
    )

    cell_stats = queries.groupBy("cell").agg(
        count("*").alias("size"), F.max("distance").alias("radius")
    )
    cell_stats = cell_stats.toArrow().sort_by("cell")
    cell_ids, sizes, radii = (
        cell_stats[name].to_numpy() for name in ("cell", "size", "radius")
    )
    pivot_distances = _distances(pivots[cell_ids], pivots)
    knn_bounds = radii + _kth_distance_bound(
        pivot_distances, _nearest_to_pivots(corpus, k), k
    )
    group_ids = _group_cells(
        pivot_distances[:, cell_ids],
        sizes,
        min(tile_rows, math.ceil(sizes.sum() / min_groups)),
    )

    # A row at distance d from its pivot is at least ``pivot_distances - radii - d`` from every query in a cell.
    replication_thresholds = np.full((group_ids.max() + 1, len(pivots)), np.inf)
    np.minimum.at(
        replication_thresholds,
        group_ids,
        pivot_distances - (radii + knn_bounds + _ROUNDING_TOLERANCE)[:, None],
    )

    @arrow_udf("array<int>")
    def assign_groups(row_cell: pa.Array, distance: pa.Array) -> pa.Array:
        in_group = np.stack(
            [
                distance.to_numpy() >= bounds[row_cell.to_numpy()]
                for bounds in replication_thresholds
            ],
            axis=1,
        )
        return to_list_array(
            sizes_to_offsets(in_group.sum(axis=1)),
            np.nonzero(in_group)[1].astype(np.int32),
        )

    cell_to_group = queries.sparkSession.createDataFrame(
        pa.table({"cell": cell_ids, "group": group_ids.astype(np.int32)})
    )
    routed_queries = queries.join(broadcast(cell_to_group), "cell").select(
        "vec_id", "embedding", array("group").alias("groups")
    )
    return Routes(
        routed_queries,
        store(
            corpus.select(
                "vec_id", "embedding", assign_groups("cell", "distance").alias("groups")
            )
        ),
    )


def _lift_rows(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / (max_norm or 1.0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _lift_queries(matrix: np.ndarray) -> np.ndarray:
    """Normalize queries and append a zero component.

    A zero query stays at the origin, equidistant from all rows, which is consistent with all its scores being equal.
    """
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.column_stack(
        [matrix / np.where(norms > 0, norms, 1), np.zeros(len(matrix))]
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> pa.StructArray:
    distances = _distances(points, pivots)
    return to_struct_array(
        cell=distances.argmin(axis=1).astype(np.int32), distance=distances.min(axis=1)
    )


def _nearest_to_pivots(corpus: DataFrame, k: int) -> pa.Table:
    """Collect the ``k + 1`` smallest distances per cell, deduplicated by id so that a query excludes at most one."""
    deduplicated = (
        corpus.groupBy("vec_id")
        .agg(F.min(struct("distance", "cell")).alias("place"))
        .select("place.*")
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    return (
        deduplicated.withColumn("place", rank).filter(col("place") <= k + 1).toArrow()
    )


def _kth_distance_bound(
    pivot_distances: np.ndarray, nearest: pa.Table, k: int
) -> np.ndarray:
    """Return a radius around each query cell's pivot that is guaranteed to contain ``k + 1`` corpus rows."""
    if len(nearest) <= k:
        return np.full(len(pivot_distances), np.inf)
    cell_ids = nearest["cell"].to_numpy()
    row_distances = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(distances[cell_ids] + row_distances, k)[k]
            for distances in pivot_distances
        ]
    )


def _group_cells(
    pivot_distances: np.ndarray, sizes: np.ndarray, group_size: int
) -> np.ndarray:
    """Order cells along a greedy nearest-neighbour path and split it into groups of about ``group_size`` queries."""
    path, visited = [0], np.zeros(len(sizes), bool)
    for _ in sizes[1:]:
        visited[path[-1]] = True
        path.append(int(np.where(visited, np.inf, pivot_distances[path[-1]]).argmin()))
    group_ids = np.empty(len(sizes), np.int64)
    group_ids[path] = np.unique(
        sizes_to_offsets(sizes[path])[:-1] // group_size, return_inverse=True
    )[1]
    return group_ids
