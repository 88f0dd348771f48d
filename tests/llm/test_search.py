import numpy as np
import pytest
from pyspark.sql.functions import avg, size

from casemill.llm import queries
from casemill.llm.learned_index import (
    balanced_partition,
    build_index,
    build_knn_graph,
    recall_by_probes,
    search_index,
)
from casemill.llm.vectors import filter_valid_vectors
from casemill.llm.voronoi_search import exact_top_k, route_to_groups
from tests.llm.support import brute_force_top_k, embeddings
from tests.support import rows

INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan"), 1.0]),
    (93, [float("-inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def generate_clustered_vectors(count, num_clusters=16):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, 12))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(num_clusters, size=count)] + rng.normal(
        0, 0.01, (count, 12)
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_search_handles_ties_unequal_norms_and_skew(spark, without_broadcast):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (600, 3)) * rng.integers(1, 6, (600, 1))
    matrix[::3], matrix[20] = (9, 9, 9), 0
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, vectors, "long")
    result_df = exact_top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, tile_rows=50
    )
    assert rows(result_df) == brute_force_top_k(vectors[::10], vectors, 7)


def test_clustered_vectors_route_to_few_groups_without_losing_recall(spark):
    vectors = list(enumerate(generate_clustered_vectors(2000).tolist()))
    vectors_df = filter_valid_vectors(embeddings(spark, vectors))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    routes = route_to_groups(
        queries_df, vectors_df, 5, max_pivots=2048, min_groups=8, tile_rows=1000
    )
    assert routes.rows.agg(avg(size("groups"))).first()[0] < 3
    assert rows(exact_top_k(queries_df, vectors_df, 5)) == brute_force_top_k(
        vectors[::20], vectors, 5
    )


@pytest.mark.parametrize("exact", [True, False])
def test_search_handles_edge_case_vectors_and_fewer_than_k_rows(spark, exact):
    valid_vectors = [
        (1, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [-1.0]),
        (3, [0.5, 0.5]),
        (4, [0.25, 1.0, 8.0]),
    ]
    zero_vectors = [(5, [0.0, 0.0]), (6, [])]
    vectors_df = embeddings(
        spark, [*valid_vectors, valid_vectors[0], *zero_vectors, *INVALID_EMBEDDINGS]
    )
    result_df = (
        exact_top_k(vectors_df, vectors_df, 20)
        if exact
        else search_index(build_index(vectors_df), vectors_df, 20)
    )
    searchable_vectors = valid_vectors + zero_vectors * exact
    assert rows(result_df) == brute_force_top_k(
        searchable_vectors, searchable_vectors, 20
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(2000), 10)
    partition_ids = balanced_partition(graph, 8)
    assert np.bincount(partition_ids).max() <= 1.05 * 2000 / 8 + 1
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.7


def test_index_trained_on_small_sample_needs_few_probes_for_clustered_vectors(spark):
    vectors = list(enumerate(generate_clustered_vectors(3000).tolist()))
    vectors_df = filter_valid_vectors(embeddings(spark, vectors))
    index = build_index(vectors_df, parts=32, sample_rows=1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.rows.count() == len(vectors)
    assert recall_by_probes(index, queries_df, 10, trial_queries=100)[3] >= 0.9
    assert (
        recall(
            rows(search_index(index, queries_df, 10, probes=4)),
            brute_force_top_k(vectors[::20], vectors, 10),
        )
        >= 0.9
    )


def test_learned_index_meets_target_recall_on_sample_data(spark, large_dir):
    vectors = rows(
        spark.read.parquet(f"{large_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    actual = rows(queries.approximate_neighbours(spark, large_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    exact_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    assert all(
        exact_scores.get((query_id, vec_id), score) == score
        for query_id, _, vec_id, score in actual
    )
