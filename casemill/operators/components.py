"""Exact connected components of members linked by shared tokens, for graphs of any diameter.

Each iteration partitions the edges by token, and every task finds its local components and labels each with one of
its members. A member labelled differently in different tasks connects those labels, which gives the same problem
on a contracted graph. Labels are chosen by a hash that is reseeded on every iteration, so any graph, even a single
long path, shrinks geometrically (Boegeholz, Brand and Todor 2020, "In-database connected component analysis").
Every iteration is materialized, so losing an executor recomputes at most part of one iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from casemill.operators.skew import lane_count
from casemill.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the component id (``group``) of each ``member``, given non-null (``member``, ``token``) edges.

    A component is identified by one of its members. Isolated members are omitted.
    """
    edges = materialize(edges.select("member", "token").distinct())
    partitioned = _salt_hot_tokens(edges).repartition(
        _initial_partition_count(edges, links_per_task), "token", "lane"
    )
    return _contract_graph(partitioned, links_per_task)


def find_components_from_pairs(
    pairs: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Like ``find_connected_components``, but for materialized, non-null (``left``, ``right``) member pairs.

    Each row holds both endpoints, so it can go to any partition. The first iteration uses round-robin partitioning
    and needs no deduplication or hot key detection.
    """
    partitioned = pairs.repartition(_initial_partition_count(pairs, links_per_task / 2))
    endpoints = explode(array("left", "right")).alias("member")
    return _contract_graph(
        partitioned.select(endpoints, col("left").alias("token")), links_per_task
    )


def _initial_partition_count(df: DataFrame, rows_per_task: float) -> int:
    return max(
        math.ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _contract_graph(edges: DataFrame, links_per_task: int, seed: int = 0) -> DataFrame:
    """Label components per partition, then recursively merge the labels. A member has at most one label per task."""
    labelled = materialize(
        _label_local_components(edges, seed)
        .groupBy("member")
        .agg(collect_set("label").alias("labels"))
    )
    components = labelled.select("member", array_min("labels").alias("group"))
    multi_labelled = labelled.filter("size(labels) > 1")
    label_edges = multi_labelled.select(
        col("member").alias("token"), explode("labels").alias("member")
    )
    num_partitions = math.ceil(label_edges.count() / links_per_task)
    if not num_partitions:
        return components
    if num_partitions > 1:
        label_mapping = _contract_graph(
            label_edges.repartition(num_partitions, "token"), links_per_task, seed + 1
        )
    else:
        # These labels are final only because all remaining edges are in a single partition.
        label_mapping = materialize(
            _label_local_components(label_edges.repartition(1), seed + 1)
        )
    merged = components.join(
        label_mapping.toDF("group", "merged_into"), "group", "left"
    )
    return merged.select("member", coalesce("merged_into", "group").alias("group"))


def _salt_hot_tokens(edges: DataFrame) -> DataFrame:
    """Split each hot token into salt buckets, replicating one member to every bucket to preserve connectivity."""
    num_buckets = lane_count(edges, ["token"])
    representatives = (
        edges.filter(num_buckets > 1)
        .groupBy("token")
        .agg(F.min("member").alias("member"))
    )
    salted = edges.withColumn("lane", pmod(F.hash("member"), num_buckets))
    return salted.unionByName(
        representatives.withColumn("lane", explode(sequence(lit(0), num_buckets - 1)))
    )


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    member_type = edges.schema["member"].dataType.simpleString()
    ranked = edges.select(
        "member", "token", xxhash64(lit(seed), "member").alias("rank")
    )
    return ranked.mapInArrow(
        _label_partition, f"member {member_type}, label {member_type}"
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each connected component in this partition with its lowest-ranked member, omitting singletons."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    edges = pa.Table.from_batches(non_empty_batches).sort_by(
        [("rank", "ascending"), ("member", "ascending")]
    )
    members, tokens = (
        edges[name].combine_chunks().dictionary_encode() for name in ("member", "token")
    )
    member_ids = members.indices.to_numpy()
    token_ids = tokens.indices.to_numpy()
    first_member_by_token = member_ids[np.unique(token_ids, return_index=True)[1]]
    labels = find_component_roots(
        member_ids, first_member_by_token[token_ids], len(members.dictionary)
    )
    linked = np.flatnonzero(np.bincount(labels)[labels] > 1)
    yield pa.record_batch(
        {
            "member": members.dictionary.take(linked),
            "label": members.dictionary.take(labels[linked]),
        }
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized union-find with path compression."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root
