"""Near-duplicate detection using a self-join over a binary trie of SimHash fingerprints.

The join traverses pairs of trie nodes top-down and prunes a pair once the Hamming distance between their prefixes
exceeds the limit. Spark expands the upper levels, using each node pair as a shuffle key, and keeps splitting pairs that
have too many fingerprints for one task. Tasks traverse the remaining levels locally. Fingerprints are deduplicated
first, so exact duplicates add no cost to the join.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from casemill.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    pack_documents,
    store,
    utf8,
)
from casemill.llm.texts import map_text_batches
from casemill.operators.components import find_components_from_pairs
from casemill.operators.skew import first_per_key, join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
FINGERPRINTS_PER_TASK = 1 << 19

_BITS = 64
_HASH_SEED = 42
_BITS_PER_LEVEL = 4
_PAIRS_PER_BATCH = 1 << 15
_NODE_PAIR_KEYS = ("depth", "low", "high")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if over half of its word shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than a shingle is treated as a
    single shingle. Null or blank text has a fingerprint of zero.
    """
    return map_text_batches(
        utf8(text), partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document key, ``fingerprint``, ``group`` and ``component_id`` for each row of ``docs``.

    A group is a connected component of the graph linking fingerprints within Hamming distance ``max_distance``.
    Blank texts are not treated specially. ``component_id`` is the group's smallest ``doc_id``, and is null only if all
    its IDs are null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = store(_group_fingerprints(fingerprints, max_distance).drop("text_key"))
    component_ids = store(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    components = join_lookup(
        grouped.drop("doc_id"), component_ids, ["group"], salt=["fingerprint"]
    )
    return join_lookup(fingerprints, components, ["fingerprint"], salt=DOCUMENT_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ``doc_id`` with nulls last.

    All columns are preserved. Ties are broken by hashes of the text and of the other columns.
    """
    grouped = _group_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys = _first_document_per_key(grouped, "group").select(*DOCUMENT_KEY)
    # Duplicate rows are combined before the shuffle, and the join reuses the resulting partitioning.
    distinct = first_per_key(
        pack_documents(docs),
        ["document"],
        [xxhash64(to_json(col("doc").dropFields("text")))],
    )
    return join_by_document(distinct, store(retained_keys), "left_semi").select("doc.*")


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once, as ``left``, ``right``."""
    return _join_trie(
        store(fingerprints.select("fingerprint").dropna().distinct()),
        max_distance,
        max_per_task,
    )


def _join_trie(
    fingerprints: DataFrame, max_distance: int, max_per_task: int
) -> DataFrame:
    """Implement ``find_close_pairs`` for fingerprints that are already deduplicated and materialized.

    Each row represents a fingerprint under one node of a pair. ``differing`` is the XOR of the two nodes' prefixes,
    and ``low`` and ``high`` are the prefixes themselves.
    """
    frontier = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("differing")
    )
    task_inputs = []
    for depth in range(_BITS_PER_LEVEL, _BITS + 1, _BITS_PER_LEVEL):
        frontier = _descend_trie(frontier, depth, max_distance)
        oversized = store(
            frontier.groupBy(*_NODE_PAIR_KEYS)
            .count()
            .filter(col("count") > max(max_per_task, 2))
        )
        if oversized.isEmpty():
            task_inputs.append(frontier)
            break
        flagged = store(
            join_lookup(frontier, oversized, _NODE_PAIR_KEYS, salt=["fingerprint"])
        )
        task_inputs.append(flagged.filter("count IS NULL").drop("count"))
        frontier = flagged.filter("count IS NOT NULL")

    def join_subtries(node_pair: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        depth, low, high = (value.as_py() for value in node_pair)
        leaves = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        matches = leaves[_traverse_trie(leaves, depth, low == high, max_distance)].view(
            np.int64
        )
        return pa.table({"left": matches[0], "right": matches[1]})

    node_pairs = (
        reduce(DataFrame.unionByName, task_inputs)
        .drop("differing")
        .groupBy(*_NODE_PAIR_KEYS)
    )
    return node_pairs.applyInArrow(join_subtries, "left long, right long")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return store(
        docs.select(
            *document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``group`` and the key of its first document."""
    distinct = store(_first_document_per_key(fingerprints, "fingerprint"))
    components = find_components_from_pairs(
        store(_join_trie(distinct, max_distance, FINGERPRINTS_PER_TASK))
    )
    grouped = distinct.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def _first_document_per_key(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df, [key], [asc_nulls_last("doc_id"), "text_key"])


def _descend_trie(frontier: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Expand each row to ``depth``, emitting one row per child of the paired node within ``max_distance``."""
    flip_masks = [
        mask for mask in range(1 << _BITS_PER_LEVEL) if mask.bit_count() <= max_distance
    ]
    xor_mask = shiftleft("differing", _BITS_PER_LEVEL).bitwiseOR(col("flip"))
    children = frontier.withColumn("flip", explode(lit(flip_masks))).select(
        "fingerprint", xor_mask.alias("differing")
    )
    prefix = shiftrightunsigned("fingerprint", _BITS - depth)
    other_prefix = prefix.bitwiseXOR(col("differing"))
    pair_keys = {
        "depth": lit(depth),
        "low": least(prefix, other_prefix),
        "high": greatest(prefix, other_prefix),
    }
    return children.filter(bit_count("differing") <= max_distance).withColumns(
        pair_keys
    )


def _traverse_trie(
    leaves: np.ndarray, depth: int, same_node: bool, max_distance: int
) -> np.ndarray:
    """Return the indices of close pairs among the sorted fingerprints under one node pair at ``depth``.

    A node is a range of ``leaves``, and a node pair is an array column of (start, end, start, end, Hamming distance).
    Pairs are processed depth-first in bounded batches.
    """
    prefixes = leaves >> _BITS - depth
    split = int(np.searchsorted(prefixes, prefixes[0], "right"))
    size = len(leaves)
    root = (
        [0, size, 0, size, 0]
        if same_node
        else [0, split, split, size, int(prefixes[0] ^ prefixes[-1]).bit_count()]
    )
    stack = [(depth, np.array(root)[:, None])] if same_node or split < size else []
    matches = [np.empty((2, 0), np.int64)]
    cumulative_zeros: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        # If both nodes have a single leaf, there is no more branching, so compare the fingerprints directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        idx = pairs[:3:2].compress(is_leaf_pair, axis=1)
        is_match = (
            np.bitwise_count(leaves[idx[0]] ^ leaves[idx[1]]) <= max_distance
        ) & (idx[0] != idx[1])
        matches.append(idx[:, is_match])
        if is_leaf_pair.all():
            continue
        if depth not in cumulative_zeros:
            cumulative_zeros[depth] = np.cumsum(
                np.append(False, (leaves >> _BITS - 1 - depth) & 1 == 0), dtype=np.int32
            )
        children = _child_pairs(
            pairs.compress(~is_leaf_pair, axis=1), cumulative_zeros[depth], max_distance
        )
        batch_starts = range(0, children.shape[1], _PAIRS_PER_BATCH)
        stack += [
            (depth + 1, children[:, start : start + _PAIRS_PER_BATCH])
            for start in batch_starts
        ]
    return np.hstack(matches)


def _child_pairs(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes within ``max_distance``, omitting symmetric duplicates."""

    def split_nodes(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        split = start + cumulative_zeros[end] - cumulative_zeros[start]
        return [(0, start, split), (1, split, end)]

    child_pairs = []
    right_children = split_nodes(*pairs[2:4])
    for left_bit, left_start, left_end in split_nodes(*pairs[:2]):
        for right_bit, right_start, right_end in right_children:
            distances = pairs[4] + (left_bit != right_bit)
            is_valid = (
                (left_start < left_end)
                & (right_start < right_end)
                & (left_start <= right_start)
            )
            idx = np.flatnonzero(is_valid & (distances <= max_distance))
            child_pairs.append(
                np.stack(
                    [
                        field[idx]
                        for field in (
                            left_start,
                            left_end,
                            right_start,
                            right_end,
                            distances,
                        )
                    ]
                )
            )
    return np.hstack(child_pairs)


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts):
        if words := text.lower().split():
            shingles = zip(
                *(words[start:] for start in range(min(shingle_words, len(words)))),
                strict=False,
            )
            hashes = np.fromiter(
                map(
                    xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
                ),
                "<u8",
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
            fingerprint_bits[row] = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
