import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from casemill.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    label_connected_components,
    make_documents_df,
    replace_words,
    make_edge_case_texts,
    generate_text,
)
from tests.support import make_df, rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_corpus():
    base_text = generate_text("base", 900)
    near_duplicates = [(100 + i, replace_words(base_text, 20 * i)) for i in range(40)]
    short_docs = [(1, "One"), (2, "one\t"), (3, "É one"), (4, "é ONE")]
    return [
        *short_docs,
        *near_duplicates,
        *((200 + i, generate_text("copy", 30)) for i in range(30)),
        *make_edge_case_texts(),
    ]


def test_groups_match_connected_components_of_close_fingerprints(spark):
    texts = make_corpus()
    fingerprints = [reference_simhash(text) for _, text in texts]
    edges = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    labels = label_connected_components(len(texts), edges)
    doc_ids = [doc_id for doc_id, _ in texts]
    members = (
        [
            doc_id
            for doc_id, label in zip(doc_ids, labels, strict=True)
            if label == component and doc_id
        ]
        for component in labels
    )
    expected = zip(
        doc_ids,
        fingerprints,
        (min(member_ids, default=None) for member_ids in members),
        strict=True,
    )
    actual = rows(
        near_duplicate_groups(make_documents_df(spark, texts)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(expected)
    assert len(set(labels)) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("distance", "per_task"), [(0, 10_000), (2, 10_000), (2, 150), (5, 10_000)]
)
def test_trie_join_finds_each_close_pair_once(spark, distance, per_task):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(20)
    }
    # These fingerprints share a 12-bit prefix, forcing their trie node to split several times.
    fingerprints |= {0xABC << 52 | rng.getrandbits(10) << 42 for _ in range(300)}
    signed_df = make_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in [*fingerprints, *fingerprints]],
    )
    actual = sorted(
        (left % 2**64, right % 2**64)
        for left, right in rows(find_close_pairs(signed_df, distance, per_task))
    )
    assert actual == [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, without_broadcast):
    docs_df = make_documents_df(
        spark, [*make_edge_case_texts(), (7, generate_text("no id", 60))]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "group") == [
        (doc_id, "mine") for doc_id in (7, 900, 903, 904, 904, 905, 906, 907)
    ]
