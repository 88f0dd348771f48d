import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.suffix_dedup import remove_duplicate_substrings
from casemill.llm.suffix_sorting import disk_array, sorted_suffixes
from tests.llm.support import (
    make_documents_df,
    replace_words,
    make_edge_case_texts,
    generate_text,
)


def reference_substring_dedup(texts, size):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    window_counts = Counter(
        hash(data[i : i + size])
        for _, data in encoded
        for i in range(len(data) - size + 1)
    )
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if window_counts[hash(data[i : i + size])] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ), deduped


def assert_matches_reference(spark, texts, size=200, **options):
    result_rows = remove_duplicate_substrings(
        make_documents_df(spark, texts), size, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(reference_substring_dedup(texts, size))


@settings(max_examples=80, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 4),
    st.sampled_from([1, 4, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats, block):
    text = [*symbols * repeats, 0]
    blocks = list(sorted_suffixes(np.array(text, np.uint16), block))
    expected_positions = sorted(
        range(len(text) - 1), key=lambda pos: text[pos:], reverse=True
    )
    assert [pos for positions, _ in blocks for pos in positions] == expected_positions
    expected_lcp = [
        len(os.path.commonprefix([text[left:], text[right:]]))
        for left, right in pairwise(expected_positions)
    ]
    assert [length for _, lcp in blocks for length in lcp][1:] == expected_lcp


def test_sort_peak_memory_is_below_suffix_array_size():
    text = disk_array(600_001, np.uint16)
    text[:-1] = np.tile(np.random.default_rng(0).integers(1, 30, 300_000), 2)
    tracemalloc.start()
    max_lcp = max(lcp.max() for _, lcp in sorted_suffixes(text, block=4096))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max_lcp == 300_000
    assert peak_bytes < 8 * len(text)


def test_removes_exactly_the_duplicate_windows(spark):
    passage = generate_text("passage", 80)
    other_passage = generate_text("other", 80)
    texts = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other_passage[:199]}>"),
        (4, f"[{other_passage[:199]}]"),
        # These two would only match if a window crossed the document boundary between them.
        (5, passage[210:320]),
        (6, passage[320:]),
        (7, passage[205:]),
        (8, "q" * 200),
        (9, "z" * 201),
        (10, f"{generate_text(10, 50)} - {generate_text(10, 50)}"),
        # These differ only in the second UTF-8 byte of their first and last characters.
        (11, f"é{generate_text(11, 50)}é"),
        (12, f"è{generate_text(11, 50)}è"),
        *(
            (20 + i, replace_words(generate_text("near", 4000), 700 * i))
            for i in range(4)
        ),
    ]
    assert_matches_reference(spark, texts + make_edge_case_texts(), shard_bytes=100_000)


def test_splits_skewed_shard_without_missing_duplicates(spark, without_broadcast):
    rng = random.Random(0)
    paddings = ("".join(rng.choices("ab", k=24)) for _ in range(300))
    texts = [
        (doc_id, f"{padding[:12]}the same stock line{padding[12:]}")
        for doc_id, padding in enumerate(paddings)
    ]
    assert_matches_reference(spark, texts, size=24, shard_bytes=8000)


def test_dedup_matches_brute_force_on_sample_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    assert_matches_reference(
        spark,
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)),
    )
