"""Detect long duplicate passages, regardless of line breaks.

A *window* is ``2 * min_words`` consecutive words of a document, keyed by its MinHash over shingles of ``min_words``
words. Consecutive windows whose key comes from the same shingle form a *segment*. A segment with a unique key
contains no duplicates, and one identical to an earlier segment is a duplicate in full. Only the remaining segments
are expanded into windows, which are grouped by hash to find each first occurrence without pairwise comparison.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    inline,
    pmod,
    rank,
    when,
)

from casemill.llm.arrays import (
    enumerate_items,
    ngram_hashes,
    sizes_to_offsets,
    slices_by_size,
    sliding_reduce,
    is_run_start,
)
from casemill.llm.frames import (
    DOCUMENT_KEY,
    join_by_document,
    merge_spans,
    store,
    stored,
)
from casemill.llm.texts import (
    BATCH_BYTES,
    Words,
    to_list_array,
    lower_case,
    map_text_batches,
    to_struct_array,
)
from casemill.operators.skew import lane_count

_RANGES_SCHEMA = "array<struct<key: long, digest: long, start: int, end: int>>"
_POSITION_KEYS = (*DOCUMENT_KEY, "start")


def find_duplicate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return word ranges (``start``, ``end``) per document key covering only the windows of ``data`` seen earlier."""
    segments_col = map_text_batches(
        col("data"), partial(_compute_segments, min_words=min_words), _RANGES_SCHEMA
    )
    with (
        stored(texts.select(*DOCUMENT_KEY, inline(segments_col))) as segments,
        stored(_find_collisions(segments, ["key"])) as collisions,
        stored(
            _fetch_windows(collisions.filter("NOT repeats"), texts, min_words)
        ) as windows,
    ):
        duplicates = collisions.union(
            _find_collisions(windows, ["key", "digest"])
        ).filter("repeats")
        return store(merge_spans(duplicates)).select(*DOCUMENT_KEY, inline("spans"))


def _find_collisions(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate ranges (``repeats``) and first occurrences that may share ``keys`` with a different range.

    Hot keys are salted: ranges are ranked within each salt, then the first occurrences are ranked across salts.
    """
    num_salts = lane_count(ranges, keys)
    dedup_window = Window.partitionBy("lane", "key", "digest").orderBy(
        asc_nulls_last("doc_id"), "text_key", "start"
    )
    # A document that appears twice ties in rank, so it is not flagged as a duplicate of itself.
    is_duplicate = rank().over(dedup_window) > 1
    key_window = Window.partitionBy("lane", *keys)
    may_collide = (num_salts > 1) | (
        F.min("digest").over(key_window) != F.max("digest").over(key_window)
    )

    salted = ranges.withColumn(
        "lane", pmod(F.hash(*_POSITION_KEYS), num_salts)
    ).repartition("lane", *keys)
    ranked = (
        salted.withColumn("repeats", is_duplicate)
        .withColumn("has_rival", may_collide)
        .filter("repeats OR has_rival")
    )
    regrouped = ranked.withColumn(
        "lane", when(col("repeats"), col("lane")).otherwise(-1)
    )
    return regrouped.select(
        *_POSITION_KEYS, "end", (col("repeats") | is_duplicate).alias("repeats")
    )


def _fetch_windows(segments: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Fetch the windows of the given segments, with one lookup per document."""

    @arrow_udf(_RANGES_SCHEMA)
    def extract_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for data, starts in batches:
            for chunk in slices_by_size(pc.binary_length(data).to_numpy(), BATCH_BYTES):
                yield _select_windows(data[chunk].to_pylist(), starts[chunk], min_words)

    requests = store(
        segments.groupBy(*DOCUMENT_KEY).agg(collect_list("start").alias("starts"))
    )
    return join_by_document(texts, requests).select(
        *DOCUMENT_KEY, inline(extract_windows("data", "starts"))
    )


def _compute_segments(texts: list[bytes], min_words: int) -> pa.ListArray:
    """Return each text's segments. A segment's digest is the sum of its window digests."""
    text_offsets, segment_offsets, keys, digests, starts = _compute_windows(
        texts, min_words
    )
    first_idx = segment_offsets[:-1]
    last_idx = segment_offsets[1:] - 1
    segment_digests = np.add.reduceat(digests, first_idx)
    fields = to_struct_array(
        key=keys[first_idx],
        digest=segment_digests,
        start=starts[first_idx],
        end=starts[last_idx] + 2 * min_words,
    )
    return to_list_array(first_idx.searchsorted(text_offsets), fields)


def _select_windows(
    texts: list[bytes], segment_starts: pa.ListArray, min_words: int
) -> pa.ListArray:
    """Return each text's windows in the segments that begin at the word positions in ``segment_starts``."""
    text_offsets, segment_offsets, keys, digests, starts = _compute_windows(
        texts, min_words
    )
    segment_counts = segment_starts.value_lengths().to_numpy()
    first_idx = (
        np.repeat(text_offsets[:-1], segment_counts)
        + segment_starts.flatten().to_numpy()
    )
    segment_sizes = (
        segment_offsets[segment_offsets.searchsorted(first_idx, "right")] - first_idx
    )
    segment_idx, positions = enumerate_items(segment_sizes)
    idx = first_idx[segment_idx] + positions
    fields = to_struct_array(
        key=keys[idx],
        digest=digests[idx],
        start=starts[idx],
        end=starts[idx] + 2 * min_words,
    )
    return to_list_array(
        sizes_to_offsets(segment_sizes)[sizes_to_offsets(segment_counts)], fields
    )


def _compute_windows(texts: list[bytes], min_words: int) -> tuple[np.ndarray, ...]:
    """Return the text and segment offsets into the window arrays, and each window's key, digest and start."""
    words = Words.of([lower_case(text) for text in texts])
    word_hashes = words.hashes()
    first_word = words.before(words.text_offsets)
    window_counts = np.maximum(np.diff(first_word) - 2 * min_words + 1, 0)
    text_idx, starts = enumerate_items(window_counts)
    word_idx = first_word[text_idx] + starts
    shingles = ngram_hashes(word_hashes, min_words)
    keys = sliding_reduce(shingles, min_words + 1, np.minimum)[word_idx]
    digests = ngram_hashes(word_hashes, 2 * min_words)[word_idx]
    is_segment_start = (starts == 0) | is_run_start(keys)
    # Also start a new segment when an equal shingle becomes the minimum, so no segment contains the same window twice.
    is_segment_start[1:] |= (shingles[word_idx] == keys)[:-1]
    segment_offsets = np.append(np.flatnonzero(is_segment_start), len(word_idx))
    return (
        sizes_to_offsets(window_counts),
        segment_offsets,
        keys.view(np.int64),
        digests.view(np.int64),
        starts.astype(np.int32),
    )
