"""Exact substring deduplication, using one suffix array per corpus shard.

To avoid missing duplicates across shards, each window of ``min_bytes`` is assigned an ``anchor``: its minimizer, the
smallest hash among its byte n-grams. Identical windows have the same anchor. An anchor that occurs only once rules out
a duplicate, so most text is never shuffled. Every other anchor gets a partition key, ``home``, derived from one of its
occurrences. The anchors of a duplicated passage usually share a partition key, so the passage is shuffled as one
contiguous *piece*. A shard receives at most two copies of a piece, which is enough to detect a duplicate. Pieces under
a skewed key are split recursively with longer anchors until they spread across shards.

``suffix_sorting`` builds each shard's suffix array on the executor's disk. A window is a duplicate if its suffix shares
a prefix of at least ``min_bytes`` with an adjacent entry in the suffix array.
"""

import math
import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    inline_outer,
    least,
    length,
    lit,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from casemill.llm.arrays import (
    ngram_hashes,
    sizes_to_offsets,
    sliding_reduce,
    is_run_start,
    find_true_runs,
)
from casemill.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    merge_spans,
    store,
    utf8,
)
from casemill.llm.suffix_sorting import disk_array, sorted_suffixes, with_previous
from casemill.llm.texts import to_list_array, map_text_batches, to_struct_array
from casemill.operators.skew import join_lookup

MIN_BYTES = 200
SHARD_BYTES = 2 << 20

_SHARDS_PER_PARTITION = 4
_MAX_SHARD_BYTES = 32 << 20
_ANCHOR_BYTES = 48
_CHUNK_BYTES = 8192
# Hashing allocates several arrays of eight times this size, which should fit in the CPU cache.
_BATCH_BYTES = 1 << 15
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SEGMENTS_SCHEMA = "array<struct<anchor: long, stretch: int, start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    For each row of ``docs``, returns ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal half-open byte ranges,
    and the remaining bytes in ``kept``, which may be cut mid-character. All occurrences are removed, including the
    first, so duplicate rows of at least ``min_bytes`` become empty. Matches never cross document boundaries. Null text
    is treated as empty, IDs may be null or duplicated, and other columns are ignored. Shards hold about
    ``shard_bytes``, or more if needed to limit the shard count; memory use per task is unaffected.
    """
    texts = docs.select(*document_key(), utf8("text").alias("data"))
    anchor_bytes = min(_ANCHOR_BYTES, math.ceil(min_bytes / 2))
    chunk_hash = xxhash64(*DOCUMENT_KEY, "stretch")
    spans = _find_duplicate_spans(
        texts.withColumn("copies", lit(1)),
        chunk_hash,
        min_bytes,
        anchor_bytes,
        shard_bytes,
    )
    with_spans = join_by_document(texts, store(merge_spans(spans)), "left")
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    return with_spans.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        _remaining_bytes().alias("kept"),
    )


def _remaining_bytes() -> Column:
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(length("data")))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring("data", start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _find_duplicate_spans(
    texts: DataFrame,
    partition_key: Column,
    min_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of spans covering the duplicate substrings in ``data``.

    ``copies`` is each text's occurrence count. An anchor's ``home`` is the minimum ``partition_key`` of its segments.
    """
    segment_fn = partial(
        _compute_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    segments = texts.select(
        *DOCUMENT_KEY,
        "copies",
        inline(
            map_text_batches(col("data"), segment_fn, _SEGMENTS_SCHEMA, _BATCH_BYTES)
        )
    )
    segments = store(segments)
    anchors = segments.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min(partition_key).alias("home")
    )
    shared_anchors = store(anchors.filter("n > 1").drop("n"))
    candidates = join_lookup(
        segments.drop("copies"),
        shared_anchors,
        ["anchor"],
        salt=[*DOCUMENT_KEY, "start"],
        how="inner",
    )
    pieces = store(_fetch_pieces(candidates, texts, min_bytes))
    capped_copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    distinct_pieces = store(
        pieces.groupBy("home", *_DIGEST_COLUMNS, "data").agg(capped_copies)
    )

    byte_count = F.sum(col("copies") * length("data"))
    total_bytes = distinct_pieces.agg(byte_count).first()[0] or 1
    target_tasks = _SHARDS_PER_PARTITION * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bytes_per_shard = max(
        shard_bytes, min(total_bytes // target_tasks, _MAX_SHARD_BYTES)
    )
    # Stop recursing once anchors span the whole window, since each then has very few distinct pieces.
    needs_split = (col("load") > bytes_per_shard // 2) & lit(anchor_bytes < min_bytes)
    skewed_keys = store(
        distinct_pieces.groupBy("home")
        .agg(byte_count.alias("load"))
        .filter(needs_split)
    )
    flagged = join_lookup(distinct_pieces, skewed_keys, ["home"], salt=_DIGEST_COLUMNS)
    shards = (
        flagged.filter("load IS NULL")
        .drop("load")
        .repartition(math.ceil(total_bytes / bytes_per_shard), "home")
    )
    schema = "digest_high long, digest_low long, start int, end int"
    piece_spans = shards.mapInArrow(partial(_search_shard, min_bytes=min_bytes), schema)
    if not skewed_keys.isEmpty():
        skewed_texts = flagged.filter("load IS NOT NULL").withColumnsRenamed(
            dict(zip(_DIGEST_COLUMNS, DOCUMENT_KEY, strict=True))
        )
        skewed_texts = skewed_texts.select(*DOCUMENT_KEY, "data", "copies")
        next_anchor_bytes = (anchor_bytes + min_bytes + 1) // 2
        piece_spans = piece_spans.union(
            _find_duplicate_spans(
                skewed_texts, col("anchor"), min_bytes, next_anchor_bytes, shard_bytes
            )
        )

    matches = join_lookup(
        pieces.drop("data"),
        store(piece_spans),
        _DIGEST_COLUMNS,
        salt=[*DOCUMENT_KEY, "offset"],
        how="inner",
    )
    return matches.select(
        *DOCUMENT_KEY,
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _fetch_pieces(segments: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Merge adjacent segments with the same ``home`` into pieces, and fetch their bytes with one lookup per text."""
    merged = merge_spans(segments, [*DOCUMENT_KEY, "stretch", "home"])
    # With plain inline, Spark would add a filter on the array and re-sort its span boundaries for each element.
    spans = merged.select(*DOCUMENT_KEY, "home", inline_outer("spans"))
    requests = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("home", "start", "end")).alias("requests")
    )
    joined = join_by_document(texts, store(requests)).select(
        *texts.columns, inline("requests")
    )
    data = substring(
        "data", col("start") + 1, col("end") - col("start") + min_bytes - 1
    ).alias("data")
    pieces = joined.select(
        *DOCUMENT_KEY, "copies", "home", col("start").alias("offset"), data
    )
    return pieces.withColumns(
        {name: xxhash64(lit(name), "data") for name in _DIGEST_COLUMNS}
    )


def _compute_segments(
    texts: list[bytes], min_bytes: int, anchor_bytes: int
) -> pa.ListArray:
    """Split each text into segments: runs of consecutive windows with the same anchor.

    ``stretch`` is the segment's chunk index within its text. Pieces never cross a chunk boundary.
    """
    offsets = sizes_to_offsets([len(text) for text in texts])
    ngrams_per_window = min_bytes - anchor_bytes + 1
    hashes = ngram_hashes(
        np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64), anchor_bytes
    )
    anchors = sliding_reduce(hashes, ngrams_per_window, np.minimum)

    text_bounds = np.clip(
        np.concatenate([offsets, offsets - min_bytes + 1]), 0, len(anchors)
    )
    bounds = np.union1d(np.flatnonzero(is_run_start(anchors)), text_bounds)
    # In periodic text the anchor stays the same after its n-gram leaves the window. Splitting at some of these points
    # yields short, identical pieces and ensures that the anchor of a self-repeating segment is counted more than once.
    splits = 1 + np.flatnonzero(hashes[: len(anchors)][:-1] == anchors[1:])
    splits = splits[bounds[bounds.searchsorted(splits)] != splits]
    bounds = np.sort(
        np.append(
            bounds,
            splits[
                is_run_start(bounds.searchsorted(splits))
                | is_run_start(splits // ngrams_per_window)
            ],
        )
    )

    text_idx = offsets.searchsorted(bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] + min_bytes <= offsets[text_idx + 1]
    text_idx, anchor = text_idx[in_bounds], anchors[bounds[:-1][in_bounds]].view(
        np.int64
    )
    start, end = (
        (bound[in_bounds] - offsets[text_idx]).astype(np.int32)
        for bound in (bounds[:-1], bounds[1:])
    )
    list_offsets = text_idx.searchsorted(np.arange(len(texts) + 1))
    chunk_idx = np.cumsum(
        is_run_start(start // _CHUNK_BYTES) | ~is_run_start(anchor), dtype=np.int32
    )
    return to_list_array(
        list_offsets,
        to_struct_array(
            anchor=anchor,
            stretch=chunk_idx - chunk_idx[list_offsets[text_idx]],
            start=start,
            end=end,
        ),
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's byte ranges covered by duplicate windows, spilling the text and piece index to disk."""
    with tempfile.TemporaryFile() as symbol_file, tempfile.TemporaryFile() as index_file:
        num_symbols = num_batches = 0
        for batch in (batch for batch in batches if batch.num_rows):
            symbols, starts = _encode_symbols(batch)
            np.save(
                index_file,
                np.stack(
                    [
                        num_symbols + starts,
                        *(batch[name].to_numpy() for name in _DIGEST_COLUMNS),
                    ]
                ),
            )
            np.save(
                index_file, num_symbols + starts[-1] + len(batch["data"][-1].as_py())
            )
            symbol_file.write(symbols.tobytes())
            num_symbols, num_batches = num_symbols + len(symbols), num_batches + 1
        symbol_file.write(bytes(2))
        symbol_file.flush()

        is_duplicate = _duplicate_window_mask(
            np.asarray(np.memmap(symbol_file, np.uint16, "r")), min_bytes
        )
        index_file.seek(0)
        for _ in range(num_batches):
            (starts, digest_high, digest_low), end = np.load(index_file), np.load(
                index_file
            )
            run_starts, run_ends = (
                starts[0] + bounds
                for bounds in find_true_runs(is_duplicate[starts[0] : end])
            )
            piece_idx = starts.searchsorted(run_starts, "right") - 1
            start, stop = (
                (bounds - starts[piece_idx]).astype(np.int32)
                for bounds in (run_starts, run_ends + min_bytes - 1)
            )
            yield pa.record_batch(
                [digest_high[piece_idx], digest_low[piece_idx], start, stop],
                [*_DIGEST_COLUMNS, "start", "end"],
            )


def _encode_symbols(pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pieces as one symbol array, and return it with each piece's start offset.

    Each byte is encoded as its value plus 2, and each piece is terminated by a 1. Second copies of duplicated pieces
    are appended at the end.
    """
    data = pieces["data"].to_pylist()
    data += [data[row] for row in np.flatnonzero(pieces["copies"].to_numpy() > 1)]
    offsets = sizes_to_offsets([len(piece) + 1 for piece in data])
    symbols = np.frombuffer(b"\0".join([*data, b""]), np.uint8).astype(np.uint16) + 2
    symbols[offsets[1:] - 1] = 1
    return symbols, offsets[: pieces.num_rows]


def _duplicate_window_mask(symbols: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of positions whose ``min_bytes`` window lies within one piece and also occurs elsewhere."""
    is_duplicate = disk_array(len(symbols), bool)
    for prev_positions, positions, lcp in with_previous(
        sorted_suffixes(symbols), len(symbols) - 1
    ):
        is_match = lcp >= min_bytes
        is_duplicate[prev_positions[is_match]] = is_duplicate[positions[is_match]] = (
            True
        )
    for start in range(0, len(symbols), SHARD_BYTES):
        within_piece = sliding_reduce(
            symbols[start : start + SHARD_BYTES + min_bytes - 1] > 1,
            min_bytes,
            np.logical_and,
        )
        is_duplicate[start : start + len(within_piece)] &= within_piece
    return is_duplicate
