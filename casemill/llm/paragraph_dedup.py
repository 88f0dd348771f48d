"""Paragraph and passage deduplication using MinHash LSH.

Exact duplicates are collapsed first, and the distinct paragraphs are numbered in corpus order. Paragraphs that
share a key form a bucket, whose earliest member is its *leader*. Every member is compared exactly with its leader,
which resolves a bucket of near-duplicates of any size in linear time. Members that do not match their leader are then
compared with the rest of their bucket in bounded tiles, so no colliding near-duplicate pair is missed. When there
are many such members, as with templated text, a shingle count first prunes those with too many unique shingles.
Clusters are the connected components of the verified pairs, and only the first occurrence in each cluster is kept.

A passage embedded in otherwise unrelated paragraphs does not make them near-duplicates. Window keys put these in the
same bucket too, and the comparison with the leader then removes only the shared words. ``find_duplicate_passages``
also searches each document's full word sequence for long passages, across line breaks.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casemill.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    merge_spans,
    store,
    stored,
    utf8,
    join_document_results,
)
from casemill.llm.minhash import PARAGRAPHS_SCHEMA, DedupRule
from casemill.llm.passages import find_duplicate_passages
from casemill.llm.texts import Words, map_text_batches
from casemill.operators.components import (
    find_components_from_pairs,
    find_component_roots,
)
from casemill.operators.skew import first_per_key, join_lookup

DEFAULT_RULE = DedupRule()
TILE_PARAGRAPHS = 512
# Counting a paragraph's shingles shuffles about as many bytes as replicating it to this many tiles.
HOT_BUCKET_SALTS = 8

_POSITION_KEYS = (*DOCUMENT_KEY, "line")
_TILE_KEYS = ("bucket", "seeker_lane", "member_lane")


def remove_duplicate_paragraphs(
    docs: DataFrame,
    rule: DedupRule = DEFAULT_RULE,
    tile_paragraphs: int = TILE_PARAGRAPHS,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and removed ``spans`` as half-open word ranges.

    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then line. Only the first paragraph of each
    cluster is kept. A passage that occurs verbatim earlier, in the same document or another, is also removed: always
    if it has at least ``2 * rule.min_words`` words, regardless of line breaks, and if it has at least
    ``rule.min_words`` words when the leader of one of its paragraph's buckets contains it.
    Merged spans shorter than ``rule.min_words``, such as a lone heading, are kept unless they cover the whole text.

    Texts with nothing to remove, including null and empty ones, are returned unchanged. Rows with the same ``doc_id``
    and text count as one document and get the same result. Other columns are ignored.
    """
    return _rewrite_documents(docs, rule, tile_paragraphs).select(
        "doc.doc_id", "doc.text", "spans"
    )


def drop_duplicate_paragraphs(
    docs: DataFrame, rule: DedupRule = DEFAULT_RULE
) -> DataFrame:
    """Deduplicate ``text``, preserving other columns and dropping documents whose words were all removed."""
    rewritten = _rewrite_documents(docs, rule, TILE_PARAGRAPHS)
    return rewritten.filter("size(spans) = 0 OR doc.text != ''").select("doc.*")


def find_duplicate_spans(
    docs: DataFrame, rule: DedupRule, tile_paragraphs: int
) -> DataFrame:
    """Return the word ``spans`` to remove for each document key that has any."""
    texts = docs.select(*document_key(), utf8("text").alias("data"))
    long_passages = find_duplicate_passages(texts, rule.min_words)
    occurrences, paragraphs, members = _bucket_paragraphs(texts, rule)
    paragraph_texts = store(
        _fetch_paragraph_text(
            paragraphs.join(members.select("number").distinct(), "number", "left_semi"),
            texts,
        )
    )
    comparisons = store(_compare_with_leaders(members, paragraph_texts, rule))
    edges = comparisons.filter("alike").select("number", "leader")
    edges = store(
        edges.union(
            _link_remaining_members(
                members, comparisons, paragraph_texts, rule, tile_paragraphs
            )
        )
    )

    duplicates = _find_cluster_duplicates(edges).withColumn("is_copy", lit(True))
    passages = comparisons.filter("size(passages) > 0").groupBy("number")
    passages = passages.agg(flatten(collect_set("passages")).alias("passages"))
    dedup_lookup = paragraphs.select(
        "digest", "number", struct(*_POSITION_KEYS).alias("first")
    )
    dedup_lookup = dedup_lookup.join(duplicates, "number", "left").join(
        passages, "number", "left"
    )
    flagged = join_lookup(
        occurrences.drop("keys"),
        dedup_lookup,
        ["digest"],
        salt=_POSITION_KEYS,
        how="inner",
    )

    full_span = array(struct(lit(0).alias("start"), col("n_words").alias("end")))
    is_duplicate = col("is_copy").isNotNull() | (
        struct(*_POSITION_KEYS) != col("first")
    )
    relative_spans = flagged.select(
        *DOCUMENT_KEY,
        "first_word",
        inline(when(is_duplicate, full_span).otherwise(col("passages"))),
    )
    absolute_bounds = (
        (col("first_word") + col(bound)).alias(bound) for bound in ("start", "end")
    )
    spans = merge_spans(
        relative_spans.select(*DOCUMENT_KEY, *absolute_bounds).union(long_passages)
    )
    doc_lengths = occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.max(col("first_word") + col("n_words")).alias("length")
    )
    spans = join_by_document(
        spans, doc_lengths.filter(col("length") < rule.min_words), "left"
    )
    min_length = coalesce("length", lit(rule.min_words))
    removable_spans = F.filter(
        "spans", lambda span: span["end"] - span["start"] >= min_length
    )
    return store(spans.select(*DOCUMENT_KEY, removable_spans.alias("spans"))).filter(
        "size(spans) > 0"
    )


def _bucket_paragraphs(
    texts: DataFrame, rule: DedupRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all occurrences, distinct paragraphs by ``number`` and bucket members, without the large key arrays."""
    order = [asc_nulls_last("doc_id"), "text_key", "line"]
    paragraphs_col = map_text_batches(col("data"), rule.paragraphs, PARAGRAPHS_SCHEMA)
    with stored(texts.select(*DOCUMENT_KEY, inline(paragraphs_col))) as occurrences:
        first_occurrences = first_per_key(
            occurrences.select("digest", *_POSITION_KEYS, "keys"), ["digest"], order
        )
        with stored(
            first_occurrences.orderBy(*order).withColumn(
                "number", monotonically_increasing_id()
            )
        ) as paragraphs:
            members = store(_bucket_members(paragraphs))
            return (
                store(occurrences.drop("keys")),
                store(paragraphs.drop("keys")),
                members,
            )


def _bucket_members(paragraphs: DataFrame) -> DataFrame:
    """Return the ``number`` of each paragraph in a shared ``bucket``, with the bucket's ``size`` and ``leader``."""
    exploded = paragraphs.select("number", explode("keys").alias("bucket"))
    buckets = exploded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("number").alias("leader")
    )
    return join_lookup(
        exploded,
        store(buckets.filter("size > 1")),
        ["bucket"],
        salt=["number"],
        how="inner",
    )


def _fetch_paragraph_text(paragraphs: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the text (``wording``) of the given paragraphs by ``number``, with one lookup per document."""
    requests = paragraphs.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("number", "line")).alias("requests")
    )
    matched_docs = join_by_document(texts, store(requests))
    lines = matched_docs.select(
        "requests", split(col("data").cast("string"), "\n").alias("lines")
    )
    text_col = col("lines")[col("line")].cast("binary").alias("wording")
    return (
        lines.select("lines", inline("requests")).select("number", text_col).distinct()
    )


def _compare_with_leaders(
    members: DataFrame, paragraph_texts: DataFrame, rule: DedupRule
) -> DataFrame:
    """Compute ``alike`` and ``passages`` once per (``number``, ``leader``) pair, however many buckets they share."""
    passage_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"alike": pa.bool_(), "passages": pa.list_(passage_type)})

    @arrow_udf("struct<alike: boolean, passages: array<struct<start: int, end: int>>>")
    def compare(earlier: pa.Array, later: pa.Array) -> pa.Array:
        return pa.array(
            map(rule.compare, earlier.to_pylist(), later.to_pylist()), result_type
        )

    pairs = store(
        members.filter("number != leader").select("number", "leader").distinct()
    )
    text_pairs = join_lookup(
        pairs, paragraph_texts.toDF("leader", "earlier"), ["leader"], salt=["number"]
    ).join(paragraph_texts, "number")
    return text_pairs.withColumn("verdict", compare("earlier", "wording")).select(
        "number", "leader", "verdict.*"
    )


def _link_remaining_members(
    members: DataFrame,
    comparisons: DataFrame,
    paragraph_texts: DataFrame,
    rule: DedupRule,
    tile_paragraphs: int,
) -> DataFrame:
    """Compare the *probes* of each band bucket with all of its non-leader members.

    Every missing edge has a probe (flagged by ``seeks``) at one end. The initial probes are the members that do not
    match the leader. Probes and members are salted separately, and a tile is one (probe salt, member salt) pair.
    """
    candidates = members.filter("bucket % 2 = 0 AND size > 2").join(
        comparisons, ["number", "leader"]
    )
    candidates = store(
        candidates.select("bucket", "number", (~col("alike")).alias("seeks"))
    )
    salt_counts = _salt_counts(candidates, tile_paragraphs)
    hot_buckets = salt_counts.filter(col("seeker_lanes") > HOT_BUCKET_SALTS).select(
        "bucket"
    )
    if not hot_buckets.isEmpty():
        candidates = store(prune_probes(candidates, hot_buckets, paragraph_texts, rule))
        salt_counts = _salt_counts(candidates, tile_paragraphs)
    unresolved_members = join_lookup(
        candidates, salt_counts, ["bucket"], salt=["number"], how="inner"
    )

    def assign_tiles(side: str, other_side: str) -> Column:
        def build_assignment(other_salt: Column) -> Column:
            salts = {
                side: pmod(xxhash64("number"), f"{side}_lanes"),
                other_side: other_salt,
            }
            is_probe = lit(side == "seeker").alias("is_seeker")
            return struct(
                salts["seeker"].alias("seeker_lane"),
                salts["member"].alias("member_lane"),
                is_probe,
            )

        return transform(
            sequence(lit(0), col(f"{other_side}_lanes") - 1), build_assignment
        )

    member_tiles = assign_tiles("member", "seeker")
    all_tiles = when(
        col("seeks"), concat(member_tiles, assign_tiles("seeker", "member"))
    ).otherwise(member_tiles)
    tiled = unresolved_members.join(paragraph_texts, "number").select(
        "bucket", "number", "wording", inline(all_tiles)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*_TILE_KEYS),
        ):
            if (edges := _links_in_tile(list(tile), rule)).num_rows:
                yield edges

    return (
        tiled.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(find_edges, "number long, leader long")
    )


def _salt_counts(candidates: DataFrame, tile_paragraphs: int) -> DataFrame:
    """Return the probe (``seeker_lanes``) and member (``member_lanes``) salt counts of each bucket with a probe."""
    salt_counts = candidates.groupBy("bucket").agg(
        ceil(count_if("seeks") / tile_paragraphs).alias("seeker_lanes"),
        ceil(count("*") / tile_paragraphs).alias("member_lanes"),
    )
    return store(salt_counts.filter("seeker_lanes > 0"))


def prune_probes(
    candidates: DataFrame,
    hot_buckets: DataFrame,
    paragraph_texts: DataFrame,
    rule: DedupRule,
) -> DataFrame:
    """Reduce the number of probes in ``hot_buckets`` using an upper bound on Jaccard similarity.

    Members that could be the smaller side of a near-duplicate pair replace a bucket's probes if they are fewer.
    A paragraph with n shingles, u of them unique to it, has similarity at most (n - u) / (n + u) to a larger member.
    """
    hot_members = store(
        join_lookup(candidates, hot_buckets, ["bucket"], salt=["number"], how="inner")
    )
    texts = paragraph_texts.join(hot_members.select("number"), "number", "left_semi")
    hashed = texts.select(
        "number",
        map_text_batches(col("wording"), rule.shingle_hashes, "array<long>").alias(
            "shingles"
        ),
    )
    shingles = hashed.select(
        "number",
        size("shingles").alias("n"),
        explode_outer("shingles").alias("shingle"),
    )
    paragraph_aggs = (F.min(name).alias(name) for name in ("number", "n"))
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), *paragraph_aggs
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("number")
        .agg(F.min("n").alias("n"), count("*").alias("u"))
    )
    below_threshold = unique_counts.filter(expr("(n - u) / (n + u)") < rule.threshold)
    below_threshold = store(
        below_threshold.select("number", lit(True).alias("too_distinct"))
    )

    can_match_larger = isnull("too_distinct")
    reduces_probes = (count_if(can_match_larger) < count_if("seeks")).alias("saves")
    bucket_flags = store(
        hot_members.join(below_threshold, "number", "left")
        .groupBy("bucket")
        .agg(reduces_probes)
    )
    flagged = join_lookup(candidates, bucket_flags, ["bucket"], salt=["number"]).join(
        below_threshold, "number", "left"
    )
    is_probe = when(col("saves"), can_match_larger).otherwise(col("seeks"))
    return flagged.select("bucket", "number", is_probe.alias("seeks"))


def _links_in_tile(tile: list[dict], rule: DedupRule) -> pa.RecordBatch:
    """Link each paragraph to its component root within the tile, which is enough to preserve connectivity."""
    para_ids, node_idx = np.unique([row["number"] for row in tile], return_inverse=True)
    is_probe = np.array([row["is_seeker"] for row in tile])
    sides = (
        [row["wording"] for row in tile if row["is_seeker"] == probe_side]
        for probe_side in (True, False)
    )
    left, right = np.nonzero(rule.alike(*sides))
    roots = find_component_roots(
        node_idx[is_probe][left], node_idx[~is_probe][right], len(para_ids)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(para_ids)))
    return pa.record_batch(
        {"number": para_ids[non_roots], "leader": para_ids[roots[non_roots]]}
    )


def _find_cluster_duplicates(edges: DataFrame) -> DataFrame:
    """Return the ``number`` of each paragraph that is not the earliest in its connected component."""
    clusters = store(
        find_components_from_pairs(
            edges.select(col("leader").alias("left"), col("number").alias("right"))
        )
    )
    first_members = clusters.groupBy("group").agg(F.min("member").alias("member"))
    return clusters.join(first_members, "member", "left_anti").select(
        col("member").alias("number")
    )


def _rewrite_documents(
    docs: DataFrame, rule: DedupRule, tile_paragraphs: int
) -> DataFrame:
    """Return the ``doc`` struct with deduplicated text, and its ``spans``. Only texts with spans are sent to Python."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                remove_word_spans(text, text_spans) if text_spans else None
                for text, text_spans in rows
            ],
            pa.binary(),
        )

    docs_with_spans = join_document_results(
        docs, find_duplicate_spans(docs, rule, tile_paragraphs)
    )
    # Mark the UDF nondeterministic so that a downstream filter on the new text does not make Spark evaluate it twice.
    deduped_text = remove_spans.asNondeterministic()(
        when(col("spans").isNotNull(), utf8("doc.text")), "spans"
    )
    doc = col("doc").withField(
        "text", coalesce(col("remaining").cast("string"), "doc.text")
    )
    rewritten = docs_with_spans.withColumn("remaining", deduped_text)
    return rewritten.select(doc.alias("doc"), coalesce("spans", array()).alias("spans"))


def remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove sorted word ranges, preferring a line break as the separator if one occurs in or around the range."""
    words = Words.of([text])
    parts, cursor = [], 0
    for span in spans:
        start = words.ends[span["start"] - 1] if span["start"] else 0
        end = (
            words.starts[span["end"]] if span["end"] < len(words.starts) else len(text)
        )
        parts.append(text[cursor:start])
        if start and end < len(text):
            leading_whitespace = text[start : words.starts[span["start"]]]
            parts.append(
                b"\n"
                if b"\n" not in leading_whitespace and b"\n" in text[start:end]
                else leading_whitespace
            )
        cursor = end
    return b"".join([*parts, text[cursor:]])
