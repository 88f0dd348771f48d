import random
from collections import Counter
from itertools import combinations, islice

import pyarrow.parquet as pq
import pytest

from casemill.llm import paragraph_dedup
from casemill.llm.frames import document_key, utf8
from casemill.llm.minhash import DedupRule, tune_bands
from casemill.llm.paragraph_dedup import (
    remove_word_spans,
    drop_duplicate_paragraphs,
    remove_duplicate_paragraphs,
)
from casemill.llm.passages import find_duplicate_passages
from casemill.operators import skew
from casemill.sources import scratch
from tests.llm.support import (
    label_connected_components,
    make_documents_df,
    replace_words,
    make_edge_case_texts,
    generate_text,
)
from tests.support import make_df, rows


def jaccard(left, right):
    left_shingles, right_shingles = (
        {tuple(text.split()[i : i + 5]) for i in range(text.count(" ") - 3)}
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def test_lsh_bands_meet_target_recall_at_similarity_threshold():
    num_bands, band_size = tune_bands(0.8, 0.995, 48)
    assert num_bands * band_size <= 48
    assert 1 - (1 - 0.8**band_size) ** num_bands >= 0.995
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.5, 0.999, 4)

    originals = [generate_text(seed, 49) for seed in range(2000)]
    assert jaccard(originals[0], replace_words(originals[0], 20)) == 0.8
    pairs = (
        DedupRule()
        .paragraphs(
            [f"{text}\n{replace_words(text, 20)}".encode() for text in originals]
        )
        .to_pylist()
    )
    num_collisions = sum(
        any(key % 2 == 0 and key in second["keys"] for key in first["keys"])
        for first, second in pairs
    )
    assert num_collisions >= 0.99 * len(pairs)


def test_removes_duplicates_and_keeps_first_occurrences_and_unique_texts(spark):
    paragraph = generate_text("shared", 100)
    passage = generate_text("pasted", 51)
    head = generate_text("head", 26)
    tail = generate_text("tail", 26)
    unique = [generate_text(seed, 70) for seed in range(12)]
    cases = [
        (1, f"Heading\n{paragraph}\n{unique[0]} {passage} {unique[1]}", None),
        (
            2,
            f"{unique[2]}\n{paragraph.upper()}\n{unique[3]}",
            f"{unique[2]}\n{unique[3]}",
        ),
        (3, f"{replace_words(paragraph, 50)}\n{unique[4]}", unique[4]),
        (4, f"{unique[5]} {passage} {unique[6]}", f"{unique[5]} {unique[6]}"),
        (5, f"Heading\n{unique[7]}\n\n", None),
        (6, f"Heading\n{paragraph}", ""),
        (7, f"{unique[8]}\n{unique[8]}", unique[8]),
        (8, f"{unique[9]} {head}\n{tail} end", None),
        (9, f"{unique[10]} {head}\n{tail} {unique[11]}", f"{unique[10]}\n{unique[11]}"),
        (None, paragraph, ""),
        *((doc_id, text, None) for doc_id, text in make_edge_case_texts()),
    ]
    result_df = remove_duplicate_paragraphs(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    expected = Counter(
        (doc_id, text if deduped is None else deduped, deduped is not None)
        for doc_id, text, deduped in cases
    )
    assert (
        Counter((row.doc_id, row.text, bool(row.spans)) for row in result_df.collect())
        == expected
    )


def insert_line_breaks(text, *line_lengths):
    """Split the text into lines with the given word counts, followed by a line of any remaining words."""
    words = iter(text.split())
    return "\n".join(
        [*(" ".join(islice(words, length)) for length in line_lengths), " ".join(words)]
    )


def get_removed_spans(spark, texts):
    result_df = remove_duplicate_paragraphs(make_documents_df(spark, enumerate(texts)))
    return [
        [tuple(span) for span in row.spans]
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_removes_entire_duplicate_passage_regardless_of_line_breaks(spark):
    cases = [
        (54, (12, 18), (12, 18)),
        (55, (20,), (20,)),
        (72, (24, 24), (24, 24)),
        (50, (), (7,) * 7),
    ]
    texts, expected = [], []
    for seed, (length, *layouts) in enumerate(cases):
        for line_lengths in layouts:
            prefix, suffix = (
                generate_text((side, len(texts)), 30) for side in ("before", "after")
            )
            texts.append(
                f"{prefix} {insert_line_breaks(generate_text(seed, length), *line_lengths)} {suffix}"
            )
        expected += [[], [(30, 30 + length)]]
    assert get_removed_spans(spark, texts) == expected


def test_removes_entire_duplicate_passage_despite_earlier_partial_match(
    spark, without_broadcast
):
    texts = []
    for seed in range(40):
        passage = generate_text(seed, 55)
        for body in (" ".join(passage.split()[7:47]), passage, passage):
            prefix, suffix = (
                generate_text((side, len(texts)), 100) for side in ("before", "after")
            )
            texts.append(f"{prefix} {body} {suffix}")
    removed_spans = get_removed_spans(spark, texts)
    assert removed_spans[::3] == [[]] * 40
    assert removed_spans[2::3] == [[(100, 155)]] * 40


def test_deduplicates_frequent_passage_without_joining_on_skewed_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_MIN_LANE_ROWS", 3)
    common_passage = generate_text("common", 120)
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} before{doc_id} {common_passage} after{doc_id}",
        )
        for doc_id in range(1, 400)
    ]
    texts_df = make_documents_df(
        spark, [*docs, docs[0], (None, common_passage)]
    ).select(*document_key(), utf8("text").alias("data"))
    original_join = type(texts_df).join
    joined_columns = set()

    def spy_join(left, right, *args):
        joined_columns.update(left.columns, right.columns)
        return original_join(left, right, *args)

    monkeypatch.setattr(type(texts_df), "join", spy_join)
    duplicate_spans = rows(
        find_duplicate_passages(texts_df, 25), "doc_id", "start", "end"
    )
    assert duplicate_spans == [
        (None, 0, 120),
        *((doc_id, 10, 130) for doc_id in range(2, 400)),
    ]
    assert "key" not in joined_columns


def test_deletes_intermediate_key_files_after_computing_spans(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    assert get_removed_spans(spark, [generate_text("copied", 80)] * 2) == [
        [],
        [(0, 80)],
    ]
    columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "spans" in columns and not columns & {"key", "keys"}


def test_removes_short_text_only_if_fully_duplicated(spark):
    single_line = generate_text("note", 17)
    multiline = insert_line_breaks(generate_text("lines", 15), 4)
    texts = [
        single_line,
        single_line,
        multiline,
        f"{multiline}\n",
        f"{single_line}\nown words",
        f"other words\n{single_line}",
        "word",
        "word",
    ]
    assert get_removed_spans(spark, texts) == [
        [],
        [(0, 17)],
        [],
        [(0, 15)],
        [],
        [],
        [],
        [(0, 1)],
    ]


def test_clusters_in_oversized_buckets_match_brute_force(spark, without_broadcast):
    rng = random.Random(0)
    texts = [generate_text("root", 80)]
    for i in range(90):
        texts.append(
            replace_words(
                rng.choice(texts),
                *rng.sample(range(80), rng.choice([1, 1, 3])),
                mark=f"v{i}_",
            )
        )
    rng.shuffle(texts)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    representative_ids = sorted(set(label_connected_components(len(texts), edges)))
    assert 10 < len(representative_ids) < 60

    # Partial paragraphs are shorter than min_words, so only clustering determines what is removed.
    result_df = remove_duplicate_paragraphs(
        make_documents_df(spark, enumerate(texts)),
        DedupRule(min_words=80),
        tile_paragraphs=8,
    )
    assert rows(result_df.filter("text != ''"), "doc_id", "text") == [
        (i, texts[i]) for i in representative_ids
    ]


def generate_templated_texts(count):
    """Generate texts from a synthetic template with two varying fields (pairwise Jaccard similarity 0.77)."""
    return [
        replace_words(generate_text("form", 80), 20, 60, mark=f"v{i}_")
        for i in range(count)
    ]


def test_near_duplicates_among_many_below_threshold_pairs_match_brute_force(
    spark, without_broadcast
):
    texts = generate_templated_texts(120)
    texts += [
        replace_words(text, 40, mark=f"w{i}_") for i, text in enumerate(texts[50:53])
    ]
    texts += [
        f"{texts[60]} {generate_text('postscript', 19)}",
        f"{texts[61]} {generate_text('too long', 20)}",
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    assert len(edges) == 4

    result_df = remove_duplicate_paragraphs(
        make_documents_df(spark, enumerate(texts)),
        DedupRule(min_words=80),
        tile_paragraphs=4,
    )
    assert rows(result_df.filter("text = ''"), "doc_id") == [
        (duplicate_id,) for _, duplicate_id in edges
    ]


def test_prunes_below_threshold_probes_in_oversized_bucket(spark):
    templated_texts = generate_templated_texts(200)
    texts = [f"{templated_texts[0]} thanks", *templated_texts]
    texts_df = make_df(
        spark, "number bigint, text string", enumerate(texts)
    ).selectExpr("number", "binary(text) wording")
    members = [(0, paragraph_id, True) for paragraph_id in range(len(texts))] + [
        (2, 7, True)
    ]
    members_df = make_df(spark, "bucket bigint, number bigint, seeks boolean", members)
    pruned_df = paragraph_dedup.prune_probes(
        members_df, make_df(spark, "bucket bigint", [(0,)]), texts_df, DedupRule()
    )
    assert rows(pruned_df) == [
        (bucket, paragraph_id, bucket == 2 or paragraph_id < 2)
        for bucket, paragraph_id, _ in members
    ]


def test_dedup_preserves_columns_and_drops_only_emptied_rows(spark):
    text = generate_text("copied", 40)
    docs_df = make_documents_df(
        spark, [(1, text), (2, text), (3, f"{text}\nown words"), (4, None), (5, "")]
    )
    deduped_df = drop_duplicate_paragraphs(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, text), (3, "own words"), (4, None), (5, "")]
    assert rows(deduped_df, "doc_id", "text", "spans") == [
        (*row, "mine") for row in expected
    ]


@pytest.mark.parametrize(
    ("start", "end", "left"),
    [
        (0, 2, b"c d\ne"),
        (1, 3, b"a\nd\ne"),
        (2, 4, b"a b\n\ne"),
        (3, 5, b"a b\n\nc"),
        (0, 5, b""),
    ],
)
def test_remove_word_spans_preserves_paragraph_breaks(start, end, left):
    assert remove_word_spans(b"a b\n\nc d\ne", [{"start": start, "end": end}]) == left
