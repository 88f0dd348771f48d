import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from casemill.llm import queries
from casemill.llm.labels import training_labels
from casemill.llm.quality import QualityModel, fit_quality, score_quality
from casemill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
    fit_language_thresholds,
)
from tests.llm.support import make_documents_df, make_edge_case_texts
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def toxicity(spark, large_dir):
    return fit_toxicity(
        queries.read_documents(spark, large_dir),
        queries.read_labels(spark, large_dir, "toxic"),
    )


@pytest.fixture(scope="module")
def quality(spark, large_dir):
    return fit_quality(
        queries.read_documents(spark, large_dir),
        queries.read_labels(spark, large_dir, "quality"),
    )


@pytest.fixture(scope="module")
def held_out(spark, large_dir):
    labelled_df = queries.read_documents(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    return (
        labelled_df.filter("crc32(string(doc_id)) % 5 = 0").orderBy("doc_id").collect()
    )


@pytest.fixture(scope="module")
def clean_text(held_out):
    clean_texts = (
        row.text
        for row in held_out
        if (row.quality, row.toxic, row.lang) == (1, 0, "en")
    )
    return next(text for text in clean_texts if len(text) > 900)


def compute_f1(predicted, actual):
    return 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum())


def test_training_labels_exclude_held_out_and_null_rows(spark):
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (None, 1),
        (40, None),
        (2, 1),
    ]
    expected = [
        (n, int(n % 2 or n == 2)) for n in range(40) if zlib.crc32(str(n).encode()) % 5
    ]
    assert (
        rows(
            training_labels(
                make_df(spark, "doc_id bigint, toxic bigint", labels), "toxic"
            )
        )
        == expected
    )


def test_toxicity_model_meets_f1_target_on_held_out_documents(toxicity, held_out):
    scores = toxicity.scores([row.text.encode() for row in held_out])
    assert (
        compute_f1(scores >= 0.5, np.array([row.toxic == 1 for row in held_out]))
        >= 0.88
    )


def test_toxicity_detects_insult_at_end_of_long_text_and_handles_edge_cases(
    spark, toxicity, clean_text
):
    # The insults are synthetic test data.
    long_text = f"{clean_text}\n" * 300
    insult = "you STUPID idiot!"
    texts = [
        (1, long_text, "en"),
        (2, long_text + insult, "en"),
        (1, insult),
        (None, insult, "xx"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents_df(spark, [*texts, *texts])
    labels_df = make_df(spark, "doc_id bigint, label bigint", [(2, 1)])
    filtered_df = drop_toxic(docs_df, toxicity, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in (1, 1, 3, 3, 4, 4)
    ]
    classified_df = classify_toxicity(
        make_documents_df(spark, make_edge_case_texts()), toxicity, labels_df
    )
    assert classified_df.filter(
        "score BETWEEN 0 AND 1 AND threshold = 0.5"
    ).count() == len(make_edge_case_texts())


def test_per_language_thresholds_separate_classes(spark):
    scores_by_language = {
        "high": (0.705, 0.9),
        "low": (0.1, 0.305),
        "plain": (0.0, 1.0),
    }
    examples = [
        (lang, score, label)
        for lang, scores in scores_by_language.items()
        for label, score in enumerate(scores)
    ] * 20
    thresholds_df = fit_language_thresholds(
        make_df(
            spark,
            "language string, score double, label bigint",
            [*examples, ("rare", 0.9, 0)],
        )
    )
    assert rows(thresholds_df) == [
        ("high", 0.71),
        ("low", 0.3),
        ("plain", 0.5),
        ("rare", 0.5),
    ]


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    model = QualityModel(
        np.zeros(1),
        np.ones(1),
        np.array([1, 0, 0, 0]),
        np.zeros(1),
        rng.normal(size=(2, 2)),
    )
    chains = [rng.normal(size=length) for length in (7, 1, 4)]
    marginals, transitions = [], np.zeros((2, 2))
    for logits in chains:
        paths = np.array(list(product((0, 1), repeat=len(logits))))
        weights = np.exp(
            paths @ logits
            + [
                sum(model.transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        marginals.extend(weights @ paths / weights.sum())
        for path, weight in zip(paths, weights, strict=True):
            np.add.at(transitions, (path[:-1], path[1:]), weight / weights.sum())
    actual = model.marginals(
        np.concatenate(chains)[:, None], np.isin(np.arange(12), [0, 7, 8])
    )
    assert actual[0] == pytest.approx(marginals)
    assert actual[1] == pytest.approx(transitions)


def test_quality_model_meets_f1_target_on_held_out_documents(quality, held_out):
    scores = (
        quality.assess([row.text.encode() for row in held_out])
        .field("score")
        .to_numpy()
    )
    assert (
        compute_f1(
            scores < queries.MIN_QUALITY,
            np.array([row.quality == 0 for row in held_out]),
        )
        >= 0.97
    )


def test_quality_score_is_weighted_by_line_length(spark, quality, clean_text):
    good_line = clean_text.replace("\n", " ")
    # Deliberately corrupt the line with uppercase and exclamation marks.
    bad_line = good_line.upper().replace(" ", "!! ")
    scored_df = score_quality(
        make_documents_df(
            spark,
            [
                (1, f"{good_line}\n{good_line}\n{bad_line}\n{bad_line}"),
                *make_edge_case_texts(),
            ],
        ),
        quality,
    )
    mixed_doc = scored_df.filter("doc_id = 1").first()
    assert [round(score) for score in mixed_doc.line_scores] == [1, 1, 0, 0]
    assert mixed_doc.score == pytest.approx(
        len(good_line) / (len(good_line) + len(bad_line)), abs=0.1
    )
    assert scored_df.filter(col("score").between(0, 1)).count() == 1 + len(
        make_edge_case_texts()
    )
