"""Toxicity filtering with a convolutional text classifier and per-language thresholds.

The network follows Kim 2014, "Convolutional neural networks for sentence classification", with hashed embeddings.
Max pooling suits the task: one insult makes a text toxic, regardless of its length. The model has a fixed size and is
trained on a bounded sample. Texts are scored without truncation, and thresholds are fitted on all training labels.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    least,
    length,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from casemill.llm.arrays import mix64, sizes_to_offsets, slices_by_size, span_hashes
from casemill.llm.fitting import Adam, minibatches, sigmoid
from casemill.llm.frames import (
    DOCUMENT_KEY,
    bounded_sample,
    document_key,
    store,
    utf8,
    join_document_results,
)
from casemill.llm.labels import sample_labelled_documents
from casemill.llm.texts import (
    BATCH_BYTES,
    WHITE_SPACE,
    Words,
    lower_case,
    map_text_batches,
)
from casemill.operators.skew import first_per_key, join_lookup

DEFAULT_THRESHOLD = 0.5

_EMBEDDING_ROWS = 1 << 19
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_STEM_BYTES = (4, 6)
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()

_WINDOWS_PER_BATCH = 1 << 14
_TEXTS_PER_BATCH = 32
_THRESHOLD_STEPS = 100
# Penalty, in errors, per unit of distance from the default threshold. Keeps languages with few labels near the default.
_THRESHOLD_REGULARIZATION = 10


@dataclass(frozen=True)
class ToxicityModel:
    """CNN weights. ``filters`` has one matrix per position in the widest window; narrower filters are zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices, offsets = _concat_with_padding(_embedding_indices(texts))
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pooled = np.full((len(texts), len(self.output)), -np.inf, np.float32)
        for start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            feature_maps = self.convolve(
                self.embed(
                    indices[
                        :, start : start + _WINDOWS_PER_BATCH + _MAX_FILTER_WIDTH - 1
                    ]
                )
            )
            batch_ids, text_starts = np.unique(
                text_ids[start : start + _WINDOWS_PER_BATCH], return_index=True
            )
            pooled[batch_ids] = np.maximum(
                pooled[batch_ids],
                np.maximum.reduceat(feature_maps, text_starts, axis=1).T,
            )
        return self.classify(pooled)[1].astype(np.float64)

    def embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(row, axis=0) for row in indices)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the feature maps: the response of each filter at each word position."""
        num_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
        return sum(
            weights @ vectors[shift : shift + num_windows].T
            for shift, weights in enumerate(self.filters)
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, sigmoid(hidden @ self.output + self.output_bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
) -> ToxicityModel:
    """Train the model on at most ``max_rows`` untruncated texts totalling at most ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``label``. With no labelled documents, the model classifies nothing as toxic.
    """
    labelled = sample_labelled_documents(
        docs.select("doc_id", utf8("text").alias("data")), labels, max_rows
    )
    sample = bounded_sample(
        labelled.select("data", "label"), length("data"), max_rows, max_bytes
    )
    texts = sample["data"].to_pylist()
    chunks = slices_by_size(np.array([len(text) for text in texts]), BATCH_BYTES)
    return _train(
        [indices for chunk in chunks for indices in _embedding_indices(texts[chunk])],
        sample["label"].to_numpy(),
        steps,
    )


def classify_toxicity(
    docs: DataFrame, model: ToxicityModel, labels: DataFrame
) -> DataFrame:
    """Return the document key, ``lang``, ``score``, per-language ``threshold`` and ``rejected`` for each input row.

    The score depends only on the text. Null text is scored as empty, and duplicate rows are preserved.
    A null language gets its own threshold, and a language without labels uses ``DEFAULT_THRESHOLD``. A score
    equal to the threshold is rejected. Other columns are ignored.
    """
    score = map_text_batches(
        utf8("text"), lambda texts: pa.array(model.scores(texts)), "double"
    )
    scored = store(docs.select(*document_key(), "lang", score.alias("score")))
    scored = scored.withColumn("language", coalesce("lang", lit("")))
    labelled = join_lookup(
        scored,
        store(labels.select("doc_id", "label")),
        ["doc_id"],
        salt=["text_key"],
        how="inner",
    )
    with_thresholds = join_lookup(
        scored,
        store(fit_language_thresholds(labelled)),
        ["language"],
        salt=DOCUMENT_KEY,
    )
    with_thresholds = with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD}).drop(
        "language"
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_toxicity`` does not reject, preserving all columns."""
    rejected = classify_toxicity(docs, model, labels).filter("rejected")
    rejected_langs = rejected.groupBy(*DOCUMENT_KEY).agg(
        collect_set(coalesce("lang", lit(""))).alias("rejected_in")
    )
    is_rejected = array_contains("rejected_in", coalesce("doc.lang", lit("")))
    return (
        join_document_results(docs, store(rejected_langs))
        .filter(~coalesce(is_rejected, lit(False)))
        .select("doc.*")
    )


def fit_language_thresholds(labelled: DataFrame) -> DataFrame:
    """Fit the error-minimizing ``threshold`` for each language from rows of ``language``, ``score`` and ``label``.

    Rows are aggregated into a histogram first, so that large languages do not cause skew.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = labelled.groupBy("language", score_bin).agg(
        F.sum(2 * col("label") - 1).alias("surplus")
    )
    net_toxic_by_bin = map_from_entries(collect_list(struct("step", "surplus"))).alias(
        "at"
    )
    grid = histogram.groupBy("language").agg(net_toxic_by_bin)
    grid = grid.withColumn("step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))

    # Raising the threshold past a bin adds a false negative per toxic text and removes a false positive per clean one.
    errors = F.sum(coalesce(col("at")[col("step") - 1], lit(0)))
    threshold = col("step") / _THRESHOLD_STEPS
    deviation = F.abs(threshold - DEFAULT_THRESHOLD)
    cost = (
        errors.over(Window.partitionBy("language").orderBy("step"))
        + _THRESHOLD_REGULARIZATION * deviation
    )
    costs = grid.select("language", threshold.alias("threshold"), cost.alias("cost"))
    return first_per_key(costs, ["language"], ["cost", "threshold"]).drop("cost")


def _embedding_indices(texts: list[bytes]) -> list[np.ndarray]:
    """Return, per text, the indices of the embeddings summed into each word vector. Index 0 is reserved for padding.

    Two indices are independent hashes of the word, so a single collision does not give two words the same vector.
    The others are prefix hashes, which let the model generalize to unseen inflections.
    """
    words = Words.of([lower_case(text) for text in texts], _SEPARATORS)
    word_hashes = words.hashes()
    stem_ends = (np.minimum(words.ends, words.starts + size) for size in _STEM_BYTES)
    stem_hashes = (
        mix64(span_hashes(words.data, words.starts, end) + salt)
        for salt, end in enumerate(stem_ends)
    )
    indices = np.maximum(
        np.stack([word_hashes, word_hashes >> 32, *stem_hashes]) & _EMBEDDING_ROWS - 1,
        1,
    ).astype(np.int32)
    return [
        indices[:, start:end]
        for start, end in pairwise(words.before(words.text_offsets))
    ]


def _concat_with_padding(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate encoded texts, padded so that no window spans two texts and an empty text still has a window."""
    padding = np.zeros((len(texts[0]), _MAX_FILTER_WIDTH - 1), np.int32)
    indices = np.concatenate(
        [*(part for text in texts for part in (text, padding)), padding], axis=1
    )
    return indices, sizes_to_offsets(
        [text.shape[1] + _MAX_FILTER_WIDTH - 1 for text in texts]
    )


def _train(texts: list[np.ndarray], labels: np.ndarray, steps: int) -> ToxicityModel:
    rng = np.random.default_rng(0)
    filter_mask = (np.arange(_MAX_FILTER_WIDTH)[:, None] < _FILTER_WIDTHS)[:, :, None]
    model = _initialize_model(texts, labels, filter_mask, rng)
    optimizer = Adam(
        [model.filters, model.filter_bias, model.output, model.output_bias], rate=0.01
    )
    for batch in minibatches(len(texts), _TEXTS_PER_BATCH, steps, rng):
        indices, offsets = _concat_with_padding([texts[i] for i in batch])
        vectors = model.embed(indices)
        feature_maps = model.convolve(vectors)
        max_positions = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        hidden, scores = model.classify(
            feature_maps[np.arange(len(feature_maps)), max_positions]
        )

        # Max pooling backpropagates the gradient only to each filter's argmax window.
        logit_grad = ((scores - labels[batch]) / len(batch)).astype(np.float32)
        pooled_grad = logit_grad[:, None] * model.output * (hidden > 0)
        windows = max_positions + np.arange(_MAX_FILTER_WIDTH)[:, None, None]
        embedding_grad = np.einsum("tf,pfd->ptfd", pooled_grad, model.filters)
        filter_grad = (
            np.einsum("tf,ptfd->pfd", pooled_grad, vectors[windows]) * filter_mask
        )
        optimizer.step(
            filter_grad,
            pooled_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(keepdims=True),
        )
        for row in indices:
            np.subtract.at(model.embeddings, row[windows], 0.1 * embedding_grad)
        model.embeddings[0] = 0
    return model


def _initialize_model(
    texts: list[np.ndarray],
    labels: np.ndarray,
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialize the model with filters that respond to words occurring mostly in toxic texts.

    With random initialization, max pooling over long texts would rarely select the few informative words.
    """
    doc_counts = np.zeros((2, _EMBEDDING_ROWS))
    for indices, label in zip(texts, labels, strict=True):
        doc_counts[label, indices.ravel()] += 1
    embeddings = rng.normal(0, 0.01, (_EMBEDDING_ROWS, _EMBEDDING_DIM))
    # Toxic fraction of the texts containing the word, smoothed with a pseudocount of clean texts.
    embeddings[:, 0] = (doc_counts[1] / (doc_counts.sum(axis=0) + 4)) ** 2
    embeddings[0] = 0
    filters = (
        rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, len(_FILTER_WIDTHS), _EMBEDDING_DIM))
        * filter_mask
    )
    filters[0, :, 0] += 1
    weights = (
        embeddings,
        filters,
        -rng.uniform(0, 1, len(_FILTER_WIDTHS)),
        np.full(len(_FILTER_WIDTHS), 0.3),
        [-3],
    )
    return ToxicityModel(*(np.array(array, np.float32) for array in weights))
