"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a binary label, good or bad. Its emission potential depends on its own features and those of the adjacent
lines, and learned transition weights model dependencies between adjacent labels (Lafferty, McCallum and Pereira 2001,
"Conditional random fields"). A document's score is the length-weighted mean of its lines' marginal probabilities of
being good, computed with the forward-backward algorithm.

Only documents are labelled, so each line inherits its document's label during training. Documents are concatenated in
pairs, since the model would otherwise never see a label change and would learn that changes are impossible.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from casemill.llm.arrays import sizes_to_offsets, slices_by_size, is_run_start
from casemill.llm.fitting import Adam, minibatches, sigmoid
from casemill.llm.frames import bounded_sample, utf8
from casemill.llm.labels import sample_labelled_documents
from casemill.llm.texts import (
    BATCH_BYTES,
    WHITE_SPACE,
    Words,
    to_list_array,
    map_text_batches,
    to_struct_array,
)

_PROSE_PUNCTUATION = b".,;:?'\"-()"
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITE_SPACE,
    _PROSE_PUNCTUATION,
    string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    bytes(range(128, 256)),
)
_SHORT_WORD_BYTES = 3
# Added to the line length to smooth character-class ratios, since one capital in a short line is weak evidence.
_SHARE_PRIOR_BYTES = 30
_TEXTS_PER_BATCH = 128
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """``weights`` map standardized features to the log-odds of a good line; ``transitions`` is indexed (from, to)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def inputs(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        return _add_neighbour_features((features - self.mean) / self.scale, is_start)

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward over sequences whose first lines are marked by ``is_start``.

        Returns the probability that each line is good, and the expected count of each transition.
        """
        good_probs = sigmoid(
            np.clip(self.inputs(features, is_start) @ self.weights + self.bias, -25, 25)
        )
        emissions = np.stack([1 - good_probs, good_probs], axis=1)
        transitions = np.exp(self.transitions)
        forward = _forward_messages(emissions, transitions, is_start)
        backward = _forward_messages(
            emissions[::-1], transitions.T, np.roll(is_start, -1)[::-1]
        )[::-1]
        lines = forward * backward / emissions
        pairs = (forward[:-1, :, None] * transitions * backward[1:, None, :])[
            ~is_start[1:]
        ]
        return lines[:, 1] / lines.sum(axis=1), (
            pairs / pairs.sum(axis=(1, 2), keepdims=True)
        ).sum(axis=0)

    def assess(self, texts: list[bytes]) -> pa.StructArray:
        features, lengths, offsets = _line_features(texts)
        good_probs, _ = self.marginals(
            features, np.isin(np.arange(len(lengths)), offsets)
        )
        scores = np.add.reduceat(good_probs * lengths, offsets[:-1]) / np.add.reduceat(
            lengths, offsets[:-1]
        )
        return to_struct_array(
            score=np.clip(scores, 0, 1), line_scores=to_list_array(offsets, good_probs)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
) -> QualityModel:
    """Fit a quality model on at most ``max_rows`` untruncated documents totalling at most ``max_bytes``.

    ``labels`` must have ``doc_id`` and ``label`` columns. If no document is labelled, every score is 0.5.
    """
    labelled = sample_labelled_documents(
        docs.select("doc_id", utf8("text").alias("data")), labels, max_rows
    )
    sample = bounded_sample(
        labelled.select("data", "label"), length("data"), max_rows, max_bytes
    )
    return _train(sample["data"].to_pylist(), sample["label"].to_numpy(), steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` (each line's probability of being good) without a shuffle.

    Both depend only on the text and overwrite existing columns of the same names. Null or empty text is treated as one
    empty line. Duplicate rows are preserved.
    """
    scores = map_text_batches(
        utf8("text"), model.assess, "struct<score: double, line_scores: array<double>>"
    )
    return docs.withColumns(
        {"score": scores["score"], "line_scores": scores["line_scores"]}
    )


def _line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, line lengths in bytes, and the index of each text's first line."""
    words = Words.of(texts)
    byte_values = np.frombuffer(words.data, np.uint8)
    line_offsets = words.line_offsets()
    lengths = np.diff(line_offsets)
    word_counts = np.diff(words.before(line_offsets))
    word_line_ids = np.repeat(np.arange(len(lengths)), word_counts)
    word_lengths = words.ends - words.starts

    def char_class_ratio(char_class: bytes) -> np.ndarray:
        matches = np.frombuffer(
            words.data.translate(bytes(byte in char_class for byte in range(256))),
            np.uint8,
        )
        return np.add.reduceat(matches, line_offsets[:-1], dtype=np.int64) / (
            lengths + _SHARE_PRIOR_BYTES
        )

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_line_ids, word_values, len(lengths)) / np.maximum(
            word_counts, 1
        )

    line_word_keys = word_line_ids.astype(np.uint64) << 32 | words.hashes() >> 32
    ends_sentence = np.isin(byte_values[words.ends - 1], list(b".?"))
    features = np.stack(
        [
            *(
                np.sqrt(char_class_ratio(char_class))
                for char_class in _CHARACTER_CLASSES
            ),
            np.log(lengths),
            np.log1p(mean_per_line(word_lengths)),
            mean_per_line(word_lengths <= _SHORT_WORD_BYTES),
            mean_per_line(ends_sentence),
            mean_per_line(ends_sentence & is_run_start(word_line_ids[::-1])[::-1]) > 0,
            mean_per_line(~is_run_start(line_word_keys)),
            mean_per_line(~is_run_start(np.sort(line_word_keys))),
        ],
        axis=1,
    )
    return features, lengths, np.searchsorted(line_offsets, words.text_offsets)


def _add_neighbour_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Append the adjacent lines' features and a sequence-start flag, padding boundaries with the line's own features."""
    idx = np.arange(len(features))
    return np.hstack(
        [
            features,
            features[idx - ~is_start],
            features[idx + ~np.roll(is_start, -1)],
            is_start[:, None],
        ]
    )


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message for each line, up to a scale factor.

    Uses a parallel prefix scan over the transfer matrices, so the number of NumPy steps is logarithmic in sequence
    length. The matrix for a sequence's first line has identical rows, as does every product that starts with it.
    """
    products = np.where(is_start[:, None, None], 1, transitions) * emissions[:, None, :]
    idx = np.arange(len(is_start))
    positions = idx - np.maximum.accumulate(idx * is_start)
    stride = 1
    while len(idx := idx[positions[idx] >= stride]):
        combined = products[idx - stride] @ products[idx]
        products[idx] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products[:, 0]


def _train(texts: list[bytes], labels: np.ndarray, steps: int) -> QualityModel:
    """Maximize the conditional likelihood. The loss gradient is expected minus observed feature counts."""
    doc_features = []
    for batch_slice in slices_by_size(
        np.array([len(text) for text in texts]), BATCH_BYTES
    ):
        features, _, offsets = _line_features(texts[batch_slice])
        doc_features += [features[start:end] for start, end in pairwise(offsets)]
    all_features = np.vstack([_line_features([b""])[0], *doc_features])
    mean = all_features.mean(axis=0)
    scale = np.maximum(all_features.std(axis=0), 0.05)
    model = QualityModel(
        mean, scale, np.zeros(3 * len(mean) + 1), np.zeros(1), np.zeros((2, 2))
    )

    optimizer = Adam([model.weights, model.bias, model.transitions], rate=0.03)
    for batch in minibatches(
        len(doc_features), _TEXTS_PER_BATCH, steps, np.random.default_rng(0)
    ):
        features = np.vstack([doc_features[doc_idx] for doc_idx in batch])
        line_counts = [len(doc_features[doc_idx]) for doc_idx in batch]
        targets = np.repeat(labels[batch], line_counts)
        is_start = np.isin(np.arange(len(targets)), sizes_to_offsets(line_counts)[::2])
        good_probs, expected = model.marginals(features, is_start)
        observed = np.bincount(
            (2 * targets[:-1] + targets[1:])[~is_start[1:]], minlength=4
        ).reshape(2, 2)
        error = (good_probs - targets) / len(targets)
        weight_grad = (
            error @ model.inputs(features, is_start) + _WEIGHT_DECAY * model.weights
        )
        optimizer.step(
            weight_grad, error.sum(keepdims=True), (expected - observed) / len(targets)
        )
    return model
