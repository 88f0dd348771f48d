"""MinHash LSH keys for paragraphs, and the exact comparisons that verify candidate pairs.

A paragraph is a line with at least one word. Words are split on ASCII whitespace and compared in lowercase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from casemill.llm.arrays import (
    enumerate_items,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    sliding_reduce,
    is_run_start,
    find_true_runs,
)
from casemill.llm.texts import Words, to_list_array, lower_case, to_struct_array

PARAGRAPHS_SCHEMA = "array<struct<line: int, first_word: int, n_words: int, digest: binary, keys: array<long>>>"

_SHINGLES_PER_BATCH = 2048


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and hashes per band needed to reach ``recall`` for pairs at ``threshold``.

    Longer bands produce fewer false positives, so they are made as long as ``max_hashes`` allows.
    """
    for band_size in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // band_size + 1):
            if 1 - (1 - threshold**band_size) ** num_bands >= recall:
                return num_bands, band_size
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class DedupRule:
    """Criteria for near-duplicate detection.

    Paragraphs are near-duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``; a shorter paragraph counts as one shingle. ``min_words`` is the minimum span length to remove.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 25
    recall: float = 0.995
    max_hashes: int = 48

    def paragraphs(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's paragraphs with their word digest and LSH keys (even for bands, odd for windows)."""
        words = Words.of([lower_case(text) for text in texts])
        word_hashes = words.hashes()
        line_offsets = words.line_offsets()
        words_before = words.before(line_offsets)
        line_idx = np.flatnonzero(np.diff(words_before))
        offsets = np.append(words_before[line_idx], len(word_hashes))
        first_line = line_offsets.searchsorted(words.text_offsets)
        text_idx = first_line.searchsorted(line_idx, "right") - 1

        band_para_ids, band_keys = self._band_keys(word_hashes, offsets)
        window_para_ids, window_keys = self._window_keys(word_hashes, offsets)
        para_ids = np.append(band_para_ids, window_para_ids)
        keys = np.append(band_keys << 1, window_keys | 1).view(np.int64)
        digests = [
            xxhash.xxh3_128_digest(word_hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        fields = to_struct_array(
            line=(line_idx - first_line[text_idx]).astype(np.int32),
            first_word=(offsets[:-1] - words_before[first_line[text_idx]]).astype(
                np.int32
            ),
            n_words=np.diff(offsets).astype(np.int32),
            digest=pa.array(digests, pa.binary()),
            keys=to_list_array(
                sizes_to_offsets(np.bincount(para_ids, minlength=len(line_idx))),
                keys[para_ids.argsort(kind="stable")],
            ),
        )
        return to_list_array(line_idx.searchsorted(first_line), fields)

    def _band_keys(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute one key per MinHash signature band. Paragraphs shorter than a shingle only match exact duplicates."""
        num_bands, band_size = tune_bands(self.threshold, self.recall, self.max_hashes)
        para_ids, shingles, shingle_offsets = _shingle_hashes(
            word_hashes, offsets, self.shingle_words
        )
        shingles = (mix64(shingles) >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, num_bands * band_size + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signature = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, shingle_offsets[:-1])
                for multiplier in multipliers
            ]
        )
        keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))[:, None]
        for min_hashes in signature.reshape(band_size, num_bands, len(para_ids)):
            keys = mix64(keys + min_hashes)
        return np.repeat(para_ids, num_bands), keys.T.ravel()

    def _window_keys(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the MinHash of every window of ``2 * min_words`` words, over shingles of ``min_words`` words.

        Paragraphs that share a window share its key, regardless of their overall similarity. The first and last
        shingles are also used as keys, to catch passages that span a line break.
        """
        para_ids, shingles, shingle_offsets = _shingle_hashes(
            word_hashes, offsets, self.min_words
        )
        key_para_ids = np.repeat(para_ids, np.diff(shingle_offsets))
        min_hashes = sliding_reduce(shingles, self.min_words + 1, np.minimum)
        window_idx = np.flatnonzero(
            key_para_ids[: len(min_hashes)] == key_para_ids[self.min_words :]
        )
        window_idx = window_idx[
            is_run_start(min_hashes[window_idx])
            | is_run_start(key_para_ids[window_idx])
        ]
        key_para_ids = np.concatenate([key_para_ids[window_idx], para_ids, para_ids])
        keys = np.concatenate(
            [
                min_hashes[window_idx],
                shingles[shingle_offsets[:-1]],
                shingles[shingle_offsets[1:] - 1],
            ]
        )
        order = np.lexsort((keys, key_para_ids))
        order = order[is_run_start(keys[order]) | is_run_start(key_para_ids[order])]
        return key_para_ids[order], keys[order]

    def shingle_hashes(self, paragraphs: list[bytes]) -> pa.ListArray:
        """Hash the distinct shingles of each paragraph."""
        shingle_sets = (
            set(_shingles(lower_case(text).split(), self.shingle_words))
            for text in paragraphs
        )
        hashes = (
            [xxhash.xxh3_64_intdigest(b" ".join(shingle)) >> 1 for shingle in shingles]
            for shingles in shingle_sets
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    def compare(self, earlier: bytes, later: bytes) -> dict:
        """Return whether two paragraphs are near-duplicates and, if not, the word ranges of ``later`` in both."""
        earlier_words = lower_case(earlier).split()
        later_words = lower_case(later).split()
        left = set(_shingles(earlier_words, self.shingle_words))
        right = set(_shingles(later_words, self.shingle_words))
        num_shared = len(left & right)
        if (
            num_shared
            and num_shared / (len(left) + len(right) - num_shared) >= self.threshold
        ):
            return {"alike": True, "passages": []}
        seen = set(_shingles(earlier_words, self.min_words))
        starts, ends = find_true_runs(
            np.array(
                [shingle in seen for shingle in _shingles(later_words, self.min_words)],
                bool,
            )
        )
        ranges = zip(starts.tolist(), (ends + self.min_words - 1).tolist(), strict=True)
        return {
            "alike": False,
            "passages": [{"start": start, "end": end} for start, end in ranges],
        }

    def alike(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a boolean matrix of near-duplicate (left, right) pairs, using a product of incidence matrices."""
        shingle_sets = {
            text: set(_shingles(lower_case(text).split(), self.shingle_words))
            for text in {*left, *right}
        }
        sides = [[shingle_sets[text] for text in side] for side in (left, right)]
        shared_shingles = set().union(*sides[0]) & set().union(*sides[1])
        shingle_to_col = {shingle: col for col, shingle in enumerate(shared_shingles)}
        col_indices = [
            [
                [shingle_to_col[shingle] for shingle in shingles & shared_shingles]
                for shingles in side
            ]
            for side in sides
        ]
        num_shared = np.zeros((len(left), len(right)))
        for left_block, right_block in zip(
            *(_incidence_blocks(side, len(shared_shingles)) for side in col_indices),
            strict=True,
        ):
            num_shared += left_block @ right_block.T
        size_sums = np.add.outer(
            *([len(shingles) for shingles in side] for side in sides)
        )
        return num_shared / np.maximum(size_sums - num_shared, 1) >= self.threshold


def _shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, shingle hashes and shingle offsets of the paragraphs with at least ``width`` words."""
    para_ids = np.flatnonzero(np.diff(offsets) >= width)
    counts = np.diff(offsets)[para_ids] - width + 1
    parent_idx, positions = enumerate_items(counts)
    return (
        para_ids,
        ngram_hashes(word_hashes, width)[offsets[para_ids][parent_idx] + positions],
        sizes_to_offsets(counts),
    )


def _shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[start:] for start in range(width)), strict=False)


def _incidence_blocks(
    cols_by_row: list[list[int]], num_cols: int
) -> Iterator[np.ndarray]:
    """Yield the binary matrix with ones at ``cols_by_row``, in column blocks of bounded width."""
    row_idx = enumerate_items(np.array([len(cols) for cols in cols_by_row], int))[0]
    block_ids, col_idx = np.divmod(
        np.array([col for cols in cols_by_row for col in cols], int),
        _SHINGLES_PER_BATCH,
    )
    for block_id in range(math.ceil(num_cols / _SHINGLES_PER_BATCH)):
        matrix = np.zeros(
            (len(cols_by_row), min(num_cols, _SHINGLES_PER_BATCH)), np.float32
        )
        matrix[row_idx[block_ids == block_id], col_idx[block_ids == block_id]] = 1
        yield matrix
