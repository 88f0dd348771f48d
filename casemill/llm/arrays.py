"""NumPy helpers for ragged batches: variable-length words, lines or texts concatenated into flat arrays."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_items(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's item index and its position within that item."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(sizes)[item_indices],
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices of about ``target_size``. Larger items are not split."""
    starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    shifted = values >> 30
    values = values ^ shifted
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31), strict=True):
        values *= multiplier
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    lengths = (ends - starts).astype(np.int64)
    span_idx, chunk_idx = enumerate_items(lengths // 8 + 1)
    remaining = lengths[span_idx] - 8 * chunk_idx
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunks = (
        uint64_view[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64)), np.flatnonzero(chunk_idx == 0)
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves of the last step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` unsigned 64-bit values as a position-weighted sum, mixed once."""
    multipliers = iter(mix64(np.arange(1, 65, dtype=np.uint64)) | 1)
    return mix64(
        sliding_reduce(
            values, width, lambda left, right: left * next(multipliers) + right
        )
    )
