"""External-memory construction of a shard's suffix array and longest common prefix (LCP) array by induced sorting.

The method follows Bingmann, Fischer and Osipov 2013, "Inducing suffix and LCP arrays in external memory". A leftmost
S-type (LMS) suffix is smaller than both of its neighbours in the text. Once the LMS suffixes are sorted, an ascending
pass induces the order of the L-type suffixes, and a descending pass that of the S-type suffixes. LMS suffixes are
sorted by naming the LMS substrings and recursing on the reduced text of names, which is at most half as long.

Each pass is driven by a disk-backed priority queue. Its tuples are columns of two longs: a priority, which packs a
bucket and the rank of the inducing suffix, and a payload, which packs a position and an LCP value. That value is a
lower bound on the LCP with the previous suffix in the pass. It stays valid when other suffixes are inserted in
between, and a final comparison at each recursion level makes it exact.

All text-sized arrays are stored in memory-mapped temporary files; only a few blocks of tuples are held in memory.
"""

import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

BLOCK_SIZE = 1 << 16
MAX_SYMBOLS = 1 << 30

_LOW_32_MASK = (1 << 32) - 1
_FENCES_PER_BLOCK = 64

Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]


def disk_array(shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a zero-filled array backed by a sparse, task-local temporary file that is released with the array."""
    with tempfile.TemporaryFile() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


class DiskQueue:
    """A priority queue of tuples with distinct priorities, stored as sorted runs in one file."""

    def __init__(self, capacity: int, block: int) -> None:
        self._file = disk_array((2, capacity), np.int64)
        self._used = 0
        self._runs: list[np.ndarray] = []
        self.block = block

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, run: np.ndarray) -> None:
        """Write a sorted run of tuples to disk and enqueue it."""
        stored = self._file[:, self._used : self._used + run.shape[1]]
        stored[:] = run
        self._used += run.shape[1]
        self.put_back(stored)

    def put_back(self, run: np.ndarray) -> None:
        """Enqueue a sorted run without writing it to disk, for tuples that are about to be popped again."""
        if run.size:
            self._runs.append(run)

    def pop(self) -> np.ndarray:
        """Pop about one block of the smallest tuples, sorted. Fence keys sampled from each run set the cutoff."""
        stride = -(-self.block // _FENCES_PER_BLOCK)
        fences = np.sort(
            np.concatenate(
                [run[0, stride - 1 : self.block : stride] for run in self._runs]
            )
        )
        num_fences = self.block // stride
        cutoff = (
            fences[num_fences - 1]
            if len(fences) >= num_fences
            else np.iinfo(np.int64).max
        )
        splits = [(run, run[0].searchsorted(cutoff, "right")) for run in self._runs]
        self._runs = [run[:, split:] for run, split in splits if split < run.shape[1]]
        heads = np.concatenate([run[:, :split] for run, split in splits], axis=1)
        return heads.take(heads[0].argsort(kind="stable"), axis=1)


def sorted_suffixes(text: np.ndarray, block: int = BLOCK_SIZE) -> Suffixes:
    """Yield blocks of positions in descending suffix order, with each suffix's LCP with the previous one.

    ``text`` must end with a unique zero sentinel, whose suffix is omitted.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A shard may have {MAX_SYMBOLS} symbols at most")
    if len(text) < 2:
        return
    lms = _lms_positions(text, block)
    sorted_lms = chain(
        _sort_lms_suffixes(text, lms, block), [(lms[-1:], np.zeros(1, np.int64))]
    )
    for previous, positions, lcp in with_previous(
        _induced_sort(text, sorted_lms, block, carry=True), len(text) - 1
    ):
        yield positions, _extend_lcp(text, previous, positions, lcp)


def with_previous(
    suffixes: Suffixes, previous: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(previous positions, positions, lcp)`` per non-empty block; ``previous`` precedes the first position."""
    for positions, lcp in suffixes:
        if len(positions):
            yield np.append(previous, positions[:-1]), positions, lcp
            previous = positions[-1]


def _lms_positions(text: np.ndarray, block: int) -> np.ndarray:
    """Return the LMS positions, where the text has just decreased and next increases, then the sentinel position."""
    lms = disk_array(len(text) // 2 + 1, np.int64)
    count = 0
    changes = np.empty(0, np.int64)
    for start in range(0, len(text) - 1, block):
        chunk = text[start : start + block + 1]
        changes = np.append(
            changes[-1:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])
        )
        is_descent = text[changes] < text[changes - 1]
        chunk_lms = changes[:-1][is_descent[:-1] & ~is_descent[1:]]
        lms[count : count + len(chunk_lms)] = chunk_lms
        count += len(chunk_lms)
    lms[count] = len(text) - 1
    return lms[: count + 1]


def _sort_lms_suffixes(text: np.ndarray, lms: np.ndarray, block: int) -> Suffixes:
    """Yield the non-sentinel LMS suffixes in descending order, converting reduced-text LCPs to lengths in symbols."""
    if len(lms) > 1:
        for indices, lcp in sorted_suffixes(
            _name_lms_substrings(text, lms, block), block
        ):
            yield lms[indices], lms[indices + lcp] - lms[indices]


def _name_lms_substrings(text: np.ndarray, lms: np.ndarray, block: int) -> np.ndarray:
    """Assign order-preserving names to the LMS substrings, using an induced sort from unsorted LMS positions."""
    chunks = [slice(start, start + block) for start in range(0, len(lms), block)]
    lms_ordinals = disk_array(len(text), np.int32)
    names = disk_array(len(lms), np.int32)
    for chunk in chunks:
        lms_ordinals[lms[chunk]] = chunk.start + 1 + np.arange(len(lms[chunk]))
    unsorted_lms = ((lms[chunk], np.zeros_like(lms[chunk])) for chunk in chunks)
    sorted_lms = (
        (positions[lms_ordinals[positions] > 0], None)
        for positions, _ in _induced_sort(text, unsorted_lms, block, False)
    )

    last_name = len(lms)
    for previous, positions, _ in with_previous(sorted_lms, len(text) - 1):
        lengths = lms[lms_ordinals[positions]] - positions
        is_duplicate = (
            lms.take(lms_ordinals[previous], mode="clip") - previous == lengths
        )
        ties = np.flatnonzero(is_duplicate)
        limits = lengths[ties] + 1
        is_duplicate[ties] = (
            _extend_lcp(
                text, previous[ties], positions[ties], np.zeros_like(ties), limits
            )
            >= limits
        )
        block_names = last_name - np.cumsum(~is_duplicate)
        names[lms_ordinals[positions] - 1], last_name = block_names, block_names[-1]
    return names


def _induced_sort(
    text: np.ndarray,
    lms_blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    block: int,
    carry: bool,
) -> Suffixes:
    """Yield all suffixes in descending order, given the LMS suffixes in descending order."""
    ascending = _InductionPass(text, 1, block, carry).run(lms_blocks)
    induced = (tuples[1].compress(tuples[0] >> 32 & 1 == 0) for tuples in ascending)
    for tuples in _InductionPass(text, -1, block, carry).run(
        (payload >> 32, payload & _LOW_32_MASK) for payload in induced
    ):
        yield tuples[1] >> 32, tuples[1] & _LOW_32_MASK


class _InductionPass:
    """One induction pass over the buckets, ascending or descending according to ``sign``.

    Each symbol has two buckets: one for the suffixes induced by this pass, followed by one for the seeds.
    """

    def __init__(self, text: np.ndarray, sign: int, block: int, carry: bool) -> None:
        self._text = text
        self._sign = sign
        self._carry = carry
        self._queue = DiskQueue(len(text), block)

    def run(
        self, seeds: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all induced suffixes as sorted blocks of tuples. ``seeds`` must be in reverse order."""
        self._seed(seeds)
        num_emitted = 0
        while self._queue:
            tuples = self._queue.pop()
            while (closure := self._closure(tuples)) is None:
                tuples, remainder = np.array_split(tuples, 2, axis=1)
                self._queue.put_back(remainder)
            deferred = self._predecessors(closure, closure[0, -1] >> 32, inside=False)
            deferred[0] += num_emitted
            num_emitted += closure.shape[1]
            self._queue.push(deferred)
            yield closure

    def _seed(self, seeds: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Enqueue the seeds in reverse order, which shifts each LCP value to the other suffix of its pair."""
        rank = len(self._text)
        pending = np.empty(0, np.int64)
        for positions, lcp in chain(
            seeds, [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
        ):
            buffered = np.append(pending, positions)
            positions, pending = buffered[:-1], buffered[-1:]
            priority = self._buckets(positions) + 1 << 32 | rank - np.arange(
                len(positions)
            )
            tuples = np.stack(
                [priority, positions << 32 | lcp[len(lcp) - len(positions) :]]
            )
            self._queue.push(tuples.take(priority.argsort(kind="stable"), axis=1))
            rank -= len(positions)

    def _buckets(self, positions: np.ndarray) -> np.ndarray:
        return self._text.take(positions) * np.int64(2 * self._sign)

    def _predecessors(
        self, tuples: np.ndarray, last_bucket: int, inside: bool
    ) -> np.ndarray:
        """Induce the predecessors of sorted tuples, ordered by bucket and source rank.

        Keep those before ``last_bucket`` if ``inside`` is true, otherwise those in or after it.
        """
        positions = (tuples[1] >> 32) - 1
        buckets = self._buckets(positions)
        sources = np.flatnonzero(
            (buckets >= tuples[0] >> 32)
            & ((buckets < last_bucket) == inside)
            & (positions >= 0)
        )
        priority = np.sort(buckets[sources] << 32 | sources)
        sources = priority & _LOW_32_MASK
        buckets = priority >> 32
        payload = positions[sources] << 32
        if self._carry and len(pairs := np.flatnonzero(buckets[1:] == buckets[:-1])):
            # Adjacent suffixes in a bucket share their first symbol, so their LCP is 1 plus that of their sources.
            payload[pairs + 1] += 1 + _range_minima(
                tuples[1] & _LOW_32_MASK, sources[pairs] + 1, sources[pairs + 1] + 1
            )
        return np.stack([priority, payload])

    def _closure(self, tuples: np.ndarray) -> np.ndarray | None:
        """Merge a block with the suffixes it transitively induces in its own buckets, or return None if too many.

        Induced suffixes sort by bucket, then by source order. Pointer doubling ranks all of them at once.
        """
        buckets = tuples[0] >> 32
        frontier = tuples
        slots = 2 * np.arange(len(buckets)) + 1
        total = 0
        frontiers, keys, parents = [], [], []
        while (
            buckets[0] < buckets[-1]
            and (
                frontier := self._predecessors(frontier, buckets[-1], inside=True)
            ).size
        ):
            sources = frontier[0] & _LOW_32_MASK
            keys.append(frontier[0] - sources + slots[sources])
            parents.append(
                total - len(slots) + sources if frontiers else np.arange(len(sources))
            )
            frontiers.append(frontier)
            slots = 2 * buckets.searchsorted(frontier[0] >> 32, "right")
            total = total + len(sources)
            if total > 4 * self._queue.block:
                return None
        if not frontiers:
            return tuples

        parent = np.concatenate(parents)
        distinct, rank = np.unique(np.concatenate(keys), return_inverse=True)
        while len(distinct) < total:
            distinct, rank = np.unique(rank << 32 | rank[parent], return_inverse=True)
            parent = parent[parent]
        induced = np.empty((2, total), np.int64)
        induced[:, rank] = np.concatenate(frontiers, axis=1)
        merged = np.concatenate([tuples, induced], axis=1)
        return merged.take((merged[0] >> 32).argsort(kind="stable"), axis=1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, using a sparse table for range minimum queries."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty(
        (levels.max() + 1, len(values)), np.min_scalar_type(values.max() + 1)
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _extend_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lcp: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Extend LCP lower bounds for pairs of distinct suffixes until they are exact or reach ``limits``."""
    lcp = lcp.copy()
    active_pairs = np.flatnonzero(text.take(left + lcp) == text.take(right + lcp))
    while len(active_pairs):
        # Compare more symbols per iteration as the number of active pairs shrinks.
        offsets = (
            lcp[active_pairs]
            + 1
            + np.arange(min(-(-len(lcp) // (8 * len(active_pairs))), 256))[:, None]
        )
        equal = text.take(left[active_pairs] + offsets, mode="clip") == text.take(
            right[active_pairs] + offsets, mode="clip"
        )
        prefix_matches = np.logical_and.accumulate(equal) if len(equal) > 1 else equal
        lcp[active_pairs] += 1 + prefix_matches[:-1].sum(axis=0)
        active_pairs = active_pairs[prefix_matches[-1]]
        if limits is not None:
            active_pairs = active_pairs[lcp[active_pairs] < limits[active_pairs]]
    return lcp
