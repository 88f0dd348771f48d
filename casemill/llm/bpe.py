"""Byte-level BPE encoding and decoding with a given rank table.

Text is split into pre-tokens, and each distinct pre-token in a batch is looked up in two tiers. A minimal perfect
hash resolves those that are already in the vocabulary. The rest are merged pair by pair, lowest rank first, using a
heap over a linked list of their bytes, which is O(n log n) even if the text is a single very long word. The
vocabulary is serialized in the task closure, and no shuffle is needed.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from casemill.llm.arrays import mix64, sizes_to_offsets, span_hashes
from casemill.llm.frames import utf8
from casemill.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from casemill.llm.texts import to_list_array, map_text_batches, to_struct_array

_BATCH_BYTES = 1 << 20
_MAX_CACHE_BYTES = 128 << 20
# Python's memory overhead for a dictionary entry of two byte strings, excluding their contents.
_CACHE_ENTRY_BYTES = 130


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash from n distinct 64-bit keys to slots 0 to n - 1. Unknown keys map to an arbitrary slot.

    Keys are hashed into n buckets. A bucket's entry is a seed that maps all its keys to free slots or, if negative,
    encodes the slot of its only key (Belazzougui, Botelho and Dietzfelbinger 2009, "Hash, displace, and compress").
    """

    entries: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        size = len(keys)
        if len(np.unique(keys)) < size:
            raise ValueError("The keys of a perfect hash must be distinct")
        table = cls(np.zeros(size, np.int64))
        is_free = np.ones(size, bool)
        bucket_ids = (keys % size).astype(np.int64)
        bucket_sizes = np.bincount(bucket_ids, minlength=size)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes[bucket_ids] == bucket_size)
            pending = pending[np.argsort(bucket_ids[pending], kind="stable")].reshape(
                -1, bucket_size
            )
            while len(pending):
                table.entries[bucket_ids[pending[:, 0]]] += 1
                slots = table.slots(keys[pending])
                is_placed = (
                    is_free[slots] & (np.bincount(slots.ravel())[slots] == 1)
                ).all(axis=1)
                is_free[slots[is_placed]] = False
                pending = pending[~is_placed]
        table.entries[bucket_sizes == 1] = ~np.flatnonzero(is_free)
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        entry = self.entries[keys % len(self.entries)]
        return np.where(
            entry < 0,
            ~entry,
            (mix64(keys + entry.view(np.uint64)) % len(self.entries)).astype(np.int64),
        )


class _MergeCache(dict):
    """Cache of packed token ids by pre-token. Computes merges on a miss, and is cleared when full to bound memory."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self._ranks, self._size = dict(ranks), 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._size > _MAX_CACHE_BYTES:
            self.clear()
            self._size = 0
        self[piece] = packed = array("i", merge_bytes(piece, self._ranks)).tobytes()
        self._size += len(piece) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


class Tokenizer:
    """Encodes and decodes batches of texts. A token's id is its rank, and there are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = pattern
        self._merges = _MergeCache(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        keys = _hash_values(pa.array(list(ranks), pa.binary()))
        self._table = PerfectHash.of(keys)
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._table.slots(keys)] = list(ranks.values())

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        pieces = pre_tokenize(texts, self._pattern)
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.offsets.to_numpy()[pieces.offsets.to_numpy()], ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes. A null list decodes to empty bytes, and a list containing a null to null."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            to_list_array(sizes_to_offsets(lengths), self._tokens.take(ids.flatten())),
            b"",
        )

    def _look_up(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each of the given distinct pre-tokens."""
        candidate_ids = self._id_in_slot[self._table.slots(_hash_values(pieces))]
        in_vocab = pc.equal(self._tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        packed = list(
            map(
                self._merges.__getitem__,
                pieces.filter(~in_vocab).to_numpy(zero_copy_only=False),
            )
        )
        merged = to_list_array(
            sizes_to_offsets(list(map(len, packed))) // 4,
            np.frombuffer(b"".join(packed), np.int32),
        )
        combined = pa.concat_arrays(
            [to_list_array(np.arange(len(pieces) + 1), candidate_ids), merged]
        )
        return combined.take(
            np.where(
                in_vocab, np.arange(len(pieces)), len(pieces) - 1 + np.cumsum(~in_vocab)
            )
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` bytes column in the same pass.

    Existing columns with these names are overwritten. Null or empty text produces no ids, invalid UTF-8 is encoded
    as U+FFFD, and duplicate rows are preserved.
    """
    if not round_trip:
        return docs.withColumn(
            "token_ids",
            map_text_batches(
                utf8("text"), tokenizer.encode, "array<int>", _BATCH_BYTES
            ),
        )

    def encode_decode(texts: list[bytes]) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return to_struct_array(token_ids=ids, decoded=tokenizer.decode(ids))

    result = map_text_batches(
        utf8("text"),
        encode_decode,
        "struct<token_ids: array<int>, decoded: binary>",
        _BATCH_BYTES,
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def decode_tokens(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ids to bytes. An id beyond the vocabulary range raises an error."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return decode(token_ids)


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a token.

    Each symbol is identified by its start offset. Stale heap entries are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _hash_values(values: pa.BinaryArray) -> np.ndarray:
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    data = pc.binary_join(to_list_array(np.array([0, len(values)]), values), b"")[
        0
    ].as_py()
    return span_hashes(data, offsets[:-1], offsets[1:])
