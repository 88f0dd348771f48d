"""Helpers for applying NumPy functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from casemill.llm.arrays import (
    sizes_to_offsets,
    slices_by_size,
    span_hashes,
    find_true_runs,
)

BATCH_BYTES = 1 << 18

# The default separators of ``bytes.split``.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def map_text_batches(
    column: Column,
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a non-null binary column. It must return one value of SQL type ``return_type`` per text."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices_by_size(
                pc.binary_length(batch).to_numpy(), batch_bytes
            ):
                yield batch_fn(batch[chunk].to_pylist())

    return apply(column)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lower_case(text: bytes) -> bytes:
    """Lowercase UTF-8 text in any script, preserving invalid bytes."""
    if text.isascii():
        return text.lower()
    return (
        text.decode(errors="surrogateescape").lower().encode(errors="surrogateescape")
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are spans of ``data``, which holds each text followed by a newline."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        data = b"\n".join([*texts, b""])
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        return cls(
            data,
            *find_true_runs(np.frombuffer(word_mask, bool)),
            sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def line_offsets(self) -> np.ndarray:
        """Return the start offset of each line in ``data``, followed by the length of ``data``."""
        return np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n")) + 1]
        )

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the words that start before each of the given byte offsets in ``data``."""
        return np.searchsorted(self.starts, offsets)
