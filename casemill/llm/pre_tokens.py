"""Split a batch of texts into the pre-tokens that byte-level BPE encodes independently."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from casemill.llm.arrays import sizes_to_offsets
from casemill.llm.texts import to_list_array

# The pre-tokenization pattern used to build the public 50,000-token byte-level vocabularies, and its contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def pre_tokenize(texts: list[bytes], pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8. Invalid UTF-8 bytes are decoded as U+FFFD.

    The matches of ``SPLIT_PATTERN`` cover a text without gaps, so only their start offsets are needed. That search is
    vectorized over the whole batch, which avoids creating a Python object per match.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    if pattern != SPLIT_PATTERN:
        find_matches = regex.compile(pattern).finditer
        return pa.array(
            ([match[0].encode() for match in find_matches(text)] for text in decoded),
            pa.list_(pa.binary()),
        )

    joined = "".join(decoded)
    text_offsets = sizes_to_offsets([len(text) for text in decoded])
    boundaries = _match_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = joined.encode()
    character_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    )
    buffers = [
        None,
        pa.py_buffer(character_offsets[boundaries].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return to_list_array(
        boundaries.searchsorted(text_offsets),
        pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers),
    )


def _match_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the code point offset of each ``SPLIT_PATTERN`` match, followed by the end offset of the last one."""
    classes = _character_classes()[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run unless it ends the text. A space is joined to the next match.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:-1]
    )
    is_match_start[last_whitespace] = True
    is_match_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    # If an apostrophe at the start of a match begins a contraction, the match covers exactly that contraction.
    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        (
            is_match_start[candidates + 1],
            is_match_start[candidates + len(contraction)],
        ) = (False, True)
    return np.flatnonzero(is_match_start)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``SPLIT_PATTERN``."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes
