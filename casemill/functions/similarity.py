"""Token-set similarity of two short texts.

The score is based on the longest common subsequence, for which Spark has no built-in function (``levenshtein`` also
allows substitutions, and ranks pairs differently), so it is computed in an Arrow UDF.
"""

import re

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from casemill.functions.text import WHITE_SPACE

_WORD = re.compile(f"[^{WHITE_SPACE}]+")


def lcs_length(left: str, right: str) -> int:
    """Return the longest common subsequence length, using the bit-vector method of Crochemore et al. (2001)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def token_set_similarity(left: str, right: str) -> float:
    """Return a similarity from 0 to 100 that ignores token order and duplicates, but not case or punctuation.

    Each text is normalized to the sorted common tokens followed by its sorted remaining tokens. The score is the
    highest similarity between the two normalized texts, or between the common tokens and either of them.
    """
    left_tokens = set(_WORD.findall(left))
    right_tokens = set(_WORD.findall(right))
    if not left_tokens or not right_tokens:
        return 0.0
    common = sorted(left_tokens & right_tokens)
    normalized = (
        " ".join(common + sorted(diff))
        for diff in (left_tokens - right_tokens, right_tokens - left_tokens)
    )
    shorter, longer = sorted(normalized, key=len)
    common_length = len(" ".join(common))
    return max(
        200 * lcs_length(shorter, longer) / (len(shorter) + len(longer)),
        200 * common_length / (common_length + len(shorter)),
    )


@arrow_udf(DoubleType())
def token_set_score(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``token_set_similarity`` for two columns, returning null if either text is null."""
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array(
        [None if None in pair else token_set_similarity(*pair) for pair in pairs],
        pa.float64(),
    )
