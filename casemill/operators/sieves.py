"""Bloom filters that keep wide rows out of a shuffle when only some of them need it.

Each filter is a bitmap of key hashes. Its size is bounded, so it can always be broadcast. There are no false
negatives. False positives increase as the filter fills, which adds shuffle volume but never changes a result.
Filtering scans the input several times, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from casemill.operators.skew import first_per_key
from casemill.sources.scratch import materialize

# Bloom filter size in 64-bit words. With two million keys, the false positive rate is 3%.
_SIEVE_WORDS = 1 << 20

Keys = Sequence[Column | str]


def build_bloom_filter(rows: DataFrame, keys: Keys) -> DataFrame:
    """Build a Bloom filter of all keys in ``rows``."""
    return _build_filter_from_hashes(_hash_keys(rows, keys))


def build_duplicate_bloom_filter(tables: Sequence[DataFrame], keys: Keys) -> DataFrame:
    """Build a Bloom filter of the keys duplicated within or across ``tables``. Only hashes are shuffled."""
    hashes = reduce(DataFrame.union, (_hash_keys(rows, keys) for rows in tables))
    return _build_filter_from_hashes(hashes.groupBy("hash").count().filter("count > 1"))


def split_by_bloom_filter(
    rows: DataFrame, keys: Keys, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the filter, without a shuffle."""
    word_index, bit_mask = _place(xxhash64(*keys))
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def split_possible_duplicates(
    rows: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose keys are known to be unique."""
    return split_by_bloom_filter(rows, keys, build_duplicate_bloom_filter([rows], keys))


def sifted_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, shuffling only possible duplicates. Use when duplicates are rare."""
    candidates, unique_rows = split_possible_duplicates(rows, keys)
    return unique_rows.unionByName(materialize(first_per_key(candidates, keys, order)))


def _hash_keys(rows: DataFrame, keys: Keys) -> DataFrame:
    return rows.select(xxhash64(*keys).alias("hash"))


def _build_filter_from_hashes(hashes: DataFrame) -> DataFrame:
    word_index, bit_mask = _place(col("hash"))
    return materialize(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask of a hash in the bitmap."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS)), bit_mask
