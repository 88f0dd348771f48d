"""Fuzzy matching of customer names using equi-joins, blocked on birth date and branch.

There are no false negatives, because each step only prunes pairs that provably score below the threshold:

1. Names with the same words score the same against any other name, so each word set is processed once.
2. Small blocks compare all pairs. Large blocks are joined on the keys from ``name_signatures``, at least one of
   which is shared by any two similar names.
3. Bitmasks of the letters and words give an upper bound on the score, which prunes most pairs inside that join.
4. The remaining pairs are scored exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    call_function,
    col,
    count_distinct,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from casemill.functions.identifiers import fingerprint
from casemill.functions.similarity import token_set_score
from casemill.functions.text import word_set
from casemill.operators.name_signatures import build_signatures, with_word_frequency
from casemill.operators.skew import join_many_to_many, join_lookup
from casemill.schema import UNKNOWN
from casemill.sources.scratch import materialize

NAME_THRESHOLD = 80

# Sentinel value that staff enter when a caller's birth date is unknown.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

# A name has about 90 signatures. Up to this block size, comparing all bitmasks is cheaper than shuffling signatures.
MAX_SMALL_BLOCK_SIZE = 128

# Hash collisions can only loosen the bound, so each bitmask is built with several seeds and the tightest bound is used.
_HASH_SEEDS = range(3)


def build_name_blocks(customers: DataFrame) -> DataFrame:
    """Return customers with a known name who share a ``block`` (real birth date and branch) with another customer.

    Within a block, names with the same ``words`` get the same ``name_id``.
    """
    has_block_key = (col("date_of_birth") > PLACEHOLDER_BIRTH_DATE) & col(
        "branch"
    ).isNotNull()
    block = fingerprint("date_of_birth", "branch").alias("block")
    words = word_set(col("name")).alias("words")
    eligible = customers.filter(has_block_key & (col("name") != UNKNOWN)).select(
        "customer_id", "number", block, words
    )
    shared_blocks = eligible.groupBy("block").count().filter("count > 1").drop("count")
    candidates = join_lookup(
        eligible, shared_blocks, ["block"], ["customer_id"], "inner"
    ).filter("size(words) > 0")
    return materialize(candidates.withColumn("name_id", fingerprint("block", "words")))


def generate_candidate_pairs(
    name_blocks: DataFrame, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Generate candidate pairs from ``build_name_blocks`` output, with the ids and bitmasks of sides ``a`` and ``b``.

    A pair appears once in a small block, and once per shared signature in a large block.
    """
    if not 67 <= threshold <= 100:
        raise ValueError(
            "The threshold must be from 67 to 100: names that score less need not share a signature"
        )
    names = _distinct_names(name_blocks)
    block_sizes = name_blocks.groupBy("block").agg(
        count_distinct("name_id").alias("crowd")
    )
    large_blocks = materialize(block_sizes.filter(col("crowd") > MAX_SMALL_BLOCK_SIZE))
    if large_blocks.isEmpty():
        return _pair_by_block(names)
    joined = join_lookup(names, large_blocks, ["block"], ["name_id"])
    small_block_names, large_block_names = (
        joined.filter(condition).drop("crowd")
        for condition in ("crowd IS NULL", "crowd IS NOT NULL")
    )
    return _pair_by_block(small_block_names).unionByName(
        _pair_by_signature(large_block_names, threshold)
    )


def find_similar_names(
    name_blocks: DataFrame, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Return the unique pairs of different names within a block that meet the threshold, with their scores."""
    candidates = generate_candidate_pairs(name_blocks, threshold).filter(
        _may_reach_threshold(threshold)
    )

    # Materialize the candidates so that Spark cannot push the more expensive predicates below into the candidate join.
    ids = ("name_id_a", "name_id_b")
    pairs = materialize(
        candidates.select(
            least(*ids).alias("name_a"), greatest(*ids).alias("name_b")
        ).distinct()
    )
    names = _distinct_names(name_blocks)
    for side in "ab":
        texts = names.selectExpr(
            f"name_id AS name_{side}", f"block AS block_{side}", f"text AS text_{side}"
        )
        pairs = pairs.join(texts, f"name_{side}")
    score = token_set_score("text_a", "text_b").alias("score")
    scored = pairs.filter("name_a <> name_b AND block_a = block_b").select(
        "name_a", "name_b", score
    )
    return scored.filter(col("score") >= threshold)


def find_similar_customers(
    customers: DataFrame, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Return all likely duplicate customer pairs, smaller id first, flagging those that share a phone number."""
    name_blocks = build_name_blocks(customers)
    shared_names = name_blocks.groupBy("name_id").count().filter("count > 1")
    exact_matches = shared_names.selectExpr(
        "name_id AS name_a", "name_id AS name_b", "100D AS score"
    )
    left, right = (
        name_blocks.select(
            col("name_id").alias(f"name_{side}"),
            struct("customer_id", "number").alias(side),
        )
        for side in "ab"
    )
    name_matches = materialize(
        find_similar_names(name_blocks, threshold).unionByName(exact_matches)
    )
    partial_pairs = materialize(
        join_many_to_many(name_matches, left, ["name_a"], salt="a")
    )
    pairs = join_many_to_many(partial_pairs, right, ["name_b"], salt="b").filter(
        "name_a <> name_b OR a.customer_id < b.customer_id"
    )
    ids = ("a.customer_id", "b.customer_id")
    return pairs.select(
        least(*ids).alias("customer_id_a"),
        greatest(*ids).alias("customer_id_b"),
        "score",
        (col("a.number") == col("b.number")).eqNullSafe(True).alias("same_number"),
    )


def _pair_by_block(names: DataFrame) -> DataFrame:
    bitmasks = materialize(_with_bitmasks(names).drop("words", "text"))
    left, right = (_suffix_columns(bitmasks, side, "block") for side in "ab")
    return left.join(right, "block").filter("name_id_a < name_id_b").drop("block")


def _pair_by_signature(names: DataFrame, threshold: int) -> DataFrame:
    probes, entries = build_signatures(
        materialize(_with_bitmasks(with_word_frequency(materialize(names)))), threshold
    )
    probes = _suffix_columns(probes, "a", "signature")
    entries = _suffix_columns(entries, "b", "signature")
    return join_many_to_many(probes, entries, ["signature"], salt="name_id_b").drop(
        "signature"
    )


def _suffix_columns(df: DataFrame, suffix: str, join_key: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != join_key}
    )


def _distinct_names(name_blocks: DataFrame) -> DataFrame:
    return (
        name_blocks.select("block", "name_id", "words")
        .distinct()
        .withColumn("text", array_join("words", " "))
    )


def _with_bitmasks(names: DataFrame) -> DataFrame:
    """Add each name's ``length`` and the bitmasks of two sets, each with one element per character.

    ``letters`` holds (character, occurrence index) pairs, and ``places`` holds (word, character offset) pairs.
    """

    def hash_occurrence(char_code: Column, index: Column) -> Column:
        return F.hash(char_code, index - array_position("codes", char_code))

    def hash_offsets(word: Column) -> Column:
        return transform(
            sequence(lit(0), length(word)), lambda offset: F.hash(word, offset)
        )

    encoded = names.withColumn(
        "codes", sort_array(transform(split("text", ""), F.ascii))
    )
    sets = {
        "letters": transform("codes", hash_occurrence),
        "places": flatten(transform("words", hash_offsets)),
    }
    bitmasks = {
        f"{set_name}{seed}": _hash_to_bitmask(set_name, seed)
        for set_name in sets
        for seed in _HASH_SEEDS
    }
    return (
        encoded.withColumns(sets)
        .withColumns({"length": length("text"), **bitmasks})
        .drop("codes", *sets)
    )


def _hash_to_bitmask(array_column: str, seed: int) -> Column:
    """Hash a set into a 64-bit mask. Each bit missing from another set's mask implies at least one missing element."""

    def set_bit(mask: Column, item: Column) -> Column:
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(lit(seed), item))
        )

    return aggregate(array_column, lit(0).cast("bigint"), set_bit)


def _may_reach_threshold(threshold: int) -> Column:
    """Return whether ``a`` and ``b`` may meet the threshold against each other, or either against their shared words."""

    def max_overlap(set_name: str, side: str, other: str) -> Column:
        missing_counts = (
            expr(f"bit_count({set_name}{seed}_{side} & ~{set_name}{seed}_{other})")
            for seed in _HASH_SEEDS
        )
        return col(f"length_{side}") - greatest(*missing_counts)

    def passes_char_bound(side: str, other: str) -> Column:
        return 200 * max_overlap("letters", side, other) >= threshold * (
            col("length_a") + col("length_b")
        )

    def passes_word_bound(side: str, other: str) -> Column:
        return (200 - threshold) * max_overlap(
            "places", side, other
        ) >= threshold * col(f"length_{side}")

    return (
        (passes_char_bound("a", "b") & passes_char_bound("b", "a"))
        | passes_word_bound("a", "b")
        | passes_word_bound("b", "a")
    )
