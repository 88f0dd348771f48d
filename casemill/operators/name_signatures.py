"""Join keys that any two similar names in a block are guaranteed to share, one as a probe and one as an index entry.

Most names are keyed by their words and character n-grams. Two similar names either share a word or are scored on
their sorted texts, where a score above 75 implies fewer than two unmatched characters for every three matched. One
name therefore contains four consecutive matched characters that appear in the other with at most one extra character
between them.

These keys would pair up all names that share a frequent first name. When compared with each other, such names are
keyed by their rarest tokens instead, so a frequent word alone yields no pair unless it is most of a name. This is prefix
filtering (Chaudhuri, Ganti and Kaushik 2006, "A primitive operator for similarity joins in data cleaning").
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    overlay,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from casemill.operators.skew import join_lookup
from casemill.sources.scratch import materialize

# A word is frequent if it appears in more than this many names in its block.
POPULAR_USES = 32

# The number of prefix keys is quadratic in name length, so longer names use only words and n-grams.
_MAX_FREQUENT_NAME_LENGTH = 48


def with_word_frequency(names: DataFrame) -> DataFrame:
    """Sort each name's ``words`` by ascending frequency, and flag names with a frequent word as ``is_popular``."""
    is_frequent = (array_max("ranked.uses") > POPULAR_USES) & (
        F.length("text") <= _MAX_FREQUENT_NAME_LENGTH
    )
    ranked = _rank_by_frequency(names, "words")
    return ranked.withColumns(
        {"words": col("ranked.item"), "is_popular": is_frequent}
    ).drop("ranked")


def build_signatures(names: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Build probes and index entries, keyed by ``signature``, from materialized ``with_word_frequency`` output."""
    regular = names.filter("NOT is_popular")
    frequent = names.filter("is_popular")
    # Thresholds from 67 to 75 only guarantee a shared 3-gram.
    contiguous_keys, gapped_keys = (
        _words_and_ngrams(4 if threshold > 75 else 3, allow_gaps)
        for allow_gaps in (False, True)
    )
    probes = [(names, contiguous_keys)]
    entries = [(regular, gapped_keys)]
    if not frequent.isEmpty():
        ranked = materialize(_rank_by_frequency(_with_bigrams(frequent), "bigrams"))
        probes += [
            (regular, contiguous_keys),
            (ranked, _prefix_keys_for_shorter(threshold)),
        ]
        entries += [
            (frequent, gapped_keys),
            (ranked, _prefix_keys_for_longer(threshold)),
        ]
    payload_columns = names.drop("block", "words", "text", "is_popular").columns
    return _explode_signatures(probes, payload_columns), _explode_signatures(
        entries, payload_columns
    )


def _explode_signatures(
    parts: list[tuple[DataFrame, Column]], payload_columns: list[str]
) -> DataFrame:
    """Return one row per name and key. The hash includes the part index, so probes only match entries of their part."""
    exploded = (
        names.select(
            "block",
            lit(part_index).alias("part"),
            explode_outer(keys).alias("piece"),
            *payload_columns
        )
        for part_index, (names, keys) in enumerate(parts)
    )
    return reduce(DataFrame.union, exploded).select(
        xxhash64("block", "part", "piece").alias("signature"), *payload_columns
    )


def _words_and_ngrams(ngram_size: int, allow_gaps: bool) -> Column:
    """Return words and n-grams, plus 1-skip-grams if ``allow_gaps``. Newlines, which no word contains, pad the text."""
    padded = concat(lit("\n"), "text", lit("\n" * (ngram_size - 2)))

    def build_skip_grams(position: int) -> Column:
        return transform(
            _runs(padded, ngram_size + 1),
            lambda ngram: overlay(ngram, lit(""), position, 1),
        )

    skip_grams = map(build_skip_grams, range(2, ngram_size + 1)) if allow_gaps else ()
    return array_distinct(concat("words", _runs(padded, ngram_size), *skip_grams))


def _prefix_keys_for_shorter(threshold: int) -> Column:
    """Return prefix words and rare bigram pairs. Shared words score by length, so the rarest starts a long enough suffix."""

    def may_be_rarest_shared(word: Column, index: Column) -> Column:
        suffix = array_join(F.slice("words", index + 1, size("words")), " ")
        return (200 - threshold) * F.length(suffix) >= threshold * F.length("text")

    return concat(
        F.filter("words", may_be_rarest_shared),
        _rare_bigram_pairs(threshold, own_share=100),
    )


def _prefix_keys_for_longer(threshold: int) -> Column:
    return concat("words", _rare_bigram_pairs(threshold, own_share=200 - threshold))


def _rare_bigram_pairs(threshold: int, own_share: int) -> Column:
    """Return every pair of bigrams that could be the two rarest shared with a similar name.

    Strings of lengths a and b with m matching characters share at least 3m - a - b + 1 bigrams. ``own_share`` is this
    name's maximum share of a + b, in units of 1/200.
    """
    min_overlap = (
        ceil((3 * threshold - 200) * F.length("text") / own_share).cast("int") + 1
    )
    prefix = F.slice("ranked.item", 1, size("ranked") - min_overlap + 2)

    def pair_with_rarer(bigram: Column, index: Column) -> Column:
        return transform(
            F.slice("ranked.item", 1, index),
            lambda rarer_bigram: concat(rarer_bigram, bigram),
        )

    return flatten(transform(prefix, pair_with_rarer))


def _with_bigrams(names: DataFrame) -> DataFrame:
    """Add character ``bigrams`` with occurrence indexes. Space padding makes them independent of word order."""
    tokenized = names.withColumn(
        "bigrams", sort_array(_runs(concat(lit(" "), "text", lit(" ")), 2))
    )

    def append_occurrence_index(bigram: Column, index: Column) -> Column:
        return concat(
            bigram, (index + 1 - array_position("bigrams", bigram)).cast("string")
        )

    return materialize(
        tokenized.withColumn("bigrams", transform("bigrams", append_occurrence_index))
    )


def _rank_by_frequency(names: DataFrame, array_column: str) -> DataFrame:
    """Add ``ranked``: each array ``item`` with its frequency in the block (``uses``), sorted by frequency, then item."""
    tokens = names.select("block", "name_id", explode(array_column).alias("item"))
    frequencies = materialize(
        tokens.groupBy("block", "item").agg(count("*").alias("uses")).filter("uses > 1")
    )
    joined = join_lookup(tokens, frequencies, ["block", "item"], ["name_id"]).fillna(
        {"uses": 1}
    )
    ranked = sort_array(collect_list(struct("uses", "item"))).alias("ranked")
    return names.join(joined.groupBy("name_id").agg(ranked), "name_id")


def _runs(text: Column, length: int) -> Column:
    starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
    return transform(starts, lambda start: substring(text, start, length))
