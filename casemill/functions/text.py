"""Text normalization helpers for whitespace, title case and missing names."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    get,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    transform,
    when,
)

from casemill.schema import UNKNOWN

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that exports use for a missing name, in lowercase.
MISSING_NAMES = ("nan", "none", "null", "")

# Matches a character that is neither a space nor cased. Excluding ASCII letters first avoids most Unicode lookups.
_UNCASED = (
    rf"[[^ {ascii_letters}]&&[^\p{{IsLowercase}}\p{{IsUppercase}}\p{{IsTitlecase}}]]"
)
_WORD_BREAK = "\x01 "


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``o'neil`` becomes ``O'Neil`` and ``3rd FLOOR`` becomes ``3Rd Floor``.

    ``initcap`` only treats spaces as word boundaries, so a sentinel and a space are inserted after all other uncased
    characters and removed afterwards. The sentinel is itself uncased, so it is preserved if it occurs in the input.
    """
    delimited = regexp_replace(text, _UNCASED, "$0" + _WORD_BREAK)
    return replace(initcap(delimited), lit(_WORD_BREAK))


def tidy_text(text: Column) -> Column:
    """Normalize free text by stripping whitespace and converting to title case."""
    return title_case(strip_space(text))


def tidy_name(name: Column) -> Column:
    """Apply ``tidy_text`` and replace missing names with Unknown."""
    # The single-element array ensures the name is normalized once. Spark would otherwise do it in each branch.
    cleaned = array(tidy_text(name))
    return transform(
        cleaned,
        lambda text: when(~lower(text).isin(*MISSING_NAMES), text).otherwise(UNKNOWN),
    )[0]


def normalized_text_keys(texts: Column) -> Column:
    """Map an array of texts to keys that match exactly when ``tidy_text`` would, but are much cheaper for ASCII."""

    def is_ascii(text: Column) -> Column:
        return octet_length(text) == length(text)

    stripped = transform(texts, strip_space)
    title_cased = transform(
        stripped, lambda text: when(is_ascii(text), text).otherwise(title_case(text))
    )
    # Check again because title casing can produce ASCII, e.g. U+00DF becomes Ss.
    return transform(
        title_cased, lambda text: when(is_ascii(text), lower(text)).otherwise(text)
    )


def word_set(text: Column) -> Column:
    """Return the distinct words of a text, sorted by code point."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0))
    )


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match, or null if there is none (``regexp_extract`` returns an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
