"""Identity keys, customer ids and row fingerprints.

Ids are deterministic hashes of their keys, so task retries, later batches and reruns all generate the same id
without a shared counter or lookup table.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    lpad,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
)

PHONE_KEY_PREFIX = "number:"
FALLBACK_ID_PREFIX = "ULID_"

# The base-32 alphabet produced by ``conv``, and the Crockford alphabet used by ULIDs.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_ULID_DIGITS = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"

# ``conv`` is limited to 64 bits, so 128 bits are split into 8 + 60 + 60: (hex start, hex length, base-32 width).
_ULID_SEGMENTS = ((1, 2, 2), (3, 15, 12), (18, 15, 12))


def phone_key(number: Column) -> Column:
    """Build the identity key for a customer identified only by phone number."""
    return concat(lit(PHONE_KEY_PREFIX), number)


def identity_key(profile_id: Column, number: Column) -> Column:
    """Return the client profile id, falling back to the phone key, or null if both are missing."""
    return coalesce(profile_id, phone_key(number))


def ulid_of(key: Column) -> Column:
    """Encode the first 128 bits of the key's SHA-256 hash as a 26-character ULID."""
    digest = sha2(key, 256)
    parts = (
        lpad(conv(substring(digest, pos, size), 16, 32), width, "0")
        for pos, size, width in _ULID_SEGMENTS
    )
    return translate(concat(*parts), _BASE32_DIGITS, _ULID_DIGITS)


def fallback_id(*columns: Column | str) -> Column:
    """Generate a prefixed fallback id for a stored customer whose id is missing."""
    return concat(lit(FALLBACK_ID_PREFIX), md5(fingerprint(*columns)))


def fingerprint(*columns: Column | str) -> Column:
    """Hash columns to 32 bytes, to replace a wide composite key in shuffles or streaming state.

    Nulls hash alike and differently from empty strings, and column boundaries are preserved.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
