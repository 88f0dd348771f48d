"""Normalization of Ghanaian phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

from casemill.functions.text import regexp_extract_or_null

COUNTRY_CODE = "233"

# Nine national digits, optionally preceded by the trunk prefix 0 or the country code.
_NATIONAL_DIGITS = rf"\A(?:0|{COUNTRY_CODE})?([0-9]{{9}})\z"


def format_phone(phone: Column) -> Column:
    """Normalize to E.164 (``+233`` and nine digits), or return null unless the digits form exactly one number."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return concat(
        lit(f"+{COUNTRY_CODE}"), regexp_extract_or_null(digits, _NATIONAL_DIGITS)
    )
