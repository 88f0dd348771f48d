"""Cleaning rules and deduplication for raw case rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    transform_values,
    when,
)
from pyspark.sql.types import AtomicType, StringType

from casemill.functions.cells import cell_to_text, parse_date, parse_whole_number
from casemill.functions.headers import standard_name_of
from casemill.functions.identifiers import fingerprint
from casemill.functions.phones import format_phone
from casemill.functions.regions import STANDARD_REGION_RULE, RegionRule
from casemill.functions.text import (
    strip_space,
    tidy_name,
    tidy_text,
    normalized_text_keys,
)
from casemill.operators.sheets import RECORD_ORDER, is_excluded
from casemill.operators.sieves import split_possible_duplicates
from casemill.operators.skew import min_per_group
from casemill.schema import EXCLUDED_SHEETS, EXTRA
from casemill.sources.scratch import materialize

Rule = Callable[[Column], Column]

# Lineage metadata, excluded from cleaning and duplicate detection.
LINEAGE_COLUMNS = ("row_id", "file_id", "row_no", "workbook", "sheet", "entered_at")

# Overrides for the default title-casing: names can be missing, and codes keep their case.
TEXT_RULES: dict[str, Rule] = {
    "name": tidy_name,
    "number": strip_space,
    "number2": strip_space,
    "branch": strip_space,
    "customer_id": strip_space,
    "profile_id": strip_space,
}

# Columns parsed from text as phone numbers, dates or integers.
VALUE_RULES: dict[str, Rule] = {
    "number": format_phone,
    "date_of_birth": parse_date,
    "log_date": parse_date,
    "resolution_date": parse_date,
    "turnaround_time": parse_whole_number,
}


def clean_text(df: DataFrame) -> DataFrame:
    """Trim and title-case text columns and mark missing names, without parsing any values."""
    return _apply_rules(df, TEXT_RULES)


def clean_columns(
    df: DataFrame, region_rule: RegionRule = STANDARD_REGION_RULE
) -> DataFrame:
    """Apply all cleaning rules: text, phone, region, dates and turnaround time. Supports streaming DataFrames.

    Rules for missing columns are skipped, and text columns without a specific rule default to ``tidy_text``.
    """
    return _apply_rules(
        df,
        {
            **TEXT_RULES,
            **VALUE_RULES,
            "region": lambda col: region_rule.correct(tidy_text(col)),
        },
    )


def clean_for_comparison(
    df: DataFrame,
    keep: Sequence[str] = (),
    region_rule: RegionRule = STANDARD_REGION_RULE,
) -> DataFrame:
    """Clean the ``keep`` columns and replace the other content columns with ``rest``, a hash of their cleaned values.

    Intended for jobs that only need to identify duplicates: it shuffles a 32-byte hash instead of the full text.
    """
    hash_cols = [name for name in content_columns(df) if name not in keep]
    rule_cols = {*TEXT_RULES, *VALUE_RULES, "region"}
    text_cols = [
        name
        for name in hash_cols
        if name not in rule_cols and isinstance(df.schema[name].dataType, StringType)
    ]
    text_keys = normalized_text_keys(
        array(*map(_quoted_column, text_cols)).cast("array<string>")
    )
    cleaned = clean_columns(
        df.withColumn("rest", text_keys).drop(*text_cols), region_rule
    )
    row_hash = fingerprint(
        "rest", *(_quoted_column(name) for name in hash_cols if name not in text_cols)
    )
    return cleaned.withColumn("rest", row_hash).drop(*hash_cols)


def drop_repeats(cases: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate cases, keeping the first occurrence's ``order`` columns and the occurrence count in ``copies``.

    Uses an aggregation, so heavily duplicated rows are combined map-side before the shuffle.
    """
    content_cols = [_quoted_column(name) for name in content_columns(cases)]
    deduplicated = min_per_group(
        cases.groupBy(*content_cols), order, count("*").alias("copies")
    )
    return deduplicated.select(*order, *content_cols, "copies")


def deduplicate_records(
    records: DataFrame,
    region_rule: RegionRule = STANDARD_REGION_RULE,
    sifted: bool = False,
) -> DataFrame:
    """Clean and deduplicate the output of ``merge_sheets``. Extra cells, if present, are also cleaned and compared.

    ``row_no`` is set to null where ``file_id`` is null. See ``clean_cases`` for ``sifted``.
    """
    deduplicate = _drop_prefiltered_duplicates if sifted else drop_repeats
    cases = clean_columns(records, region_rule).withColumn(
        "row_no", when(isnotnull("file_id"), F.col("row_no"))
    )
    if EXTRA not in records.columns:
        return deduplicate(cases, RECORD_ORDER)
    code_cols = [
        standard_name_of(name)
        for name, rule in TEXT_RULES.items()
        if rule is strip_space
    ]
    cleaned_extra = transform_values(
        EXTRA,
        lambda name, value: when(name.isin(code_cols), strip_space(value)).otherwise(
            tidy_text(value)
        ),
    )
    deduplicated = deduplicate(
        cases.withColumn(EXTRA, map_entries(cleaned_extra)), RECORD_ORDER
    )
    return deduplicated.withColumn(EXTRA, map_from_entries(EXTRA))


def clean_cases(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    excluded_sheets: Sequence[str] = EXCLUDED_SHEETS,
    region_rule: RegionRule = STANDARD_REGION_RULE,
    sifted: bool = False,
) -> DataFrame:
    """Clean and deduplicate unioned sheets, returning each case with its lowest ``row_id`` and its ``copies`` count.

    If ``keep`` is set, only those content columns are returned, but deduplication still uses all of them. If
    ``sifted`` is set, cleaned rows are eagerly materialized to scratch space and only possible duplicates are shuffled.
    """
    if "sheet" in df.columns:
        df = df.filter(~is_excluded(excluded_sheets))
    deduplicate = _drop_prefiltered_duplicates if sifted else drop_repeats
    if keep is None:
        return deduplicate(clean_columns(df, region_rule), ["row_id"])
    return deduplicate(clean_for_comparison(df, keep, region_rule), ["row_id"]).drop(
        "rest"
    )


def content_columns(df: DataFrame) -> list[str]:
    """Return the names of the user-entered columns, excluding lineage metadata."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def _drop_prefiltered_duplicates(cases: DataFrame, order: Sequence[str]) -> DataFrame:
    content_cols = content_columns(cases)
    hash_cols = [
        _quoted_column(name)
        for name in content_cols
        if isinstance(cases.schema[name].dataType, AtomicType)
    ]
    candidates, unique = split_possible_duplicates(
        materialize(cases.select(*order, *map(_quoted_column, content_cols))), hash_cols
    )
    return drop_repeats(candidates, order).union(unique.withColumn("copies", lit(1)))


def _apply_rules(df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    cleaned_cols = {}
    for name in content_columns(df):
        col = _quoted_column(name)
        data_type = df.schema[name].dataType
        if name in rules or isinstance(data_type, StringType):
            cleaned_cols[name] = rules.get(name, tidy_text)(
                cell_to_text(col, data_type)
            )
    return df.withColumns(cleaned_cols)


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since names derived from headers may contain dots."""
    return F.col(f"`{name.replace('`', '``')}`")
