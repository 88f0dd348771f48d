"""DuckDB reference SQL for the cleaning queries, plus SQL fragments shared with other modules."""

from casemill.functions.regions import OFFICIAL_REGIONS
from casemill.schema import CASE_COLUMNS

CASE_COLUMNS_SQL = ", ".join(CASE_COLUMNS)

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"
_DATES = ("date_of_birth", "log_date", "resolution_date")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def title_case_sql(expr: str) -> str:
    tokens = (
        f"regexp_extract_all({expr}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+|^$')"
    )
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def normalize_text_sql(expr: str) -> str:
    return title_case_sql(strip_sql(expr))


def format_phone_sql(phone: str) -> str:
    digits = f"regexp_replace({phone}, '[^0-9]', '', 'g')"
    return f"""CASE WHEN length({digits}) = 9 OR {digits} LIKE '0_________' OR {digits} LIKE '233_________'
                    THEN '+233' || right({digits}, 9) END"""


def token_set_score_sql(pairs_sql: str, left: str, right: str) -> str:
    """Build SQL that adds the token-set similarity ``score`` of columns ``left`` and ``right`` to ``pairs_sql``.

    The longest common subsequence (LCS) is derived from the Levenshtein distance. With enough padding around each
    character of one string, every character of the other is either matched or substituted, so the padded length
    minus the edit distance equals the LCS length.
    """
    return f"""
        WITH word_sets AS (
            SELECT *, list_distinct(regexp_extract_all({left}, '[^{_WHITESPACE_CHARS}]+')) AS _left,
                      list_distinct(regexp_extract_all({right}, '[^{_WHITESPACE_CHARS}]+')) AS _right,
                      list_sort(list_intersect(_left, _right)) AS _shared
            FROM ({pairs_sql})
        ), texts AS (
            SELECT *, coalesce(length(array_to_string(_shared, ' ')), 0) AS _both,
                   array_to_string(_shared || list_sort(list_filter(_left, lambda w: w NOT IN _shared)), ' ') AS _a,
                   array_to_string(_shared || list_sort(list_filter(_right, lambda w: w NOT IN _shared)), ' ') AS _b
            FROM word_sets
        ), one_byte_letters AS (
            SELECT *, list_distinct(string_split(_a || _b, '')) AS _letters,
                   list_transform(string_split(_a, ''), lambda c: chr(1 + list_position(_letters, c))) AS _x,
                   list_transform(string_split(_b, ''), lambda c: chr(1 + list_position(_letters, c))) AS _y,
                   repeat(chr(1), length(_a)) AS _filler
            FROM texts
        ), padded AS (
            SELECT *, _filler || array_to_string(list_transform(_y, lambda c: c || _filler), '') AS _long
            FROM one_byte_letters
        )
        SELECT COLUMNS('^[^_]'),
               CASE WHEN len(_left) = 0 OR len(_right) = 0 THEN 0 ELSE greatest(
                   200 * (length(_long) - levenshtein(array_to_string(_x, ''), _long)) / length(_a || _b),
                   200 * _both / (_both + length(_a)),
                   200 * _both / (_both + length(_b))) END::DOUBLE AS score
        FROM padded
    """


def _text(name: str) -> str:
    if name == "branch":
        return strip_sql(name)
    if name == "name":
        has_value = f"lower({strip_sql(name)}) NOT IN ('nan', 'none', 'null', '')"
        return (
            f"CASE WHEN {has_value} THEN {normalize_text_sql(name)} ELSE 'Unknown' END"
        )
    return normalize_text_sql(name)


def _date(name: str) -> str:
    trimmed = strip_sql(name)
    parsed_date = rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime({trimmed}[:10], '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trimmed}, ['%m/%d/%Y', '%d/%m/%Y'])
        WHEN regexp_full_match({trimmed}, '\d\d-[A-Za-z]{{3}}-\d{{4}}') THEN try_strptime({trimmed}, '%d-%b-%Y') END"""
    return f"CASE WHEN year({parsed_date}) BETWEEN 1678 AND 2261 THEN ({parsed_date})::DATE END"


def _value(name: str) -> str:
    if name == "number":
        return format_phone_sql(name)
    if name == "turnaround_time":
        return rf"nullif(regexp_extract({strip_sql(name)}, '^([+-]?\d{{1,18}})(\.0+)?$', 1), '')::BIGINT"
    return _date(name) if name in _DATES else _text(name)


def _region_scores_sql(table: str) -> str:
    pairs_sql = f"""
        SELECT spelling, unnest({list(OFFICIAL_REGIONS)}) AS official_name, unnest(range(1, 17))::INT AS list_position
        FROM (SELECT DISTINCT {normalize_text_sql("region")} AS spelling FROM {table} WHERE region IS NOT NULL)
    """
    return token_set_score_sql(pairs_sql, "spelling", "official_name")


def _closest_regions_sql(table: str) -> str:
    return f"""
        SELECT spelling, first(official_name ORDER BY score DESC, list_position) AS closest, max(score) AS score
        FROM ({_region_scores_sql(table)}) GROUP BY spelling
    """


def clean_rows_sql(table: str) -> str:
    """Build SQL that selects every row of a table or CTE with its case columns cleaned."""
    column_exprs = {name: _value(name) for name in CASE_COLUMNS}
    column_exprs["region"] = "CASE WHEN score >= 80 THEN closest ELSE 'Unknown' END"
    return f"""
        SELECT typed.* REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())})
        FROM {table} AS typed LEFT JOIN ({_closest_regions_sql(table)}) ON spelling = {normalize_text_sql("typed.region")}
    """


def repair_turnaround_sql(cases_sql: str) -> str:
    """Build SQL that repairs the dates and turnaround times of ``cases_sql`` and adds the ``repair`` type applied."""
    return f"""
        SELECT * REPLACE (
            CASE WHEN repair = 'swapped' THEN resolution_date ELSE log_date END AS log_date,
            CASE WHEN repair = 'swapped' THEN log_date ELSE resolution_date END AS resolution_date,
            CASE WHEN repair = 'none' THEN turnaround_time ELSE abs(resolution_date - log_date) END AS turnaround_time)
        FROM (
            SELECT *, CASE WHEN turnaround_time < 0 AND log_date > resolution_date THEN 'swapped'
                           WHEN turnaround_time < 0 AND log_date <= resolution_date THEN 'recomputed'
                           WHEN turnaround_time IS NULL AND log_date <= resolution_date THEN 'filled'
                           ELSE 'none' END AS repair
            FROM ({cases_sql}))
    """


_TEXT_COLUMNS = [
    name for name in CASE_COLUMNS if name not in ("number", "turnaround_time", *_DATES)
]

CLEAN_TEXT = f"SELECT row_id, {', '.join(f'{_text(name)} AS {name}' for name in _TEXT_COLUMNS)} FROM case_rows"

FORMAT_PHONES = f"SELECT row_id, number AS raw_number, {format_phone_sql('number')} AS number FROM case_rows"

REGION_SCORES = _region_scores_sql("case_rows")

CLOSEST_REGIONS = f"""
    SELECT row_id, closest, score
    FROM case_rows LEFT JOIN ({_closest_regions_sql("case_rows")}) ON spelling = {normalize_text_sql("region")}
"""

CORRECT_REGIONS = f"""
    SELECT row_id, CASE WHEN score >= 80 THEN closest ELSE 'Unknown' END AS region, score FROM ({CLOSEST_REGIONS})
"""

PARSE_TYPED_CELLS = f"""
    SELECT row_id, {", ".join(f"{_value(name)} AS {name}" for name in (*_DATES, "turnaround_time"))} FROM case_rows
"""

CLEANED_ROWS = clean_rows_sql("case_rows")

CLEAN_CASES = f"""
    SELECT min(row_id) AS row_id, {CASE_COLUMNS_SQL} FROM ({CLEANED_ROWS}) WHERE sheet <> 'Unresolved' GROUP BY ALL
"""

REPAIRED_CASES = repair_turnaround_sql(CLEAN_CASES)

REPAIR_TURNAROUND = f"SELECT * EXCLUDE (date_of_birth) FROM ({repair_turnaround_sql(PARSE_TYPED_CELLS)})"

TURNAROUND_METRICS = f"""
    WITH cases AS ({CLEAN_CASES})
    SELECT count(*) AS row_count,
           count(*) FILTER (cases.turnaround_time < 0) AS negative_before,
           count(*) FILTER (cases.log_date > cases.resolution_date) AS swapped_before,
           count(*) FILTER (cases.turnaround_time IS NULL) AS missing_before,
           count(*) FILTER (fixed.turnaround_time < 0) AS negative_after,
           count(*) FILTER (fixed.log_date > fixed.resolution_date) AS swapped_after,
           count(*) FILTER (fixed.turnaround_time IS NULL) AS missing_after,
           count(fixed.turnaround_time) AS valid_after
    FROM cases JOIN ({repair_turnaround_sql("FROM cases")}) AS fixed USING (row_id)
"""
