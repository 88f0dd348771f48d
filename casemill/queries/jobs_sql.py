"""DuckDB reference SQL for the full pipeline and its phases."""

from casemill.queries import reports_sql
from casemill.queries.cleaning_sql import (
    CASE_COLUMNS_SQL,
    CLEAN_CASES,
    REPAIRED_CASES,
    clean_rows_sql,
    repair_turnaround_sql,
    strip_sql,
    normalize_text_sql,
)
from casemill.queries.loading_sql import (
    EXPECTED_NAMES,
    MERGE_SHEETS,
    NORMALIZE_HEADERS,
    READ_SHEET_FILES,
    SHEET_INVENTORY,
)
from casemill.schema import CALLER_DETAILS, COMPLAINT_COLUMNS

IDENTITY_KEY = "coalesce(profile_id, 'number:' || number)"
FILLED_LOG_DATE = "coalesce(log_date, DATE '2026-01-01')"

# Encode the first 128 bits of the identity key's SHA-256 hash as Crockford Base32 (five bits per character).
CUSTOMER_ID = """array_to_string(list_transform(
    regexp_extract_all('00' || unhex(sha256(identity_key)[:32])::BIT::VARCHAR, '.{5}'),
    lambda bits: '0123456789ABCDEFGHJKMNPQRSTVWXYZ'[1 + ('0b' || bits)::INT]), '')"""

_CALLER_COLUMNS_SQL = ", ".join(("number", *CALLER_DETAILS))


def link_profiles_sql(source_sql: str) -> str:
    """Build SQL that adds ``profile_id`` and ``number2`` to ``source_sql`` by matching ``number`` to client profiles."""

    def profile_lookup_sql(phone_column: str) -> str:
        return f"(SELECT min(profile_id) FROM client_profiles WHERE trim({phone_column}, ' ') = number)"

    return f"""
        SELECT *, (SELECT min(phone_number2) FROM client_profiles AS c WHERE c.profile_id = r.profile_id) AS number2
        FROM (SELECT *, least({profile_lookup_sql("phone_number")}, {profile_lookup_sql("phone_number2")}) AS profile_id FROM ({source_sql})) AS r
    """


_DEDUPLICATED_ROWS = f"""
    SELECT * FROM ({clean_rows_sql("merged")})
    QUALIFY row_number() OVER (PARTITION BY {CASE_COLUMNS_SQL} ORDER BY file_id, row_no) = 1
"""

LOAD_AND_CLEAN = f"WITH merged AS ({MERGE_SHEETS}) SELECT * EXCLUDE (repair) FROM ({repair_turnaround_sql(_DEDUPLICATED_ROWS)})"

_EXTRA_CELLS = f"""
    SELECT file_id, row_no, list(column_name ORDER BY column_name) AS names,
           list(CASE WHEN column_name IN ('number2', 'customerId', 'profileId') THEN {strip_sql("cells[column_no]")}
                     ELSE {normalize_text_sql("cells[column_no]")} END ORDER BY column_name) AS texts
    FROM ({READ_SHEET_FILES}) JOIN ({NORMALIZE_HEADERS}) USING (file_id)
    WHERE NOT clash AND column_name NOT IN {EXPECTED_NAMES} AND cells[column_no] IS NOT NULL
    GROUP BY file_id, row_no
"""

_DEDUPLICATED_WIDE_ROWS = f"""
    SELECT * EXCLUDE (names, texts), coalesce(names, []) AS extra_names, coalesce(texts, []) AS extra_values
    FROM ({clean_rows_sql("merged")}) LEFT JOIN ({_EXTRA_CELLS}) USING (file_id, row_no)
    QUALIFY row_number() OVER (PARTITION BY {CASE_COLUMNS_SQL}, names, texts ORDER BY file_id, row_no) = 1
"""

STAGE_ALL_COLUMNS = f"WITH merged AS ({MERGE_SHEETS}) SELECT * EXCLUDE (repair) FROM ({repair_turnaround_sql(_DEDUPLICATED_WIDE_ROWS)})"

_RUN_COMPLAINTS = f"""
    SELECT * REPLACE ({FILLED_LOG_DATE} AS log_date), {IDENTITY_KEY} AS identity_key
    FROM ({link_profiles_sql(LOAD_AND_CLEAN)}) WHERE number IS NOT NULL
"""

FULL_RUN_OVERVIEW = f"""
    SELECT identity_key, {CUSTOMER_ID} AS customer_id, profile_id, name, number, number2, gender, date_of_birth,
           account_type, branch, count(*) OVER customer AS total_complaints,
           min(log_date) OVER customer AS first_complaint_date, max(log_date) OVER customer AS last_complaint_date
    FROM ({_RUN_COMPLAINTS})
    WINDOW customer AS (PARTITION BY identity_key)
    QUALIFY row_number() OVER (PARTITION BY identity_key ORDER BY file_id, row_no) = 1
"""

FULL_RUN_TRENDS = reports_sql.monthly_trends_sql(
    f"SELECT *, identity_key AS customer_id FROM ({_RUN_COMPLAINTS})"
)

RUN_AUDIT = f"""
    WITH staged AS ({link_profiles_sql(LOAD_AND_CLEAN)}), counts AS (
        SELECT (SELECT count(*) FROM sheet_files) AS files,
               (SELECT count(*) FROM ({SHEET_INVENTORY}) WHERE state IN ('broken', 'empty')) AS files_rejected,
               (SELECT count(*) FROM ({MERGE_SHEETS})) AS rows_merged,
               count(*) AS rows_staged,
               count(DISTINCT ({_CALLER_COLUMNS_SQL})) AS customer_rows,
               count(DISTINCT ({_CALLER_COLUMNS_SQL})) FILTER (profile_id IS NOT NULL) AS customer_rows_with_profile,
               count(*) FILTER (number IS NULL) AS rows_without_number,
               count(DISTINCT {IDENTITY_KEY}) AS customers,
               count(number) AS complaints
        FROM staged
    )
    UNPIVOT (SELECT *, rows_merged - rows_staged AS duplicates_removed FROM counts)
    ON COLUMNS(*) INTO NAME metric VALUE total
"""

BUILD_MODEL_CUSTOMERS = link_profiles_sql(
    f"SELECT DISTINCT {_CALLER_COLUMNS_SQL} FROM ({CLEAN_CASES})"
)

BUILD_MODEL_COMPLAINTS = f"SELECT row_id, {', '.join(COMPLAINT_COLUMNS[1:])} FROM ({link_profiles_sql(REPAIRED_CASES)})"

_KEYED_CUSTOMERS = f"""
    SELECT *, {IDENTITY_KEY} AS identity_key FROM customer_records WHERE identity_key IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY identity_key)
"""

INTEGRATE_CUSTOMERS = f"""
    SELECT * EXCLUDE (record_id) REPLACE ({CUSTOMER_ID} AS customer_id, coalesce(name, 'Unknown') AS name), record_id
    FROM ({_KEYED_CUSTOMERS}) WHERE number IS NOT NULL
"""

INTEGRATE_COMPLAINTS = f"""
    WITH known AS ({_KEYED_CUSTOMERS}), keyed AS (
        SELECT *, CASE WHEN profile_id IN (SELECT identity_key FROM known) THEN profile_id ELSE 'number:' || number END
                  AS identity_key
        FROM complaint_records WHERE number IS NOT NULL
    )
    SELECT * EXCLUDE (complaint_id) REPLACE ({CUSTOMER_ID} AS customer_id, {FILLED_LOG_DATE} AS log_date), complaint_id
    FROM keyed WHERE identity_key IN (SELECT identity_key FROM known WHERE number IS NOT NULL)
"""

REPORT_SIZES = f"""
    SELECT 'vw_customer_overview' AS report, 'view' AS kind, count(*) AS row_count
        FROM ({reports_sql.CUSTOMER_OVERVIEW})
    UNION ALL SELECT 'vw_complaint_summary', 'view', count(*) FROM ({reports_sql.COMPLAINT_SUMMARY})
    UNION ALL SELECT 'vw_regional_stats', 'view', count(*) FROM ({reports_sql.REGIONAL_STATS})
    UNION ALL SELECT 'vw_complaint_status', 'view', count(*) FROM ({reports_sql.COMPLAINT_STATUS})
    UNION ALL SELECT 'vw_monthly_trends', 'view', count(*) FROM ({reports_sql.MONTHLY_TRENDS})
    UNION ALL SELECT 'mv_monthly_complaint_summary', 'table', count(*) FROM ({reports_sql.MONTHLY_SUMMARY})
"""

SLOW_BRANCHES = f"""
    SELECT branch, count(*) AS complaints, count(*) FILTER (turnaround_time > usual) AS slower_than_region
    FROM (SELECT *, avg(turnaround_time) OVER (PARTITION BY region) AS usual FROM complaint_records)
    JOIN ({reports_sql.CUSTOMERS}) USING (customer_id)
    WHERE region <> 'Unknown'
    GROUP BY branch
"""
