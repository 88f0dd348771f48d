"""DuckDB reference SQL for each streaming job's expected output once all rows have been processed."""

from casemill.queries.cleaning_sql import (
    CASE_COLUMNS_SQL,
    CLEANED_ROWS,
    REPAIRED_CASES,
    format_phone_sql,
    normalize_text_sql,
)
from casemill.queries.jobs_sql import CUSTOMER_ID, IDENTITY_KEY, link_profiles_sql

_CASE_KEY_SQL = "number, log_date, subject, details_of_complaint"

_CALLS = f"""
    FROM (SELECT row_id, entered_at, {format_phone_sql("number")} AS number FROM case_rows WHERE sheet <> 'Unresolved')
    WHERE number IS NOT NULL
"""

STAGED_CASES = f"SELECT {CASE_COLUMNS_SQL} FROM ({REPAIRED_CASES})"

LINKED_CASES = f"""
    SELECT *, {CUSTOMER_ID} AS customer_id
    FROM (SELECT row_id, number, profile_id, number2, {IDENTITY_KEY} AS identity_key FROM ({link_profiles_sql(_CALLS)}))
"""

INTAKE_WINDOWS = f"""
    SELECT window_start, complaint_source, count(*) AS entries, count(*) - count(number) AS without_number
    FROM (
        SELECT to_timestamp(900 * (floor(epoch(entered_at) / 900) - unnest([0, 1, 2, 3]))) AS window_start,
               {normalize_text_sql("complaint_source")} AS complaint_source, {format_phone_sql("number")} AS number
        FROM case_rows WHERE entered_at IS NOT NULL)
    GROUP BY ALL
"""

CASE_STATUSES = f"""
    SELECT {_CASE_KEY_SQL}, count(*) OVER (PARTITION BY {_CASE_KEY_SQL}) AS entries, row_id, status, resolution_date
    FROM ({CLEANED_ROWS}) WHERE number IS NOT NULL AND log_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_CASE_KEY_SQL} ORDER BY entered_at DESC NULLS LAST, row_id DESC) = 1
"""

OVERDUE_ALERTS = f"""
    SELECT min(row_id) AS first_row_id, number, min(entered_at) + INTERVAL 72 HOUR AS deadline,
           min(entered_at) FILTER (status = 'Resolved') AS resolved_at
    FROM ({CLEANED_ROWS}) WHERE entered_at IS NOT NULL AND number IS NOT NULL AND log_date IS NOT NULL
    GROUP BY {_CASE_KEY_SQL}
    QUALIFY deadline < max(max(entered_at)) OVER () AND (resolved_at IS NULL OR resolved_at > deadline)
"""

CONTACT_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, entered_at > lag(entered_at) OVER (PARTITION BY number ORDER BY entered_at) + INTERVAL 30 MINUTE
                  AS after_pause
        FROM ({_CALLS}) WHERE entered_at IS NOT NULL
    )
    SELECT number, min(entered_at) AS first_entry, max(entered_at) AS last_entry, count(*) AS entries
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY number ORDER BY entered_at) AS pauses FROM gaps)
    GROUP BY number, pauses
"""
