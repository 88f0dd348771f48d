"""DuckDB reference SQL for the data quality queries."""

from casemill.queries.cleaning_sql import (
    CASE_COLUMNS_SQL,
    CLEANED_ROWS,
    CLOSEST_REGIONS,
    FORMAT_PHONES,
    REGION_SCORES,
    format_phone_sql,
    repair_turnaround_sql,
    strip_sql,
    normalize_text_sql,
)
from casemill.schema import CASE_COLUMNS

_UNPIVOT_CELLS = f"""unnest({list(CASE_COLUMNS)}) AS column_name,
             unnest([{", ".join(f"{name}::VARCHAR" for name in CASE_COLUMNS)}]) AS cell"""

COLUMN_PROFILE = f"""
    SELECT sheet, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER ({strip_sql("cell")} = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
           max(length(cell))::INT AS max_length
    FROM (SELECT sheet, {_UNPIVOT_CELLS} FROM case_rows) GROUP BY ALL
"""

SHEET_QUALITY_SCORECARD = f"""
    SELECT sheet, count(*) AS row_count, avg(phone) AS phone_rate, avg(place) AS region_rate, avg(named) AS name_rate,
           avg(dated) AS log_date_rate, avg(timed) AS turnaround_rate,
           avg(phone * place * named * dated * timed) AS complete_rate
    FROM (
        SELECT sheet, (number IS NOT NULL)::INT AS phone, (region <> 'Unknown')::INT AS place,
               (name <> 'Unknown')::INT AS named, (log_date IS NOT NULL)::INT AS dated,
               coalesce(turnaround_time >= 0, false)::INT AS timed
        FROM ({repair_turnaround_sql(CLEANED_ROWS)}))
    GROUP BY sheet
"""

DUPLICATE_CASES = f"""
    SELECT min(row_id) AS kept_row_id, max(row_id) AS last_row_id, count(*) AS copies,
           count(DISTINCT sheet) AS sheet_count, count(DISTINCT form) AS raw_forms
    FROM ({CLEANED_ROWS}) JOIN (SELECT row_id, [{CASE_COLUMNS_SQL}] AS form FROM case_rows) USING (row_id)
    WHERE sheet <> 'Unresolved'
    GROUP BY {CASE_COLUMNS_SQL} HAVING copies > 1
"""

CLEANING_AUDIT_TRAIL = f"""
    SELECT row_id, column_name, typed.cell AS old_value, final.cell AS new_value
    FROM (SELECT row_id, {_UNPIVOT_CELLS} FROM case_rows) AS typed
    JOIN (SELECT row_id, {_UNPIVOT_CELLS} FROM ({repair_turnaround_sql(CLEANED_ROWS)})) AS final USING (row_id, column_name)
    WHERE old_value IS DISTINCT FROM new_value
"""

REJECTED_CASES = f"""
    WITH judged AS (
        SELECT row_id, sheet, raw_number,
               min(row_id) OVER (PARTITION BY sheet = 'Unresolved', {CASE_COLUMNS_SQL}) AS first_copy,
               CASE WHEN sheet = 'Unresolved' THEN 'excluded_sheet' WHEN row_id > first_copy THEN 'duplicate'
                    WHEN NOT regexp_matches(coalesce(raw_number, ''), '[0-9]') THEN 'no_phone'
                    WHEN number IS NULL THEN 'bad_phone' END AS reason
        FROM ({CLEANED_ROWS}) JOIN (SELECT row_id, number AS raw_number FROM case_rows) USING (row_id)
    )
    SELECT row_id, sheet, raw_number, reason, CASE WHEN reason = 'duplicate' THEN first_copy END AS kept_row_id
    FROM judged WHERE reason IS NOT NULL
"""

RECONCILE_UNRESOLVED = f"""
    WITH entries AS ({CLEANED_ROWS})
    SELECT u.row_id,
           CASE WHEN u.number IS NULL OR u.log_date IS NULL THEN 'unmatchable' WHEN count(m.row_id) = 0 THEN 'missing'
                WHEN bool_or(m.status = 'Resolved') THEN 'resolved' ELSE 'open' END AS state,
           count(m.row_id) AS monthly_rows, max(m.row_id) AS last_row_id
    FROM entries AS u
    LEFT JOIN (FROM entries WHERE sheet <> 'Unresolved') AS m
        ON m.number = u.number AND m.log_date = u.log_date AND m.subject IS NOT DISTINCT FROM u.subject
        AND m.details_of_complaint IS NOT DISTINCT FROM u.details_of_complaint
    WHERE u.sheet = 'Unresolved'
    GROUP BY u.row_id, u.number, u.log_date
"""

DOUBTFUL_REGION_SPELLINGS = f"""
    SELECT spelling, CASE WHEN score < 80 THEN 'unmatched' ELSE 'ambiguous' END AS problem, score,
           list(official_name ORDER BY list_position) AS best_names, row_count
    FROM (FROM ({REGION_SCORES}) QUALIFY score = max(score) OVER (PARTITION BY spelling))
    JOIN (SELECT {normalize_text_sql("region")} AS spelling, count(*) AS row_count FROM case_rows GROUP BY ALL) USING (spelling)
    GROUP BY spelling, score, row_count HAVING score < 80 OR count(*) > 1
"""

REGION_RULE_ACCURACY = f"""
    WITH reviewed AS (FROM region_reviews JOIN ({CLOSEST_REGIONS}) USING (row_id) WHERE confirmed_region IS NOT NULL)
    SELECT *, correct / nullif(matched, 0) AS match_precision, correct / nullif(reviews, 0) AS accuracy
    FROM (
        SELECT threshold::INT AS threshold, (SELECT count(*) FROM reviewed) AS reviews,
               (SELECT count(*) FROM reviewed WHERE score >= threshold) AS matched,
               (SELECT count(*) FROM reviewed WHERE score >= threshold AND closest = confirmed_region) AS correct
        FROM range(50, 101, 5) AS levels(threshold))
"""

TURNAROUND_AGREEMENT = f"""
    SELECT assign, count(*) AS cases, count(*) FILTER (typed = days) AS agreeing,
           count(*) FILTER (days > 0 AND typed <> days AND typed BETWEEN 24 * days - 23 AND 24 * days + 23) AS in_hours,
           count(*) FILTER (days < 0) AS dates_reversed,
           avg(typed) AS avg_turnaround_time, avg(abs(days)) AS avg_days_between_dates
    FROM (SELECT assign, turnaround_time AS typed, resolution_date - log_date AS days FROM ({repair_turnaround_sql(CLEANED_ROWS)}))
    WHERE typed IS NOT NULL AND days IS NOT NULL
    GROUP BY assign
"""

PROFILE_MATCH_STATS = f"""
    WITH clients AS (FROM client_profiles WHERE profile_id IS NOT NULL), outcomes AS (
        SELECT *, CASE WHEN number IS NULL THEN 'no_number'
                       WHEN number IN (SELECT trim(phone_number, ' ') FROM clients) THEN 'first_phone'
                       WHEN number IN (SELECT trim(phone_number2, ' ') FROM clients) THEN 'second_phone'
                       WHEN number IN (SELECT {format_phone_sql("phone_number")} FROM clients)
                         OR number IN (SELECT {format_phone_sql("phone_number2")} FROM clients) THEN 'after_formatting'
                       ELSE 'unmatched' END AS outcome
        FROM (SELECT sheet, {format_phone_sql("number")} AS number FROM case_rows)
    )
    SELECT sheet, outcome, count(*) AS row_count, count(DISTINCT number) AS distinct_numbers,
           count(*) / sum(count(*)) OVER (PARTITION BY sheet) AS share
    FROM outcomes GROUP BY sheet, outcome
"""

CLIENT_PHONES = """
    SELECT * FROM (
        SELECT profile_id, trim(unnest([phone_number, phone_number2]), ' ') AS phone FROM client_profiles)
    WHERE profile_id IS NOT NULL AND phone <> ''
"""

SHARED_CLIENT_PHONES = f"""
    SELECT phone, count(DISTINCT profile_id) AS profile_count, min(profile_id) AS chosen_profile_id,
           (SELECT count(*) FROM ({FORMAT_PHONES}) WHERE number = phone) AS case_count
    FROM ({CLIENT_PHONES}) GROUP BY phone HAVING profile_count > 1
"""

FREQUENT_CALLERS = f"""
    SELECT number, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM ({FORMAT_PHONES}) WHERE number IS NOT NULL
    GROUP BY number QUALIFY 1000 * approx_rows >= total_rows
"""
