"""DuckDB SQL equivalents of the upkeep queries."""

from casemill.queries.cleaning_sql import CLEAN_CASES, REPAIRED_CASES
from casemill.queries.jobs_sql import FILLED_LOG_DATE, IDENTITY_KEY
from casemill.queries.quality_sql import CLIENT_PHONES

_STORED_ROWS = """
    SELECT 'customers' AS table_name, record_id AS source_id, * FROM customer_records
    UNION ALL BY NAME SELECT 'complaints' AS table_name, complaint_id AS source_id, * FROM complaint_records
"""

SYNC_PROFILE_IDS = f"""
    SELECT table_name, source_id, coalesce(listed, profile_id) AS profile_id,
           listed IS NOT NULL AND listed IS DISTINCT FROM profile_id AS changed
    FROM (
        SELECT *, (SELECT min(profile_id) FROM ({CLIENT_PHONES}) WHERE phone = trim(number, ' ')) AS listed
        FROM ({_STORED_ROWS}))
"""

SYNC_SECOND_NUMBERS = f"""
    SELECT table_name, source_id, synced AS number2, synced IS DISTINCT FROM stored AS changed
    FROM (
        SELECT table_name, source_id, number2 AS stored,
               CASE WHEN count(c.profile_id) > 0 THEN min(phone_number2) ELSE number2 END AS synced
        FROM ({_STORED_ROWS}) AS r LEFT JOIN client_profiles AS c ON c.profile_id = r.profile_id
        GROUP BY table_name, source_id, number2)
"""

REPAIR_NULLS = f"""
    SELECT table_name, source_id, filled AS name, CASE WHEN table_name = 'complaints' THEN {FILLED_LOG_DATE} END AS log_date,
           customer_id AS stored_customer_id,
           CASE WHEN table_name = 'customers' AND customer_id IS NULL THEN 'ULID_' || md5(unhex(sha256(
               json_object('record_id', record_id, 'number', number, 'name', filled)::VARCHAR))) END AS new_customer_id
    FROM (
        SELECT *, CASE WHEN table_name = 'customers' THEN coalesce(name, 'Unknown') END AS filled FROM ({_STORED_ROWS}))
    WHERE number IS NOT NULL
"""

_NULL_CHECKS = " UNION ALL ".join(
    f"SELECT 'not_null', '{table}s', '{column}', count(*) - count({column}) FROM {table}_records"
    for table, required_column in (("customer", "name"), ("complaint", "log_date"))
    for column in ("customer_id", "number", required_column)
)

CONSTRAINT_VIOLATIONS = f"""
    SELECT 'primary_key' AS check_name, 'customers' AS table_name, 'customer_id' AS column_name,
           count(customer_id) - count(DISTINCT customer_id) AS violations
    FROM customer_records
    UNION ALL SELECT 'foreign_key', 'complaints', 'customer_id', count(customer_id)
              FROM complaint_records ANTI JOIN customer_records USING (customer_id)
    UNION ALL {_NULL_CHECKS}
"""

RELINK_ORPHAN_COMPLAINTS = """
    SELECT complaint_id, k.customer_id, k.number,
           CASE WHEN k.customer_id IS NULL THEN 'missing_id' ELSE 'unknown_id' END AS reason,
           count(DISTINCT c.customer_id) AS candidates,
           CASE WHEN candidates = 1 THEN max(c.customer_id) END AS new_customer_id
    FROM (FROM complaint_records ANTI JOIN customer_records USING (customer_id)) AS k
    LEFT JOIN customer_records AS c ON c.number = k.number
    GROUP BY complaint_id, k.customer_id, k.number
"""

# Inserted customers have null IDs here, because DuckDB lacks the hash function that generates them.
UPSERTED_CUSTOMERS_WITHOUT_NEW_IDS = f"""
    WITH source AS (
        FROM ({CLEAN_CASES}) WHERE number IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY number)
    ), merged AS (
        SELECT record_id, number, customer_id,
               CASE WHEN record_id IS NULL OR s.name <> 'Unknown' THEN s.name ELSE c.name END AS name,
               coalesce(s.gender, c.gender) AS gender, coalesce(s.date_of_birth, c.date_of_birth) AS date_of_birth,
               coalesce(s.account_type, c.account_type) AS account_type, coalesce(s.branch, c.branch) AS branch,
               (c.name, c.gender, c.date_of_birth, c.account_type, c.branch) AS stored
        FROM customer_records AS c FULL JOIN source AS s USING (number)
    )
    SELECT * EXCLUDE (stored),
           CASE WHEN record_id IS NULL THEN 'inserted'
                WHEN stored IS DISTINCT FROM (name, gender, date_of_birth, account_type, branch) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM merged
"""

MERGE_COMPLAINTS = f"""
    WITH source AS (
        FROM ({REPAIRED_CASES}) WHERE number IS NOT NULL AND log_date IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY number, log_date, subject, details_of_complaint)
    )
    SELECT complaint_id, row_id,
           CASE WHEN complaint_id IS NULL THEN 'inserted' WHEN row_id IS NULL THEN 'kept' ELSE 'matched' END AS action,
           coalesce(k.number, s.number) AS number, coalesce(k.log_date, s.log_date) AS log_date,
           if(row_id IS NULL, k.status, s.status) AS status,
           if(row_id IS NULL, k.resolution_date, s.resolution_date) AS resolution_date,
           if(row_id IS NULL, k.turnaround_time, s.turnaround_time) AS turnaround_time
    FROM complaint_records AS k FULL JOIN source AS s
        ON s.number = k.number AND s.log_date = k.log_date AND s.subject IS NOT DISTINCT FROM k.subject
        AND s.details_of_complaint IS NOT DISTINCT FROM k.details_of_complaint
"""

# An inserted customer's phone number serves as a placeholder ID here, and new IDs are omitted from the result.
UPDATED_CUSTOMERS_WITHOUT_NEW_IDS = f"""
    WITH linked AS MATERIALIZED (
        SELECT record_id, u.customer_id AS stored_customer_id, coalesce(u.name, 'Unknown') AS name, u.number, number2,
               coalesce(u.customer_id, 'row:' || record_id, 'phone:' || u.number) AS id,
               coalesce((SELECT min(profile_id) FROM ({CLIENT_PHONES}) WHERE phone = trim(u.number, ' ')), profile_id)
                   AS profile_id
        FROM ({UPSERTED_CUSTOMERS_WITHOUT_NEW_IDS}) AS u LEFT JOIN customer_records USING (record_id)
        WHERE u.number IS NOT NULL
    ), customers AS (
        SELECT *, first(id) OVER (PARTITION BY identity_key ORDER BY record_id NULLS LAST, number) AS survivor
        FROM (SELECT *, {IDENTITY_KEY} AS identity_key FROM linked
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id NULLS LAST, number) = 1)
    ), sole_owners AS (
        SELECT linked.number, min(survivor) AS owner FROM linked JOIN customers USING (id)
        GROUP BY linked.number HAVING count(DISTINCT survivor) = 1
    ), complaints AS (
        SELECT coalesce(survivor, owner) AS id, action, m.status, coalesce(m.log_date, DATE '2026-01-01') AS log_date
        FROM ({MERGE_COMPLAINTS}) AS m LEFT JOIN complaint_records AS k USING (complaint_id)
        LEFT JOIN customers ON customers.id = k.customer_id LEFT JOIN sole_owners ON sole_owners.number = m.number
        WHERE m.number IS NOT NULL
    ), second_phones AS (
        SELECT profile_id AS listed, min(phone_number2) AS second FROM client_profiles GROUP BY profile_id
    )
    SELECT identity_key, record_id, stored_customer_id, profile_id, name, number,
           if(listed IS NULL, number2, second) AS number2, count(action) AS total_complaints,
           count(*) FILTER (action = 'inserted') AS inserted_complaints,
           count(*) FILTER (status = 'Resolved') AS resolved_complaints, max(log_date) AS last_complaint_date
    FROM customers LEFT JOIN complaints USING (id) LEFT JOIN second_phones ON listed = profile_id
    WHERE id = survivor
    GROUP BY ALL
"""
