"""Brute-force DuckDB reference SQL for the entity resolution queries."""

from casemill.queries.cleaning_sql import (
    CLEAN_CASES,
    format_phone_sql,
    token_set_score_sql,
)
from casemill.queries.reports_sql import CUSTOMERS
from casemill.schema import CALLER_DETAILS


def _connected_components_sql(links_table: str) -> str:
    """Build SQL that labels each ``member`` with the ``smallest`` member reachable through shared ``token`` values."""
    return f"""
        WITH RECURSIVE spokes AS (
            SELECT member, min(member) OVER (PARTITION BY token) AS hub FROM {links_table} WHERE token IS NOT NULL
        ), edges AS (
            SELECT member AS here, hub AS there FROM spokes UNION SELECT hub, member FROM spokes
        ), reached(member, origin) AS (
            SELECT member, member FROM {links_table}
            UNION SELECT there, origin FROM reached JOIN edges ON here = member WHERE origin < there
        )
        SELECT member, min(origin) AS smallest FROM reached GROUP BY member
    """


def _most_frequent_value_join_sql(name: str) -> str:
    excluded_values = "'', 'Unknown'" if name == "name" else "''"
    return f"""
        LEFT JOIN (
            SELECT number, first({name} ORDER BY votes DESC, latest DESC) AS {name}, count(*) AS {name}_values
            FROM (
                SELECT number, {name}, count(*) AS votes, max(row_id) AS latest
                FROM cases WHERE {name}::VARCHAR NOT IN ({excluded_values}) GROUP BY ALL)
            GROUP BY number) USING (number)
    """


BEST_CUSTOMER_RECORD = f"""
    WITH cases AS ({CLEAN_CASES})
    SELECT number, {", ".join(CALLER_DETAILS)}, case_count,
           {" + ".join(f"if({name}_values > 1, 1, 0)" for name in CALLER_DETAILS)} AS conflicts
    FROM (SELECT number, count(*) AS case_count FROM cases WHERE number IS NOT NULL GROUP BY number)
    {"".join(map(_most_frequent_value_join_sql, CALLER_DETAILS))}
"""

CUSTOMER_HISTORY = f"""
    WITH days AS (
        FROM ({CLEAN_CASES})
        WHERE number IS NOT NULL AND log_date IS NOT NULL AND account_type IS NOT NULL AND branch IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY number, log_date)
    ), changes AS (
        FROM days QUALIFY [account_type, branch] IS DISTINCT FROM
            lag([account_type, branch]) OVER (PARTITION BY number ORDER BY log_date)
    )
    SELECT number, (row_number() OVER in_time)::INT AS version, account_type, branch,
           log_date AS valid_from, lead(log_date) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY number ORDER BY log_date)
"""

_CANDIDATE_PAIRS = f"""
    WITH named AS (FROM ({CUSTOMERS}) WHERE date_of_birth > DATE '1900-01-01' AND name <> 'Unknown')
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS name_a, b.name AS name_b,
           coalesce(a.number = b.number, false) AS same_number
    FROM named AS a JOIN named AS b USING (date_of_birth, branch) WHERE a.customer_id < b.customer_id
"""

SIMILAR_CUSTOMERS = f"""
    SELECT customer_id_a, customer_id_b, score, same_number
    FROM ({token_set_score_sql(_CANDIDATE_PAIRS, "name_a", "name_b")}) WHERE score >= 80
"""

IDENTITY_CLUSTERS = f"""
    WITH links AS (
        SELECT profile_id AS member,
               unnest([{format_phone_sql("phone_number")}, {format_phone_sql("phone_number2")}]) AS token
        FROM client_profiles WHERE profile_id IS NOT NULL
    ), clusters AS ({_connected_components_sql("links")})
    SELECT member AS profile_id, smallest AS cluster_id, profile_count, phone_count
    FROM clusters JOIN (
        SELECT smallest, count(DISTINCT member) AS profile_count, count(DISTINCT token) AS phone_count
        FROM clusters JOIN links USING (member) GROUP BY smallest) USING (smallest)
"""

CONSOLIDATE_CUSTOMERS = f"""
    WITH customers AS ({CUSTOMERS}), links AS (
        SELECT customer_id AS member, unnest(['profile ' || nullif(profile_id, ''),
               'phone ' || nullif(number, ''), 'phone ' || nullif(number2, '')]) AS token
        FROM customers
        UNION ALL
        SELECT unnest([customer_id_a, customer_id_b]), 'pair ' || to_json([customer_id_a, customer_id_b])
        FROM ({SIMILAR_CUSTOMERS})
    )
    SELECT customer_id, arg_min(customer_id, record_id) OVER person AS surviving_id, count(*) OVER person AS group_size,
           coalesce(sum(logged) OVER person, 0)::BIGINT AS group_complaints
    FROM customers JOIN ({_connected_components_sql("links")}) ON member = customer_id
    LEFT JOIN (SELECT customer_id, count(*) AS logged FROM complaint_records GROUP BY ALL) USING (customer_id)
    WINDOW person AS (PARTITION BY smallest)
"""
