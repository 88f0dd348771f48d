"""DuckDB reference SQL for the analytics queries."""

from casemill.queries.cleaning_sql import format_phone_sql
from casemill.queries.reports_sql import CUSTOMERS

_MONTH = "date_trunc('month', log_date)::DATE"
_RESOLVED = "count(*) FILTER (status = 'Resolved')"
_REPORT_DATE = "DATE '2025-01-01'"

CALLER_HISTORY = f"""
    SELECT caller AS number,
           (row_number() OVER (PARTITION BY caller ORDER BY log_date DESC NULLS LAST, complaint_id DESC))::INT AS place,
           count(*) OVER (PARTITION BY caller) AS total_complaints,
           complaint_id, customer_id, log_date, nature_of_complaint, status
    FROM (SELECT DISTINCT {format_phone_sql("number")} AS caller FROM case_rows WHERE sheet = 'Unresolved')
    JOIN complaint_records AS k ON caller = k.number OR caller = k.number2
    QUALIFY place <= 3
"""

REGIONAL_DASHBOARD = f"""
    SELECT grouping(region, month_start, complaint_source)::INT AS level, region, month_start, complaint_source,
           count(*) AS total_complaints, count(DISTINCT customer_id) AS unique_customers,
           {_RESOLVED} AS resolved_count, avg(turnaround_time) AS avg_turnaround_time
    FROM (SELECT *, {_MONTH} AS month_start FROM complaint_records)
    GROUP BY CUBE (region, month_start, complaint_source) HAVING count(*) > 0
"""

COMPLAINT_TYPE_TRENDS = f"""
    WITH months AS (
        SELECT nature_of_complaint, {_MONTH} AS month_start, count(*) AS total_complaints
        FROM complaint_records WHERE log_date IS NOT NULL GROUP BY ALL
    )
    SELECT m.*, coalesce(p.total_complaints, 0) AS previous_month, coalesce(y.total_complaints, 0) AS previous_year,
           m.total_complaints / p.total_complaints - 1 AS growth,
           m.total_complaints / sum(m.total_complaints) OVER (PARTITION BY m.month_start) AS share
    FROM months AS m
    LEFT JOIN months AS p ON p.nature_of_complaint IS NOT DISTINCT FROM m.nature_of_complaint
        AND p.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN months AS y ON y.nature_of_complaint IS NOT DISTINCT FROM m.nature_of_complaint
        AND y.month_start = m.month_start - INTERVAL 12 MONTH
"""

COMPLAINT_SPIKES = """
    WITH days AS (
        SELECT nature_of_complaint, log_date, count(*) AS logged FROM complaint_records
        WHERE nature_of_complaint IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL
    ), baselines AS (
        SELECT d.*, coalesce(sum(b.logged), 0) AS plain, coalesce(sum(b.logged * b.logged), 0) AS squares
        FROM days AS d LEFT JOIN days AS b
            ON b.nature_of_complaint = d.nature_of_complaint AND b.log_date BETWEEN d.log_date - 28 AND d.log_date - 1
        GROUP BY ALL
    )
    SELECT nature_of_complaint, log_date, logged AS total_complaints, plain / 28 AS baseline_mean,
           sqrt(28 * squares - plain * plain) / 28 AS baseline_deviation
    FROM baselines
    WHERE logged >= 2 AND 28 * logged - plain > 3 * sqrt(28 * squares - plain * plain)
      AND log_date >= (SELECT min(log_date) + 28 FROM complaint_records)
"""

REVERSAL_REASONS = f"""
    SELECT date_trunc('quarter', log_date)::DATE AS quarter_start, reason_for_reversal_request AS reason,
           count(*) AS requests, {_RESOLVED} AS resolved_count, count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT customer_id) FILTER (asked > 1) AS repeat_customers,
           avg(turnaround_time) AS avg_turnaround_time
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS asked
        FROM complaint_records WHERE reason_for_reversal_request <> '')
    GROUP BY ALL
"""

BRANCH_STATS = f"""
    SELECT branch, account_type, count(DISTINCT c.customer_id) AS customers,
           count(DISTINCT k.customer_id) AS complainants, count(complaint_id) AS total_complaints,
           {_RESOLVED} AS resolved_count, avg(turnaround_time) AS avg_turnaround_time
    FROM ({CUSTOMERS}) AS c LEFT JOIN complaint_records AS k ON k.customer_id = c.customer_id
    GROUP BY ALL
"""

COMPLAINTS_BY_DEMOGRAPHIC = f"""
    WITH aged AS (
        SELECT *, (strftime(log_date, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT) // 10000 AS age,
               CASE WHEN age IS NULL OR date_of_birth > log_date OR age > 110 THEN 'Unknown' WHEN age < 25 THEN '0-24'
                    WHEN age < 40 THEN '25-39' WHEN age < 60 THEN '40-59' ELSE '60-110' END AS age_band
        FROM complaint_records JOIN ({CUSTOMERS}) USING (customer_id)
    )
    SELECT gender, age_band, nature_of_complaint, count(*) AS total_complaints,
           count(DISTINCT customer_id) AS unique_customers,
           count(*) / sum(count(*)) OVER (PARTITION BY gender, age_band) AS share
    FROM aged GROUP BY gender, age_band, nature_of_complaint
"""

TOP_COMPLAINANTS = f"""
    SELECT region, (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, customer_id))::INT AS place,
           customer_id, name, count(*) AS total_complaints, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
    FROM complaint_records LEFT JOIN ({CUSTOMERS}) USING (customer_id)
    WHERE customer_id IS NOT NULL AND region <> 'Unknown'
    GROUP BY region, customer_id, name QUALIFY place <= 10
"""

CUSTOMER_COHORTS = f"""
    WITH visits AS (
        SELECT customer_id, {_MONTH} AS visited, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
        FROM complaint_records WHERE customer_id IS NOT NULL AND log_date IS NOT NULL
    )
    SELECT cohort_month, date_diff('month', cohort_month, visited)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS return_rate
    FROM visits
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size
"""

REPEAT_COMPLAINTS = """
    SELECT complaint_id, customer_id,
           count(*) OVER (series ORDER BY log_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW)
               - row_number() OVER (PARTITION BY customer_id, nature_of_complaint, log_date ORDER BY complaint_id DESC)
               AS earlier_count,
           lag(complaint_id) OVER in_time AS previous_id, (log_date - lag(log_date) OVER in_time)::INT AS gap_days,
           coalesce(lag(status) OVER in_time = 'Resolved' AND lag(resolution_date) OVER in_time <= log_date, false)
               AS after_resolution
    FROM complaint_records WHERE customer_id IS NOT NULL AND nature_of_complaint IS NOT NULL AND log_date IS NOT NULL
    WINDOW series AS (PARTITION BY customer_id, nature_of_complaint),
           in_time AS (PARTITION BY customer_id, nature_of_complaint ORDER BY log_date, complaint_id)
    QUALIFY gap_days <= 30
"""

DAILY_BACKLOG = """
    WITH events AS (
        SELECT region, log_date AS event_date, 1 AS change FROM complaint_records WHERE log_date IS NOT NULL
        UNION ALL
        SELECT region, greatest(log_date, resolution_date), -1 FROM complaint_records
        WHERE log_date IS NOT NULL AND resolution_date IS NOT NULL
    )
    SELECT region, event_date, count(*) FILTER (change > 0) AS opened, count(*) FILTER (change < 0) AS closed,
           (sum(sum(change)) OVER (PARTITION BY region ORDER BY event_date))::BIGINT AS backlog
    FROM events GROUP BY region, event_date
"""

BACKLOG_AGEING = f"""
    SELECT assign, status, count(*) AS open_count, count(*) FILTER (age BETWEEN 0 AND 3) AS days_0_3,
           count(*) FILTER (age BETWEEN 4 AND 30) AS days_4_30, count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_90,
           count(*) FILTER (age > 90) AS days_over_90, count(*) FILTER (age IS NULL OR age < 0) AS undated,
           max(age) FILTER (age >= 0) AS oldest_days
    FROM (SELECT *, {_REPORT_DATE} - log_date AS age FROM complaint_records WHERE status IS DISTINCT FROM 'Resolved')
    GROUP BY ALL
"""

RESOLUTION_CURVE = f"""
    WITH observed AS (
        SELECT nature_of_complaint, resolution_date <= {_REPORT_DATE} AS is_resolved,
               (if(is_resolved, resolution_date, {_REPORT_DATE}) - log_date)::INT AS duration_days
        FROM complaint_records
        WHERE log_date <= {_REPORT_DATE} AND (resolution_date IS NULL OR resolution_date >= log_date)
    ), steps AS (
        SELECT nature_of_complaint, duration_days,
               (SELECT count(*) FROM observed AS o WHERE o.duration_days >= s.duration_days
                AND o.nature_of_complaint IS NOT DISTINCT FROM s.nature_of_complaint) AS at_risk,
               count(*) AS resolved_count
        FROM observed AS s WHERE is_resolved GROUP BY nature_of_complaint, duration_days
    )
    SELECT *, product(1 - resolved_count / at_risk) OVER (PARTITION BY nature_of_complaint ORDER BY duration_days)
              AS still_open
    FROM steps
"""

REP_PERFORMANCE = f"""
    SELECT month_start, name_of_cc_rep, count(*) AS handled, {_RESOLVED} AS resolved_count,
           list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
           list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days,
           (rank() OVER (PARTITION BY month_start ORDER BY resolved_count DESC))::INT AS place
    FROM (
        SELECT *, {_MONTH} AS month_start,
               CASE WHEN status = 'Resolved' AND turnaround_time >= 0 THEN turnaround_time END AS days
        FROM complaint_records WHERE name_of_cc_rep IS NOT NULL AND log_date IS NOT NULL)
    GROUP BY month_start, name_of_cc_rep
"""
