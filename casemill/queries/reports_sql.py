"""DuckDB reference SQL for the standard reports."""

CUSTOMERS = """
    SELECT * FROM customer_records WHERE customer_id IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY customer_id)
"""


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"floor(10000 * {numerator} / {denominator} + 0.5) / 100"


def monthly_trends_sql(complaints_sql: str) -> str:
    def most_frequent_sql(column: str) -> str:
        return f"""(SELECT {column} FROM dated AS same WHERE same.month_start = dated.month_start
                    AND {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""

    return f"""
        WITH dated AS (
            SELECT *, date_trunc('month', log_date)::DATE AS month_start FROM ({complaints_sql}) WHERE log_date IS NOT NULL
        )
        SELECT month_start, rpad(monthname(month_start), 9, ' ') || strftime(month_start, ' %Y') AS month,
               count(*) AS total_complaints, count(DISTINCT customer_id) AS unique_customers,
               avg(turnaround_time) AS avg_turnaround_time,
               {most_frequent_sql("nature_of_complaint")} AS top_complaint_type, {most_frequent_sql("region")} AS top_region
        FROM dated GROUP BY month_start ORDER BY month_start DESC
    """


CUSTOMER_OVERVIEW = f"""
    SELECT c.* EXCLUDE (record_id), count(complaint_id) AS total_complaints,
           min(log_date) AS first_complaint_date, max(log_date) AS last_complaint_date
    FROM ({CUSTOMERS}) AS c LEFT JOIN complaint_records USING (customer_id)
    GROUP BY ALL
"""

COMPLAINT_SUMMARY = f"""
    SELECT complaint_id, customer_id, name, c.number, k.profile_id, log_date, complaint_source, nature_of_complaint,
           subject, details_of_complaint, status, resolution_date, turnaround_time, location, region, updates, comment,
           reason_for_reversal_request,
           CASE WHEN turnaround_time IS NULL OR turnaround_time > 72 THEN 'Over 3 days'
                WHEN turnaround_time > 24 THEN 'Within 3 days' ELSE 'Within 1 day' END AS turnaround_category
    FROM complaint_records AS k JOIN ({CUSTOMERS}) AS c USING (customer_id)
"""

REGIONAL_STATS = f"""
    SELECT region, count(*) AS total_complaints, count(DISTINCT customer_id) AS unique_customers,
           avg(turnaround_time) AS avg_turnaround_time, count(*) FILTER (status = 'Resolved') AS resolved_count,
           {_percentage_sql("resolved_count", "total_complaints")} AS resolution_rate
    FROM complaint_records WHERE region <> 'Unknown'
    GROUP BY region ORDER BY total_complaints DESC, region
"""

COMPLAINT_STATUS = f"""
    SELECT status, count(*) AS complaint_count, {_percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS percentage,
           avg(turnaround_time) AS avg_turnaround_time,
           min(log_date) AS oldest_complaint, max(log_date) AS newest_complaint
    FROM complaint_records
    GROUP BY status ORDER BY complaint_count DESC, status NULLS FIRST
"""

MONTHLY_TRENDS = monthly_trends_sql("FROM complaint_records")

MONTHLY_SUMMARY = (
    f"SELECT * EXCLUDE (top_complaint_type, top_region) FROM ({MONTHLY_TRENDS})"
)
