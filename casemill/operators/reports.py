"""The five standard reports and the monthly summary.

They are written in SQL so that one definition serves both as a DataFrame function and as a view in the catalog.
``{customers}`` is a placeholder for a table with one row per ``customer_id``, and ``{complaints}`` for the complaints.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casemill.functions.measures import month_label_sql, percentage_sql
from casemill.operators.skew import join_lookup
from casemill.schema import CUSTOMER_COLUMNS, RESOLVED, UNKNOWN

# Inclusive upper bounds of the first two turnaround categories. Stored values are compared without unit conversion,
# and these defaults assume hours; pass (1, 3) to keep the labels correct for times measured in days.
TURNAROUND_LIMITS = (24, 72)

SUMMARY_COLUMNS = (
    "customer_id",
    "name",
    "number",
    "profile_id",
    "log_date",
    "complaint_source",
    "nature_of_complaint",
    "subject",
    "details_of_complaint",
    "status",
    "resolution_date",
    "turnaround_time",
    "location",
    "region",
    "updates",
    "comment",
    "reason_for_reversal_request",
)

CUSTOMER_OVERVIEW = f"""
    WITH activity AS (
        SELECT customer_id, count(*) AS logged, min(log_date) AS earliest, max(log_date) AS latest
        FROM {{complaints}}
        GROUP BY customer_id
    )
    SELECT {", ".join(CUSTOMER_COLUMNS)},
           coalesce(logged, 0) AS total_complaints, earliest AS first_complaint_date, latest AS last_complaint_date
    FROM {{customers}} LEFT JOIN activity USING (customer_id)
"""

REGIONAL_STATS = f"""
    WITH regions AS (
        SELECT region, count(*) AS total_complaints, count(DISTINCT customer_id) AS unique_customers,
               avg(turnaround_time) AS avg_turnaround_time, count_if(status = '{RESOLVED}') AS resolved_count
        FROM {{complaints}}
        WHERE region <> '{UNKNOWN}'
        GROUP BY region
    )
    SELECT *, {percentage_sql("resolved_count", "total_complaints")} AS resolution_rate
    FROM regions
    ORDER BY total_complaints DESC, region
"""

COMPLAINT_STATUS = f"""
    WITH statuses AS (
        SELECT status, count(*) AS complaint_count, avg(turnaround_time) AS avg_turnaround_time,
               min(log_date) AS oldest_complaint, max(log_date) AS newest_complaint
        FROM {{complaints}}
        GROUP BY status
    )
    SELECT status, complaint_count, {percentage_sql("complaint_count", "all_complaints")} AS percentage,
           avg_turnaround_time, oldest_complaint, newest_complaint
    FROM (SELECT *, (SELECT count(*) FROM {{complaints}}) AS all_complaints FROM statuses)
    ORDER BY complaint_count DESC, status
"""

_MONTHLY_CTES = f"""
    dated AS (
        SELECT trunc(log_date, 'month') AS month_start, customer_id, turnaround_time, nature_of_complaint, region
        FROM {{complaints}}
        WHERE log_date IS NOT NULL
    ),
    months AS (
        SELECT month_start, {month_label_sql("month_start")} AS month, count(*) AS total_complaints,
               count(DISTINCT customer_id) AS unique_customers, avg(turnaround_time) AS avg_turnaround_time
        FROM dated
        GROUP BY month_start
    )
"""

MONTHLY_SUMMARY = f"WITH {_MONTHLY_CTES} SELECT * FROM months ORDER BY month_start DESC"

# Find the most frequent values with plain counts; ``mode`` would hold every value in each group's aggregation buffer.
MONTHLY_TRENDS = f"""
    WITH {_MONTHLY_CTES},
    tallies AS (
        SELECT month_start, nature_of_complaint AS nature, region, count(*) AS logged
        FROM dated
        GROUP BY GROUPING SETS ((month_start, nature_of_complaint), (month_start, region))
    ),
    leaders AS (
        SELECT month_start,
               min_by(nature, struct(-logged, nature)) FILTER (WHERE nature IS NOT NULL) AS top_complaint_type,
               min_by(region, struct(-logged, region)) FILTER (WHERE region IS NOT NULL) AS top_region
        FROM tallies
        GROUP BY month_start
    )
    SELECT * FROM months JOIN leaders USING (month_start)
    ORDER BY month_start DESC
"""


def customer_overview(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return each customer with their complaint count and their first and last complaint dates."""
    return customers.sparkSession.sql(
        CUSTOMER_OVERVIEW, customers=customers, complaints=complaints
    )


def complaint_summary(
    customers: DataFrame,
    complaints: DataFrame,
    row_keys: Sequence[str],
    limits: tuple[int, int] = TURNAROUND_LIMITS,
) -> DataFrame:
    """Return each complaint that has a customer, with that customer's name and phone and a turnaround category."""
    customer_lookup = customers.select("customer_id", "name", "number")
    joined = join_lookup(
        complaints.drop("number"), customer_lookup, ["customer_id"], row_keys, "inner"
    )
    return joined.selectExpr(*_summary_fields(row_keys, limits))


def complaint_summary_view_sql(
    row_keys: Sequence[str],
    salt_buckets: str = "1",
    limits: tuple[int, int] = TURNAROUND_LIMITS,
) -> str:
    """Build the view SQL for ``complaint_summary``. ``salt_buckets`` is SQL for the bucket count per ``customer_id``."""
    complaint_columns = "* EXCEPT (number)"
    customer_columns = "customer_id, name, number"
    join_keys = "customer_id"
    if salt_buckets != "1":
        complaint_columns += f", pmod(hash({', '.join([*row_keys, 'log_date'])}), {salt_buckets}) AS _lane"
        customer_columns += f", explode(sequence(0, {salt_buckets} - 1)) AS _lane"
        join_keys += ", _lane"
    return f"""
        SELECT {", ".join(_summary_fields(row_keys, limits))}
        FROM (SELECT {complaint_columns} FROM {{complaints}}) JOIN (SELECT {customer_columns} FROM {{customers}}) USING ({join_keys})
    """


def regional_stats(complaints: DataFrame) -> DataFrame:
    """Return complaint and customer counts, mean turnaround and resolution rate per known region, busiest first."""
    return complaints.sparkSession.sql(REGIONAL_STATS, complaints=complaints)


def complaint_status(complaints: DataFrame) -> DataFrame:
    """Return the count, percentage, mean turnaround and date range per status, most frequent first."""
    return complaints.sparkSession.sql(COMPLAINT_STATUS, complaints=complaints)


def monthly_summary(complaints: DataFrame) -> DataFrame:
    """Return complaint and customer counts and mean turnaround per month, latest first."""
    return complaints.sparkSession.sql(MONTHLY_SUMMARY, complaints=complaints)


def monthly_trends(complaints: DataFrame) -> DataFrame:
    """Return ``monthly_summary`` with each month's top complaint type and region, breaking ties by smallest value."""
    return complaints.sparkSession.sql(MONTHLY_TRENDS, complaints=complaints)


def _summary_fields(row_keys: Sequence[str], limits: tuple[int, int]) -> list[str]:
    category = f"""
        CASE WHEN turnaround_time <= {limits[0]:d} THEN 'Within 1 day'
             WHEN turnaround_time <= {limits[1]:d} THEN 'Within 3 days'
             ELSE 'Over 3 days' END AS turnaround_category
    """
    return [*row_keys, *SUMMARY_COLUMNS, category]
