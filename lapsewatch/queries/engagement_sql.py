"""DuckDB SQL for active shipper counts."""

from lapsewatch.queries.marketplace_sql import (
    ACTIVE_DAYS,
    AS_OF,
    LOG_DAYS,
    SHIPPER_IDS,
    dates,
)

_ACTIVE_MONTHS = f"""
    SELECT DISTINCT shipper_id, date_trunc('month', post_day)::DATE AS month FROM ({ACTIVE_DAYS})"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT user_id, date_trunc('month', min(registered_at))::DATE AS cohort_month
              FROM user_info WHERE user_id IN ({SHIPPER_IDS}) GROUP BY user_id))
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(*) AS n_active, count(*) / cohort_size AS retention
    FROM members JOIN ({_ACTIVE_MONTHS}) ON shipper_id = user_id AND month >= cohort_month
    GROUP BY cohort_month, month, cohort_size"""

MONTHLY_LIFECYCLE_COUNTS = f"""
    WITH flags AS (
        SELECT as_of AS month_start, bool_or(month = as_of) AS now, bool_or(month < as_of) AS ever,
               bool_or(month = as_of - INTERVAL 1 MONTH) AS last_month
        FROM (FROM ({LOG_DAYS}) WHERE day(as_of) = 1) LEFT JOIN ({_ACTIVE_MONTHS}) ON month <= as_of
        GROUP BY as_of, shipper_id)
    SELECT month_start, count(*) FILTER (now) AS n_active,
           count(*) FILTER (now AND NOT ever) AS n_new,
           count(*) FILTER (now AND last_month) AS n_retained,
           count(*) FILTER (now AND ever AND NOT last_month) AS n_returned,
           count(*) FILTER (last_month AND NOT now) AS n_dropped,
           n_dropped / nullif(n_dropped + n_retained, 0) AS churn_rate
    FROM flags GROUP BY month_start"""

ROLLING_ACTIVE_SHIPPERS = f"""
    SELECT as_of, count(*) FILTER (days_ago < 1) AS active_1,
           count(*) FILTER (days_ago < 7) AS active_7, count(*) FILTER (days_ago < 30) AS active_30,
           count(*) FILTER (days_ago < 90) AS active_90,
           count(*) FILTER (days_ago >= 90) AS n_dormant
    FROM (SELECT as_of, as_of - max(post_day) AS days_ago
          FROM ({LOG_DAYS}) LEFT JOIN ({ACTIVE_DAYS}) ON post_day <= as_of
          GROUP BY as_of, shipper_id)
    GROUP BY as_of"""

MARKET_LULLS = f"""
    WITH daily AS (
        SELECT as_of AS day, count(shipper_id) AS n_active
        FROM ({dates("DATE '2016-06-01' - 56", AS_OF)})
        LEFT JOIN ({ACTIVE_DAYS}) ON post_day = as_of GROUP BY as_of)
    SELECT *, n_active / nullif(usual_active, 0) AS activity_ratio,
           4 * n_active < 3 * nullif(usual_active, 0) AS is_lull
    FROM (SELECT today.day, today.n_active,
                 if(count(earlier.day) >= 4, median(earlier.n_active), NULL) AS usual_active
          FROM daily AS today
          LEFT JOIN (FROM daily WHERE day >= (SELECT min(dt) FROM cargo_msgs)) AS earlier
            ON today.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
          WHERE today.day >= DATE '2016-06-01' GROUP BY ALL)"""
