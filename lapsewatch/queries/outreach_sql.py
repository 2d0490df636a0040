"""DuckDB SQL for the outreach reports."""

from lapsewatch.queries.marketplace_sql import (
    AS_OF,
    CURRENT_SCORES,
    CURRENT_VERSIONS,
    POSTERS,
)

_REGIONAL_SCORES = f"""
    SELECT shipper_id, loss_milli, risk_code, coalesce(province, 'unknown') AS province,
           coalesce(city_code, 'unknown') AS city_code
    FROM ({CURRENT_SCORES}) LEFT JOIN ({CURRENT_VERSIONS}) ON user_id = shipper_id"""

_FREIGHT = f"""
    SELECT shipper_id, sum(price)::BIGINT AS freight_cents
    FROM (SELECT shipper_id, coalesce(max(freight_cents), 0) AS price FROM cargo_msgs
          WHERE post_day <= {AS_OF} GROUP BY shipper_id, msg_id)
    GROUP BY shipper_id"""

RISK_ROLLUP_BY_REGION = f"""
    WITH scored AS ({_REGIONAL_SCORES})
    SELECT grain, province, city_code, count(*) AS n_scored,
           count(*) FILTER (risk_code = 0) AS n_code0, count(*) FILTER (risk_code = 1) AS n_code1,
           count(*) FILTER (risk_code = 2) AS n_code2, avg(loss_milli) AS mean_loss_milli
    FROM (SELECT 'city' AS grain, province, city_code, loss_milli, risk_code FROM scored
          UNION ALL SELECT 'province', province, 'all', loss_milli, risk_code FROM scored
          UNION ALL SELECT 'total', 'all', 'all', loss_milli, risk_code FROM scored)
    GROUP BY ALL"""

TOP_AT_RISK_BY_PROVINCE = f"""
    SELECT province, (row_number() OVER by_value)::INT AS call_order, shipper_id, freight_cents,
           loss_milli, risk_code
    FROM ({_REGIONAL_SCORES}) JOIN ({_FREIGHT}) USING (shipper_id)
    WHERE risk_code IS NOT NULL
    WINDOW by_value AS (PARTITION BY province ORDER BY freight_cents DESC, shipper_id)
    QUALIFY call_order <= 20"""

LANE_RISK_EXPOSURE = f"""
    SELECT from_city, to_city, count(*) AS n_msgs, count(DISTINCT shipper_id) AS n_shippers,
           count(risk_code) AS at_risk_msgs,
           count(DISTINCT shipper_id) FILTER (risk_code IS NOT NULL) AS at_risk_shippers,
           at_risk_msgs / n_msgs AS at_risk_share
    FROM (SELECT DISTINCT msg_id, shipper_id, from_city, to_city FROM cargo_msgs
          WHERE post_day <= {AS_OF}
            AND shipper_id IS NOT NULL AND from_city IS NOT NULL AND to_city IS NOT NULL)
    LEFT JOIN ({CURRENT_SCORES}) USING (shipper_id)
    GROUP BY from_city, to_city"""


def _quintile(column: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER ())::INT"


RECENCY_FREQUENCY_SEGMENTS = f"""
    SELECT shipper_id, last_day, n_days, freight_cents, {_quintile("last_day")} AS recency_grade,
           {_quintile("n_days")} AS frequency_grade, {_quintile("freight_cents")} AS value_grade
    FROM ({POSTERS}) JOIN ({_FREIGHT}) USING (shipper_id)"""

LINKED_ACCOUNT_IDLE_DAYS = f"""
    WITH RECURSIVE spokes AS (
        SELECT user_id, min(user_id) OVER (PARTITION BY phone_key) AS hub
        FROM user_info WHERE phone_key <> ''
        UNION
        SELECT user_id, min(user_id) OVER (PARTITION BY device_key)
        FROM user_info WHERE device_key <> ''),
    links(a, b) AS MATERIALIZED (FROM spokes UNION SELECT hub, user_id FROM spokes),
    reached(user_id, origin) AS (
        SELECT user_id, user_id FROM user_info
        WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b)
    SELECT user_id, group_id, count(*) OVER members AS group_size, idle_days,
           min(idle_days) OVER members AS group_idle_days
    FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
    LEFT JOIN ({POSTERS}) ON shipper_id = user_id
    WINDOW members AS (PARTITION BY group_id)"""
