"""DuckDB SQL for outreach campaign runs, response tracking and uplift measurement."""

from datetime import timedelta

from lapsewatch.dates import weekly_dates
from lapsewatch.queries import marketplace
from lapsewatch.queries.marketplace_sql import (
    ACTIVE_DAYS,
    AS_OF,
    SHIPPER_IDS,
    dates,
    scores,
)

_OUTREACH_ACTIVE_DAYS = f"""
    SELECT * FROM ({ACTIVE_DAYS})
    JOIN (SELECT DISTINCT shipper_id, outreach_day AS as_of FROM outreach_log) USING (shipper_id)"""

OUTREACH_CASES = f"""
    SELECT entry.shipper_id, outreach_day, held_out, coalesce(channel, 'unknown') AS channel,
           risk_code, EXISTS (
               FROM cargo_msgs AS later
               WHERE later.shipper_id = entry.shipper_id
                 AND post_day - outreach_day BETWEEN 1 AND 30
           ) AS returned
    FROM outreach_log AS entry
    JOIN ({scores(_OUTREACH_ACTIVE_DAYS)}) AS score
      ON score.shipper_id = entry.shipper_id AND as_of = outreach_day
    WHERE held_out IS NOT NULL AND outreach_day <= {AS_OF} - 30 AND risk_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry.shipper_id, last_day
                               ORDER BY outreach_day, held_out, coalesce(channel, 'unknown')) = 1"""

OUTREACH_UPLIFT = f"""
    WITH cases AS ({OUTREACH_CASES})
    SELECT grain, segment, count(*) FILTER (NOT held_out) AS n_contacted,
           count(*) FILTER (held_out) AS n_held,
           count(*) FILTER (returned AND NOT held_out) AS back_contacted,
           count(*) FILTER (returned AND held_out) AS back_held,
           avg(returned::INT) FILTER (NOT held_out) - avg(returned::INT) FILTER (held_out)
               AS uplift,
           sqrt(var_pop(returned::INT) FILTER (NOT held_out) / n_contacted
                + var_pop(returned::INT) FILTER (held_out) / n_held) AS std_error
    FROM (SELECT 'channel' AS grain, channel AS segment, * FROM cases
          UNION ALL SELECT 'code', risk_code::VARCHAR, * FROM cases
          UNION ALL SELECT 'total', 'all', * FROM cases)
    GROUP BY grain, segment"""

_MESSAGES_AS_OF_RUN = f"""
    SELECT * FROM cargo_msgs JOIN ({dates(f"{AS_OF} - 84", AS_OF, 7)}) ON dt <= as_of"""

_RUNS = "".join(
    f""",
    ledger_{run_index + 1} AS MATERIALIZED (
        FROM ledger_{run_index} UNION ALL FROM candidates
        WHERE run_day = DATE '{day}' AND shipper_id NOT IN (
            SELECT shipper_id FROM ledger_{run_index} WHERE run_day > DATE '{day - timedelta(30)}'))"""
    for run_index, day in enumerate(weekly_dates(marketplace.AS_OF, 13))
)

OUTREACH_CAMPAIGN_RUN = f"""
    WITH candidates AS MATERIALIZED (
        SELECT as_of AS run_day, shipper_id, last_day, loss_milli, risk_code
        FROM ({scores(_MESSAGES_AS_OF_RUN)}) AS score
        WHERE risk_code IS NOT NULL AND shipper_id IN ({SHIPPER_IDS})
          AND NOT EXISTS (FROM lost_users
                          WHERE user_id = shipper_id AND (lost_on IS NULL OR lost_on <= as_of))
          AND NOT EXISTS (FROM outreach_log AS entry
                          WHERE entry.shipper_id = score.shipper_id AND dt <= as_of
                            AND as_of - outreach_day BETWEEN 0 AND 29)),
    ledger_0 AS (FROM candidates LIMIT 0){_RUNS}
    SELECT *, (count(*) OVER (PARTITION BY shipper_id, last_day ORDER BY run_day))::INT AS attempt
    FROM ledger_13"""

STREAM_OUTREACH_RESPONSES = f"""
    WITH contacts AS (
        SELECT *,
               lead(outreach_day) OVER (PARTITION BY shipper_id ORDER BY outreach_day) AS next_day
        FROM (SELECT DISTINCT shipper_id, outreach_day FROM outreach_log
              WHERE NOT held_out AND outreach_day <= {AS_OF})),
    answers AS (
        SELECT shipper_id, outreach_day, next_day, min(post_day) FILTER (
            post_day - outreach_day BETWEEN 1 AND 30 AND (next_day IS NULL OR post_day <= next_day)
        ) AS answered_on
        FROM contacts LEFT JOIN ({ACTIVE_DAYS}) USING (shipper_id) GROUP BY ALL)
    SELECT shipper_id, outreach_day,
           CASE WHEN answered_on IS NOT NULL THEN 'answered'
                WHEN next_day - outreach_day <= 30 THEN 'superseded'
                WHEN outreach_day <= {AS_OF} - 30 THEN 'expired' ELSE 'open' END AS status,
           answered_on
    FROM answers"""
