"""DuckDB SQL for the results of the streaming jobs after all input has been processed."""

from lapsewatch.queries.marketplace_sql import ACTIVE_DAYS, AS_OF, scores
from lapsewatch.queries.scores_sql import LOSS_SCORES
from lapsewatch.queries.text_runs_sql import (
    EXPORTED_SHIPPERS,
    HISTORY,
    NEW_PROFILES,
    VALID_CARGO_LINES,
    merged,
    format_profile_lines,
)

STREAM_CARGO_LINE_INGEST = f"""
    SELECT DISTINCT user_id, post_day FROM ({VALID_CARGO_LINES})
    WHERE user_id IN ({EXPORTED_SHIPPERS})"""

STREAM_PROFILE_UPDATES = format_profile_lines(merged(NEW_PROFILES, HISTORY), "n_lines")

_ON_TIME_MESSAGES = "SELECT * FROM cargo_msgs WHERE shipper_id IS NOT NULL AND dt - post_day BETWEEN 0 AND 7"

STREAM_DAILY_ACTIVITY = f"""
    SELECT post_day, count(*) AS n_rows, count(DISTINCT msg_id) AS n_msgs,
           count(DISTINCT shipper_id) AS n_shippers
    FROM ({_ON_TIME_MESSAGES}) GROUP BY post_day"""

STREAM_LOSS_SCORES = LOSS_SCORES

STREAM_IDLE_ALERTS = f"""
    SELECT shipper_id, post_day AS last_day, post_day + 91 AS alert_day,
           lead(post_day) OVER (PARTITION BY shipper_id ORDER BY post_day) AS returned_on
    FROM ({ACTIVE_DAYS})
    QUALIFY alert_day <= {AS_OF} AND (returned_on IS NULL OR returned_on >= alert_day)"""

STREAM_LOST_USER_RETURNS = f"""
    SELECT user_id, lost_on, min(post_day) AS returned_on, count(DISTINCT post_day) AS n_days,
           min(dt) AS noticed_on
    FROM (SELECT user_id, max(lost_on) AS lost_on FROM lost_users GROUP BY user_id)
    JOIN cargo_msgs ON shipper_id = user_id AND post_day > lost_on AND post_day <= {AS_OF}
    GROUP BY user_id, lost_on"""

_DAILY_ACTIVITY_SNAPSHOTS = f"""
    SELECT shipper_id, post_day,
           unnest(generate_series(min(dt), last_dt, INTERVAL 1 DAY))::DATE AS as_of
    FROM (SELECT *, (SELECT max(dt) FROM cargo_msgs) AS last_dt FROM ({_ON_TIME_MESSAGES}))
    GROUP BY shipper_id, post_day, last_dt"""

STREAM_LIVE_RISK_ALERTS = f"""
    SELECT shipper_id,
           (row_number() OVER (PARTITION BY shipper_id ORDER BY changed_on))::INT AS change_no,
           * EXCLUDE (shipper_id)
    FROM (SELECT shipper_id, as_of AS changed_on,
                 lag(risk_code) OVER (PARTITION BY shipper_id ORDER BY as_of) AS old_code,
                 risk_code AS new_code, loss_milli
          FROM ({scores(_DAILY_ACTIVITY_SNAPSHOTS)})
          QUALIFY old_code IS DISTINCT FROM new_code)"""
