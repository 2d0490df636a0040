"""DuckDB SQL for active days, gaps, gap profiles and posting patterns."""

from lapsewatch.queries.marketplace_sql import (
    ACTIVE_DAYS,
    AS_OF,
    GAPS,
    POSTERS,
    SHIPPER_IDS,
    bucket_label,
    bucket_ord,
    share_milli,
)
from lapsewatch.queries.text_runs_sql import HISTORY, NEW_PROFILES, explode_items

SHIPPER_ACTIVE_DAYS = f"""
    SELECT shipper_id, post_day, count(*) AS n_rows, count(DISTINCT msg_id) AS n_msgs,
           min(dt) AS first_dt
    FROM cargo_msgs WHERE post_day IS NOT NULL AND shipper_id IN ({SHIPPER_IDS}) GROUP BY ALL"""

SHIPPER_IDLE_DAYS = f"""
    SELECT shipper_id, coalesce(n_days, 0) AS n_days, first_day, last_day, idle_days,
           {bucket_ord("idle_days")} AS idle_bucket_ord
    FROM ({SHIPPER_IDS}) LEFT JOIN ({POSTERS}) USING (shipper_id)"""

ACTIVITY_GAPS = f"SELECT *, {bucket_label('bucket_ord')} AS bucket FROM ({GAPS})"

GAP_PROFILES = f"""
    SELECT shipper_id, coalesce(bucket_ord, -1) AS bucket_ord, coalesce(n, 0) AS cnt,
           coalesce({share_milli("n", "(n_days - 1)")}, 0) AS pct_milli, last_day
    FROM ({POSTERS})
    LEFT JOIN (SELECT shipper_id, bucket_ord, count(*) AS n FROM ({GAPS}) GROUP BY ALL)
        USING (shipper_id)"""

INCREMENTAL_GAP_PROFILES = f"""
    SELECT * FROM ({GAP_PROFILES})
    JOIN (SELECT shipper_id, date_trunc('quarter', max(first_dt))::DATE AS changed_in
          FROM (SELECT shipper_id, min(dt) AS first_dt FROM cargo_msgs WHERE post_day <= {AS_OF}
                GROUP BY shipper_id, post_day)
          GROUP BY shipper_id) USING (shipper_id)"""

GAP_DISTRIBUTION_BY_USER_TYPE = f"""
    SELECT *, {share_milli("n_gaps", "sum(n_gaps) OVER (PARTITION BY user_type)")} AS pct_milli
    FROM (SELECT user_type, bucket_ord, count(*) AS n_gaps, count(DISTINCT shipper_id) AS n_users
          FROM ({GAPS})
          JOIN (SELECT DISTINCT user_id, user_type FROM user_info) ON user_id = shipper_id
          WHERE user_type IS NOT NULL GROUP BY ALL)"""

ACTIVITY_SPELLS = f"""
    WITH numbered AS (
        SELECT shipper_id, post_day,
               1 + count(*) FILTER (gap_days > 30) OVER (PARTITION BY shipper_id ORDER BY post_day)
                   AS spell_no
        FROM ({ACTIVE_DAYS}) LEFT JOIN ({GAPS}) USING (shipper_id, post_day)),
    spells AS (
        SELECT shipper_id, spell_no::INT AS spell_no, min(post_day) AS first_day,
               max(post_day) AS last_day, count(*) AS n_days
        FROM numbered GROUP BY ALL)
    SELECT *, (lead(first_day) OVER in_order - last_day - 1)::INT AS gap_after,
           gap_after IS NULL AND {AS_OF} - last_day - 1 <= 30 AS is_open
    FROM spells WINDOW in_order AS (PARTITION BY shipper_id ORDER BY spell_no)"""

SHIPPER_GAP_STATISTICS = f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY shipper_id ORDER BY gap_days) AS at_or_below,
               count(*) OVER (PARTITION BY shipper_id) AS n
        FROM ({GAPS})),
    streaks AS (
        SELECT shipper_id, count(*) AS length
        FROM (SELECT shipper_id,
                     post_day - (row_number() OVER (PARTITION BY shipper_id ORDER BY post_day))::INT
                         AS streak
              FROM ({ACTIVE_DAYS}))
        GROUP BY shipper_id, streak)
    SELECT shipper_id, count(*) AS n_gaps, avg(gap_days) AS mean_gap,
           stddev_pop(gap_days) AS sd_gap,
           min(gap_days) FILTER (2 * at_or_below >= n) AS median_gap,
           min(gap_days) FILTER (10 * at_or_below >= 9 * n) AS p90_gap,
           max(gap_days) AS max_gap, any_value(longest)::INT AS longest_streak
    FROM ranked
    JOIN (SELECT shipper_id, max(length) AS longest FROM streaks GROUP BY ALL) USING (shipper_id)
    GROUP BY shipper_id"""

RETURN_SURVIVAL_CURVE = f"""
    WITH waits AS (
        SELECT length, count(*) AS n
        FROM (SELECT gap_days AS length FROM ({GAPS}) UNION ALL SELECT idle_days FROM ({POSTERS}))
        GROUP BY length),
    steps AS (
        SELECT gap_days, (SELECT sum(n) FROM waits WHERE length >= gap_days)::BIGINT AS n_waiting,
               count(*) AS n_returned
        FROM ({GAPS}) GROUP BY gap_days)
    SELECT *, product(1 - n_returned / n_waiting) OVER (ORDER BY gap_days) AS survival FROM steps"""

PROFILE_DRIFT = f"""
    WITH counts AS (
        SELECT user_id, bucket_ord, sum(old) AS old, sum(new) AS new
        FROM (SELECT user_id, bucket_ord, cnt AS old, 0 AS new FROM ({explode_items(HISTORY)})
              UNION ALL SELECT user_id, bucket_ord, 0, cnt FROM ({explode_items(NEW_PROFILES)}))
        GROUP BY ALL),
    totals AS (
        SELECT user_id, sum(old)::BIGINT AS hist_gaps, sum(new)::BIGINT AS new_gaps
        FROM counts GROUP BY user_id HAVING hist_gaps > 0 AND new_gaps > 0)
    SELECT user_id, hist_gaps, new_gaps, sum(abs(old / hist_gaps - new / new_gaps)) / 2 AS drift,
           sum(new * bucket_ord) * hist_gaps > sum(old * bucket_ord) * new_gaps AS slower
    FROM counts JOIN totals USING (user_id) GROUP BY user_id, hist_gaps, new_gaps"""


def _gaps_per_bucket(period_expr: str) -> str:
    return f"""
        SELECT {bucket_ord("gap")} AS bucket_ord, count(*) AS n
        FROM (SELECT post_day - lag(post_day) OVER in_order - 1 AS gap
              FROM (SELECT DISTINCT shipper_id, post_day, {period_expr} AS period FROM cargo_msgs
                    WHERE shipper_id IS NOT NULL AND post_day <= {AS_OF} AND dt <= {AS_OF})
              WINDOW in_order AS (PARTITION BY shipper_id, period ORDER BY post_day))
        GROUP BY ALL"""


PERIOD_MERGE_SHORTFALL = f"""
    SELECT bucket_ord, {bucket_label("bucket_ord")} AS bucket,
           coalesce(whole.n, 0) AS rebuilt_gaps, coalesce(apart.n, 0) AS merged_gaps,
           merged_gaps / whole.n AS found_share
    FROM (SELECT range::INT AS bucket_ord FROM range(14))
    LEFT JOIN ({_gaps_per_bucket("0")}) AS whole USING (bucket_ord)
    LEFT JOIN ({_gaps_per_bucket(f"({AS_OF} - dt) // 30")}) AS apart USING (bucket_ord)"""
