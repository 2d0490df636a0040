"""DuckDB SQL for ingestion and data quality checks."""

from lapsewatch.queries.marketplace_sql import (
    AS_OF,
    CURRENT_VERSIONS,
    dates,
    share_milli,
)
from lapsewatch.queries.text_runs_sql import (
    EXPORTED_SHIPPERS,
    HISTORY,
    PARSED_CARGO_LINES,
    PARSED_USER_LINES,
    NEW_PROFILES,
    VALID_CARGO_LINES,
    VALID_USER_LINES,
    explode_items,
    parse_profiles,
    format_profile_lines,
)

LOAD_USER_LINES = f"""
    SELECT user_id, user_type, count(*) AS n_lines,
           count(*) OVER (PARTITION BY user_id) > 1 AS conflicting
    FROM ({VALID_USER_LINES}) GROUP BY user_id, user_type"""

LOAD_CARGO_LINES = (
    f"SELECT dt, user_id AS shipper_id, post_day FROM ({VALID_CARGO_LINES})"
)

DECODE_PROFILES = f"""
    SELECT user_id, last_day, bucket, bucket_ord, cnt, pct_milli FROM ({explode_items(HISTORY)})
    UNION ALL
    SELECT user_id, last_day, NULL, NULL, NULL, NULL FROM ({HISTORY}) WHERE items = ''"""

ENCODE_PROFILES = format_profile_lines(f"""
    SELECT * REPLACE (array_to_string(list_sort(string_split(items, chr(9))), chr(9)) AS items)
    FROM ({HISTORY})""")

QUARANTINE_BAD_LINES = f"""
    SELECT input_table, line, status AS reason, count(*) AS n_lines
    FROM (SELECT 'cargo_lines' AS input_table, line, status FROM ({PARSED_CARGO_LINES})
          UNION ALL
          SELECT 'user_lines', line, status FROM ({PARSED_USER_LINES})
          UNION ALL
          SELECT 'hist_profile_lines', line, status FROM ({parse_profiles("hist_profile_lines")})
          UNION ALL
          SELECT 'new_profile_lines', line, status FROM ({parse_profiles("new_profile_lines")}))
    WHERE status NOT IN ('empty', 'valid') GROUP BY ALL"""

_STORED_PROFILES = f"""
    SELECT 'hist_profile_lines' AS input_table, * FROM ({HISTORY})
    UNION ALL SELECT 'new_profile_lines', * FROM ({NEW_PROFILES})"""

PROFILE_SHARE_AUDIT = f"""
    SELECT input_table, user_id, last_day, sum(cnt)::BIGINT AS n_gaps,
           count_if(miss > 0)::INT AS n_stale, sum(pct_milli)::INT AS stored_sum_milli,
           max(miss) AS max_error_milli
    FROM (SELECT *, abs(pct_milli - {share_milli("cnt", "sum(cnt) OVER one_line")}) AS miss
          FROM ({explode_items(_STORED_PROFILES)}) WINDOW one_line AS (PARTITION BY line_no))
    GROUP BY line_no, input_table, user_id, last_day HAVING max(miss) > 0"""

PARTITION_CALENDAR = f"""
    SELECT as_of AS folder_day, count(line) AS n_lines,
           count(*) FILTER (status = 'empty') AS n_empty,
           count(*) FILTER (status NOT IN ('empty', 'valid')) AS n_bad,
           count(*) FILTER (status = 'valid' AND is_shipper) AS n_counted,
           count(*) FILTER (status = 'valid' AND NOT is_shipper) AS n_unmatched,
           count(line) = 0 AS is_missing
    FROM ({dates("DATE '2017-02-28'", AS_OF)})
    LEFT JOIN (SELECT *, user_id IN ({EXPORTED_SHIPPERS}) AS is_shipper FROM ({PARSED_CARGO_LINES}))
        ON dt = strftime(as_of, '%Y%m%d')
    GROUP BY as_of"""

LATE_ARRIVAL_REPORT = """
    SELECT dt, count(*) AS n_rows,
           count(*) FILTER (post_day = dt) AS n_on_time,
           count(*) FILTER (post_day < dt) AS n_late,
           count(*) FILTER (post_day > dt) AS n_early,
           count(*) FILTER (post_day IS NULL) AS n_undated,
           (max(dt - post_day) FILTER (post_day < dt))::INT AS max_delay_days,
           count(*) - count(DISTINCT msg_id) FILTER (dt = first_dt) AS n_redelivered
    FROM (SELECT *, min(dt) OVER (PARTITION BY msg_id) AS first_dt FROM cargo_msgs)
    GROUP BY dt"""

UNMATCHED_POSTERS = f"""
    SELECT user_id AS poster_id,
           CASE WHEN user_id IN (SELECT user_id FROM ({VALID_USER_LINES})) THEN 'other_type'
                ELSE 'unknown' END AS reason,
           count(*) AS n_lines, count(DISTINCT post_day) AS n_days, max(post_day) AS last_day
    FROM ({VALID_CARGO_LINES}) WHERE user_id NOT IN ({EXPORTED_SHIPPERS}) GROUP BY user_id"""

CURRENT_USERS = f"""
    SELECT * FROM ({CURRENT_VERSIONS})
    JOIN (SELECT user_id, count(DISTINCT user_type) AS n_types FROM user_info GROUP BY user_id)
        USING (user_id)"""
