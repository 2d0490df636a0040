"""DuckDB SQL for the current scores and their variants."""

from lapsewatch.queries.marketplace_sql import (
    AS_OF,
    CURRENT_SCORES,
    GAPS,
    POSTERS,
    SHIPPER_IDS,
    bucket_ord,
    scores,
)
from lapsewatch.queries.text_runs_sql import (
    HISTORY,
    NEW_PROFILES,
    merged,
    compute_profile_scores,
)

LOSS_SCORES = f"SELECT * EXCLUDE (as_of) FROM ({CURRENT_SCORES})"

RISK_LIST_EXCLUDING_LOST = f"""
    SELECT shipper_id, last_day, idle_days, loss_milli, risk_code FROM ({CURRENT_SCORES})
    WHERE risk_code IS NOT NULL AND shipper_id IN ({SHIPPER_IDS})
      AND shipper_id NOT IN (SELECT user_id FROM lost_users)"""

LOST_REGISTER_UPDATE = f"""
    WITH register AS (SELECT user_id, max(lost_on) AS entered_on FROM lost_users GROUP BY user_id),
    judged AS (SELECT shipper_id AS user_id FROM ({CURRENT_SCORES}) WHERE risk_code = 0),
    came_back AS (
        SELECT DISTINCT shipper_id FROM register JOIN cargo_msgs ON shipper_id = user_id
        WHERE post_day > entered_on AND post_day <= {AS_OF})
    SELECT user_id,
           CASE WHEN register.user_id IS NULL THEN 'added'
                WHEN came_back.shipper_id IS NULL THEN 'kept'
                WHEN judged.user_id IS NOT NULL THEN 'renewed' ELSE 'removed' END AS outcome,
           CASE outcome WHEN 'kept' THEN entered_on WHEN 'removed' THEN NULL
                ELSE {AS_OF} END AS lost_on
    FROM register FULL JOIN judged USING (user_id)
    LEFT JOIN came_back ON shipper_id = user_id"""

LOSS_SCORES_UNBUCKETED = f"""
    SELECT shipper_id, count(*) AS n_gaps, idle_days,
           count(*) FILTER (gap_days < idle_days) AS n_shorter, n_shorter / n_gaps AS loss
    FROM ({GAPS}) JOIN ({POSTERS}) USING (shipper_id) GROUP BY shipper_id, idle_days"""

LOSS_SCORES_SMOOTHED = f"""
    WITH pooled AS (SELECT bucket_ord, count(*) AS n FROM ({GAPS}) GROUP BY bucket_ord),
    own AS (
        SELECT shipper_id, idle_days, count(gap_days) AS n_gaps,
               count(*) FILTER (bucket_ord >= {bucket_ord("idle_days")}) AS n_tail
        FROM ({POSTERS}) LEFT JOIN ({GAPS}) USING (shipper_id) GROUP BY shipper_id, idle_days),
    with_prior AS (
        SELECT *, (SELECT sum(if(bucket_ord >= {bucket_ord("idle_days")}, n, 0)) / sum(n)
                   FROM pooled) AS prior_tail
        FROM own)
    SELECT *, 1 - (n_tail + 5 * prior_tail) / (n_gaps + 5) AS loss FROM with_prior"""

_CORRECTED_SCORES = compute_profile_scores(
    merged(NEW_PROFILES, HISTORY), "DATE '2017-02-27'"
)
_LEGACY_SCORES = compute_profile_scores(
    merged(NEW_PROFILES, HISTORY, compat=True), "DATE '2017-02-27'", compat=True
)

COMPAT_LABEL_DIFF = f"""
    SELECT user_id, idle_days, corrected.loss_milli, corrected.risk_code,
           older.loss_milli AS compat_loss_milli, older.risk_code AS compat_risk_code
    FROM ({_CORRECTED_SCORES}) AS corrected FULL JOIN ({_LEGACY_SCORES}) AS older USING (user_id, idle_days)
    WHERE corrected.risk_code IS DISTINCT FROM older.risk_code"""

_ORDER_DAYS = """
    SELECT o_custkey AS user_id, o_orderdate::DATE AS post_day, DATE '2001-08-02' AS as_of
    FROM orders"""

ORDERS_RISK_LABELS = f"""
    SELECT user_id, c_mktsegment AS segment, last_day, idle_days, loss_milli, risk_code
    FROM ({scores(_ORDER_DAYS, "user_id")}) JOIN customer ON c_custkey = user_id
    WHERE loss_milli >= 700"""

_EVENT_DAYS = """
    SELECT user_id, event_type, ts::DATE AS post_day, DATE '2024-01-31' AS as_of
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL"""

EVENT_TYPE_LOSS_SCORES = f"""
    SELECT * EXCLUDE (as_of) FROM ({scores(_EVENT_DAYS, "user_id, event_type")})"""
