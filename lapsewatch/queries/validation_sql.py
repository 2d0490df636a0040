"""DuckDB SQL for backtesting historical scores."""

from lapsewatch.queries.marketplace_sql import (
    ACTIVE_DAYS,
    AS_OF,
    BACKTEST_CUTOFF,
    scores,
    scores_on,
)


def _with_lapse_label(scores_query: str) -> str:
    return f"""
        SELECT *, NOT EXISTS (
            SELECT 1 FROM cargo_msgs AS later
            WHERE later.shipper_id = cases.shipper_id AND post_day BETWEEN as_of + 1 AND as_of + 90
        ) AS lapsed
        FROM ({scores_query}) AS cases"""


_BACKTEST_CASES = _with_lapse_label(scores_on(f"SELECT {BACKTEST_CUTOFF} AS as_of"))

RISK_BACKTEST = f"""
    SELECT *, n_lapsed / nullif(sum(n_lapsed) OVER (), 0) AS lapsed_share
    FROM (SELECT coalesce(risk_code, -1) AS risk_code, count(*) AS n_cases,
                 count(*) FILTER (lapsed) AS n_lapsed, avg(lapsed::INT) AS lapse_rate,
                 avg(loss_milli) / 1000 AS mean_loss
          FROM ({_BACKTEST_CASES}) GROUP BY ALL)"""

LOSS_THRESHOLD_SWEEP = f"""
    WITH cases AS ({_BACKTEST_CASES}),
    flagged AS (
        SELECT threshold::INT AS threshold_milli, count(shipper_id) AS n_flagged,
               count(*) FILTER (lapsed) AS n_hit,
               (SELECT count(*) FROM cases WHERE lapsed) - n_hit AS n_missed
        FROM range(0, 1001, 10) AS thresholds(threshold)
        LEFT JOIN cases ON loss_milli >= threshold GROUP BY threshold)
    SELECT *, n_hit / nullif(n_flagged, 0) AS precision_rate,
           n_hit / nullif(n_hit + n_missed, 0) AS recall_rate
    FROM flagged"""

# Isotonic regression via the max-min formula: the fit at x is the maximum over low <= x of the
# minimum over high >= x of the lapse rate on the interval [low, high].
LOSS_CALIBRATION_FIT = f"""
    WITH points AS (
        SELECT loss_milli, count(*) AS n_cases, count(*) FILTER (lapsed) AS n_lapsed
        FROM ({_BACKTEST_CASES}) GROUP BY loss_milli),
    stretches AS (
        SELECT low.loss_milli AS low, high.loss_milli,
               sum(high.n_lapsed) OVER stretch / sum(high.n_cases) OVER stretch AS rate
        FROM points AS low JOIN points AS high ON high.loss_milli >= low.loss_milli
        WINDOW stretch AS (PARTITION BY low.loss_milli ORDER BY high.loss_milli)),
    least_rates AS (
        SELECT loss_milli, min(rate) OVER (PARTITION BY low ORDER BY loss_milli DESC) AS rate
        FROM stretches)
    SELECT loss_milli, n_cases, n_lapsed, max(rate) AS p_lapse
    FROM points JOIN least_rates USING (loss_milli) GROUP BY ALL"""

_MONTH_ENDS = """
    SELECT last_day(month)::DATE AS as_of
    FROM generate_series(DATE '2016-07-01', DATE '2017-01-01', INTERVAL 1 MONTH) AS months(month)"""

# AUC via the Mann-Whitney rank-sum formula, using the average rank for tied scores.
LOSS_AUC_BY_CUTOFF = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER by_loss + count(*) OVER by_loss) / 2 AS loss_rank,
               (rank() OVER by_idle + count(*) OVER by_idle) / 2 AS idle_rank
        FROM ({_with_lapse_label(scores_on(_MONTH_ENDS))})
        WINDOW by_loss AS (PARTITION BY as_of ORDER BY loss_milli),
               by_idle AS (PARTITION BY as_of ORDER BY idle_days))
    SELECT as_of AS cutoff, count(*) AS n_cases, count(*) FILTER (lapsed) AS n_lapsed,
           (avg(loss_rank) FILTER (lapsed) - (n_lapsed + 1) / 2) / nullif(n_cases - n_lapsed, 0)
               AS loss_auc,
           (avg(idle_rank) FILTER (lapsed) - (n_lapsed + 1) / 2) / nullif(n_cases - n_lapsed, 0)
               AS idle_auc
    FROM ranked GROUP BY as_of"""

_WINDOWS = "SELECT unnest([30, 60, 90, 180, 270]) AS window_days"
_WINDOWED_DAYS = f"""
    SELECT *, {BACKTEST_CUTOFF} AS as_of
    FROM ({ACTIVE_DAYS}) JOIN ({_WINDOWS}) ON post_day > {BACKTEST_CUTOFF} - window_days"""

WINDOW_LENGTH_COMPARISON = f"""
    SELECT window_days, count(shipper_id) AS n_scored, count(*) FILTER (lapsed) AS n_lapsed,
           count(risk_code) AS n_flagged, count(risk_code) FILTER (lapsed) AS n_hit,
           avg((loss_milli / 1000 - lapsed::INT) ** 2) AS brier
    FROM ({_WINDOWS})
    LEFT JOIN ({_with_lapse_label(scores(_WINDOWED_DAYS, "shipper_id, window_days"))}) USING (window_days)
    GROUP BY window_days"""

# Score each user daily for 100 days from each active day. Risk codes do not change after that.
_IDLE_DAY_SCORES = scores(f"""
    SELECT * FROM ({ACTIVE_DAYS})
    JOIN (SELECT DISTINCT shipper_id, post_day + unnest(range(100))::INT AS as_of
          FROM ({ACTIVE_DAYS})) USING (shipper_id)""")

RETURN_RATES_BY_CODE = f"""
    WITH onsets AS (
        SELECT shipper_id, risk_code, min(as_of) AS reached_on FROM ({_IDLE_DAY_SCORES})
        WHERE risk_code IS NOT NULL GROUP BY shipper_id, last_day, risk_code
        HAVING reached_on BETWEEN DATE '2016-06-01' AND {BACKTEST_CUTOFF}),
    waits AS (
        SELECT risk_code, min(post_day - reached_on) FILTER (post_day > reached_on) AS wait
        FROM onsets JOIN ({ACTIVE_DAYS}) USING (shipper_id)
        GROUP BY shipper_id, reached_on, risk_code)
    SELECT risk_code, count(*) AS n_silences,
           count(*) FILTER (wait <= 7) / count(*) AS back_within_7,
           count(*) FILTER (wait <= 30) / count(*) AS back_within_30,
           count(*) FILTER (wait <= 90) / count(*) AS back_within_90
    FROM waits GROUP BY risk_code"""

LOST_ENTRY_LEAD_TIMES = f"""
    WITH register AS (
        SELECT user_id AS shipper_id,
               coalesce(max(lost_on) FILTER (lost_on <= {AS_OF}), min(lost_on)) AS lost_on
        FROM lost_users GROUP BY user_id),
    silences AS (
        SELECT shipper_id, lost_on, max(post_day) FILTER (post_day <= lost_on) AS last_day,
               CASE WHEN lost_on IS NULL THEN 'undated' WHEN lost_on > {AS_OF} THEN 'future'
                    WHEN (lost_on >= (SELECT min(dt) FROM cargo_msgs)) IS NOT TRUE THEN 'before_log'
               END AS obstacle
        FROM register LEFT JOIN ({ACTIVE_DAYS}) USING (shipper_id) GROUP BY shipper_id, lost_on),
    scored AS (
        SELECT shipper_id, arg_max_null(risk_code, as_of) AS risk_code,
               min(as_of) FILTER (loss_milli >= 700) AS flagged_since,
               if(flagged_since IS NULL, 'not_flagged', 'flagged') AS verdict
        FROM silences JOIN ({_IDLE_DAY_SCORES}) USING (shipper_id, last_day)
        WHERE obstacle IS NULL AND as_of <= lost_on GROUP BY shipper_id)
    SELECT shipper_id AS user_id, lost_on, coalesce(obstacle, verdict, 'unscored') AS status,
           risk_code, flagged_since, (lost_on - flagged_since)::INT AS lead_days
    FROM silences LEFT JOIN scored USING (shipper_id)"""
