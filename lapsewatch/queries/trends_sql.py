"""DuckDB SQL for risk trends. Scores are fully recomputed for each date."""

from lapsewatch.queries.activity_sql import GAP_PROFILES
from lapsewatch.queries.marketplace_sql import (
    AS_OF,
    CURRENT_SCORES,
    LOG_DAYS,
    bucket_ord,
    dates,
    scores,
    scores_on,
    with_loss_and_code,
)

LOSS_SCORE_HISTORY = f"""
    SELECT as_of, shipper_id, idle_days, loss_milli, risk_code
    FROM ({scores_on(dates("DATE '2016-06-05'", AS_OF, step_days=7))})"""

RISK_CODE_PERIODS = f"""
    SELECT shipper_id, min(as_of) AS valid_from, max(as_of) AS valid_to, risk_code,
           max(as_of) = {AS_OF} AS is_current
    FROM (SELECT *, as_of - (row_number() OVER same_code)::INT AS run
          FROM ({scores_on(LOG_DAYS)}) WHERE risk_code IS NOT NULL
          WINDOW same_code AS (PARTITION BY shipper_id, risk_code ORDER BY as_of))
    GROUP BY shipper_id, risk_code, run"""

RISK_CODE_TRANSITIONS = f"""
    WITH weeks AS ({LOSS_SCORE_HISTORY})
    SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_code) AS move_share
    FROM (SELECT coalesce(earlier.risk_code, -1) AS from_code,
                 coalesce(later.risk_code, -1) AS to_code,
                 count(*) AS n_moves, count(DISTINCT later.shipper_id) AS n_shippers
          FROM weeks AS earlier
          JOIN weeks AS later
              ON later.shipper_id = earlier.shipper_id AND later.as_of = earlier.as_of + 7
          GROUP BY ALL)"""


def _scores_for_run(as_of: str) -> str:
    ingestion_filter = f"dt <= {as_of} AND shipper_id IS NOT NULL"
    return scores(
        f"SELECT *, {as_of} AS as_of FROM cargo_msgs WHERE {ingestion_filter}"
    )


RISK_CHANGE_FEED = f"""
    SELECT shipper_id, earlier.risk_code AS old_code, later.risk_code AS new_code,
           CASE WHEN old_code IS NULL THEN 'entered' WHEN new_code IS NULL THEN 'cleared'
                WHEN new_code < old_code THEN 'worse' ELSE 'better' END AS change_kind,
           later.loss_milli
    FROM ({_scores_for_run("DATE '2017-05-21'")}) AS earlier
    FULL JOIN ({_scores_for_run(AS_OF)}) AS later USING (shipper_id)
    WHERE old_code IS DISTINCT FROM new_code"""

# Scores do not change after 90 idle days, so a 100-day horizon is sufficient.
_FUTURE_TAILS = f"""
    SELECT shipper_id, last_day, as_of, as_of - last_day - 1 AS idle_days,
           sum(if(bucket_ord >= {bucket_ord("as_of - last_day - 1")}, pct_milli, 0)) AS tail_milli
    FROM ({GAP_PROFILES}) JOIN ({dates(AS_OF, f"{AS_OF} + 100")}) ON as_of >= last_day
    WHERE cnt > 0 GROUP BY shipper_id, last_day, as_of"""

RISK_ONSET_DATES = f"""
    SELECT shipper_id, last_day, min(as_of) FILTER (loss_milli >= 700) AS code2_on,
           min(as_of) FILTER (loss_milli >= 800) AS code1_on,
           min(as_of) FILTER (loss_milli > 900) AS code0_on
    FROM ({with_loss_and_code(_FUTURE_TAILS)}) GROUP BY shipper_id, last_day"""

RISK_STATE_FORECAST = f"""
    WITH RECURSIVE states AS (SELECT unnest([-1, 0, 1, 2]) AS code),
    seen AS MATERIALIZED ({RISK_CODE_TRANSITIONS}),
    moves AS MATERIALIZED (
        SELECT source, target,
               if(source IN (SELECT from_code FROM seen), coalesce(move_share, 0),
                  (source = target)::INT) AS share
        FROM (SELECT code AS source, unnest([-1, 0, 1, 2]) AS target FROM states)
        LEFT JOIN seen ON from_code = source AND to_code = target),
    today AS MATERIALIZED (
        SELECT code, count(shipper_id)::DOUBLE AS holders
        FROM states LEFT JOIN ({CURRENT_SCORES}) ON code = coalesce(risk_code, -1) GROUP BY code),
    forecast(weeks_ahead, risk_code, expected_shippers) AS (
        SELECT 0, code, holders FROM today
        UNION ALL
        SELECT weeks_ahead + 1, target, sum(expected_shippers * share)
        FROM forecast JOIN moves ON source = risk_code WHERE weeks_ahead < 13 GROUP BY ALL)
    SELECT * FROM forecast"""
