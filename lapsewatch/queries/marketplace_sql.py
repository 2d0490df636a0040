"""Shared DuckDB SQL fragments. They follow the definitions directly and are not optimized."""

AS_OF = "DATE '2017-05-28'"
BACKTEST_CUTOFF = "DATE '2017-02-27'"


def dates(start: str, end: str, step_days: int = 1) -> str:
    """Return SQL for an inclusive date series with one ``as_of`` row per date."""
    series = f"generate_series({start}, {end}, INTERVAL {step_days} DAY)"
    return f"SELECT day::DATE AS as_of FROM {series} AS series(day)"


def bucket_ord(gap: str) -> str:
    """Return SQL that maps a gap or idle time to its bucket ordinal."""
    return f"""CASE WHEN {gap} < 0 THEN -1 WHEN {gap} <= 10 THEN {gap} WHEN {gap} <= 15 THEN 11
                    WHEN {gap} <= 30 THEN 12 WHEN {gap} > 30 THEN 13 END::INT"""


def bucket_label(ordinal: str) -> str:
    """Return SQL that maps a bucket ordinal to its label."""
    return f"""CASE {ordinal} WHEN 11 THEN '[11,15]' WHEN 12 THEN '[16,30]' WHEN 13 THEN '[31,)'
                    ELSE ({ordinal})::VARCHAR END"""


def share_milli(count: str, total: str, compat: bool = False) -> str:
    """Return SQL for a share in thousandths, rounded half-up.

    Uses exact integer arithmetic, or float arithmetic when ``compat`` is set.
    """
    if compat:
        return f"floor(({count} / {total})::FLOAT::DOUBLE * 1000 + 0.5)::INT"
    return f"((2000 * {count} + {total}) // (2 * {total}))::INT"


def with_loss_and_code(tails_sql: str, compat: bool = False) -> str:
    """Add ``loss_milli`` and ``risk_code`` to a query with ``idle_days`` and ``tail_milli``."""
    return f"""
        SELECT *,
               CASE WHEN tail_milli = 1000 AND idle_days >= 90 THEN 1000
                    ELSE 1000 - tail_milli END AS loss_milli,
               CASE WHEN loss_milli > 900 THEN 0 WHEN loss_milli >= 800 THEN 1
                    WHEN loss_milli {">" if compat else ">="} 700 THEN 2 END AS risk_code
        FROM ({tails_sql})"""


def scores(days_sql: str, keys: str = "shipper_id") -> str:
    """Return SQL that scores rows of ``keys``, ``as_of`` and ``post_day``, ignoring duplicates."""
    return with_loss_and_code(f"""
        WITH gaps AS (
            SELECT {keys}, as_of, max(post_day) OVER subject AS last_day,
                   post_day - lag(post_day) OVER (subject ORDER BY post_day) - 1 AS gap
            FROM (SELECT DISTINCT {keys}, as_of, post_day FROM ({days_sql}) WHERE post_day <= as_of)
            WINDOW subject AS (PARTITION BY {keys}, as_of)),
        counts AS (
            SELECT {keys}, as_of, last_day, (as_of - last_day - 1)::INT AS idle_days,
                   {bucket_ord("gap")} AS bucket_ord, count(*) AS cnt
            FROM gaps WHERE gap IS NOT NULL GROUP BY ALL),
        shares AS (
            SELECT *, {share_milli("cnt", f"sum(cnt) OVER (PARTITION BY {keys}, as_of)")} AS pct
            FROM counts)
        SELECT {keys}, as_of, last_day, idle_days,
               sum(if(bucket_ord >= {bucket_ord("idle_days")}, pct, 0))::INT AS tail_milli
        FROM shares GROUP BY ALL""")


ACTIVE_DAYS = f"""
    SELECT DISTINCT shipper_id, post_day FROM cargo_msgs
    WHERE shipper_id IS NOT NULL AND post_day <= {AS_OF}"""

POSTERS = f"""
    SELECT shipper_id, count(*) AS n_days, min(post_day) AS first_day, max(post_day) AS last_day,
           ({AS_OF} - max(post_day) - 1)::INT AS idle_days
    FROM ({ACTIVE_DAYS}) GROUP BY shipper_id"""

GAPS = f"""
    SELECT *, {bucket_ord("gap_days")} AS bucket_ord
    FROM (SELECT *, lag(post_day) OVER (PARTITION BY shipper_id ORDER BY post_day) AS prev_day,
                 (post_day - prev_day - 1)::INT AS gap_days
          FROM ({ACTIVE_DAYS}))
    WHERE prev_day IS NOT NULL"""

LOG_DAYS = dates("DATE '2016-06-01'", AS_OF)


def scores_on(as_of_dates: str) -> str:
    """Return SQL that recomputes every poster's score on each of the given dates."""
    return scores(
        f"SELECT * FROM ({ACTIVE_DAYS}) JOIN ({as_of_dates}) ON post_day <= as_of"
    )


CURRENT_SCORES = scores_on(f"SELECT {AS_OF} AS as_of")

SHIPPER_IDS = (
    "SELECT DISTINCT user_id AS shipper_id FROM user_info WHERE user_type = '2'"
)

CURRENT_VERSIONS = """
    SELECT user_id, user_type, province, city_code FROM user_info
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC NULLS LAST, user_type DESC NULLS LAST,
                 province DESC NULLS LAST, city_code DESC NULLS LAST) = 1"""
