"""DuckDB SQL for the text formats and for the results of the build, update and score jobs."""

from lapsewatch.queries.marketplace_sql import (
    AS_OF,
    bucket_label,
    bucket_ord,
    share_milli,
    with_loss_and_code,
)

_BUCKET_LABEL_PATTERN = r"([0-9]|10|\[11,15\]|\[16,30\]|\[31,\))"
_ITEM_PATTERN = (
    rf"\({_BUCKET_LABEL_PATTERN},([1-9][0-9]{{0,8}}),(0\.[0-9]{{3}}|1\.000)\)"
)


def _parse_day(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001' THEN
               try_cast({expr}[1:4] || '-' || {expr}[5:6] || '-' || {expr}[7:8] AS DATE) END"""


PARSED_CARGO_LINES = f"""
    SELECT dt, line, f[4] AS user_id, {_parse_day("f[14]")} AS post_day,
           CASE WHEN line = '' THEN 'empty' WHEN len(f) < 14 THEN 'short'
                WHEN user_id = '' THEN 'no_id' WHEN post_day IS NULL THEN 'bad_day'
                ELSE 'valid' END AS status
    FROM (SELECT *, string_split(line, '#') AS f FROM cargo_lines)"""

PARSED_USER_LINES = """
    SELECT line, f[1] AS user_id, f[5] AS user_type,
           CASE WHEN line = '' THEN 'empty' WHEN len(f) < 5 THEN 'short'
                WHEN user_id = '' THEN 'no_id' ELSE 'valid' END AS status
    FROM (SELECT *, string_split(line, '#') AS f FROM user_lines)"""

VALID_CARGO_LINES = f"SELECT * FROM ({PARSED_CARGO_LINES}) WHERE status = 'valid'"
VALID_USER_LINES = f"SELECT * FROM ({PARSED_USER_LINES}) WHERE status = 'valid'"
EXPORTED_SHIPPERS = f"SELECT user_id FROM ({VALID_USER_LINES}) WHERE user_type = '2'"


def parse_profiles(table: str) -> str:
    """Return SQL that parses each line of a profile table into fields and a ``status``."""
    return rf"""
        SELECT line, f[1] AS user_id, f[2] AS items, {_parse_day("f[3]")} AS last_day,
               regexp_extract_all(f[2], '{_ITEM_PATTERN}', 1) AS labels,
               CASE WHEN line = '' THEN 'empty' WHEN len(f) < 3 THEN 'short'
                    WHEN user_id = '' THEN 'no_id' WHEN last_day IS NULL THEN 'bad_day'
                    WHEN NOT regexp_full_match(items, '({_ITEM_PATTERN}(\t{_ITEM_PATTERN})*)?')
                         OR list_unique(labels) < len(labels) THEN 'bad_items'
                    ELSE 'valid' END AS status
        FROM (SELECT *, string_split(line, '#') AS f FROM {table})"""


def select_valid_profiles(table: str) -> str:
    """Return SQL that selects the parsed fields of valid profile lines."""
    return f"SELECT user_id, items, last_day FROM ({parse_profiles(table)}) WHERE status = 'valid'"


HISTORY = select_valid_profiles("hist_profile_lines")
NEW_PROFILES = select_valid_profiles("new_profile_lines")


def explode_items(profiles: str) -> str:
    """Return SQL that explodes items into rows, with ``line_no`` to distinguish duplicate lines."""
    return rf"""
        SELECT * EXCLUDE (item), regexp_extract(item, '^\((.*),\d+,[^,]+$', 1) AS bucket,
               CASE bucket WHEN '[11,15]' THEN 11 WHEN '[16,30]' THEN 12 WHEN '[31,)' THEN 13
                    ELSE try_cast(bucket AS INT) END AS bucket_ord,
               string_split(item, ',')[-2]::BIGINT AS cnt,
               (item[-6:-2]::DECIMAL(9, 3) * 1000)::INT AS pct_milli
        FROM (SELECT *, unnest(string_split(items, chr(9))) AS item
              FROM (SELECT *, row_number() OVER () AS line_no
                    FROM ({profiles}) WHERE items <> ''))"""


def _encode_items(counts: str, compat: bool) -> str:
    """Return SQL that encodes ``user_id``, ``bucket``, ``cnt`` rows as ``items`` per user."""
    share = share_milli("cnt", "sum(cnt) OVER (PARTITION BY user_id)", compat)
    return f"""
        SELECT user_id, string_agg(printf('(%s,%d,%.3f)', bucket, cnt::BIGINT, pct / 1000),
                                   chr(9) ORDER BY bucket) AS items
        FROM (SELECT *, {share} AS pct FROM ({counts})) GROUP BY user_id"""


def _build_profiles(folders: str = "true", compat: bool = False) -> str:
    count_expr = "if(bucket = '[11,15]', 1, count(*))" if compat else "count(*)"
    counts = f"""SELECT user_id, {bucket_label(bucket_ord("gap"))} AS bucket, {count_expr} AS cnt
                 FROM gaps WHERE gap IS NOT NULL GROUP BY user_id, bucket"""
    return f"""
        WITH days AS (
            SELECT DISTINCT user_id, post_day FROM ({VALID_CARGO_LINES})
            WHERE {folders} AND user_id IN ({EXPORTED_SHIPPERS})),
        gaps AS (
            SELECT *,
                   post_day - lag(post_day) OVER (PARTITION BY user_id ORDER BY post_day) - 1 AS gap
            FROM days)
        SELECT user_id, coalesce(items, '') AS items, last_day
        FROM (SELECT user_id, max(post_day) AS last_day FROM days GROUP BY user_id)
        LEFT JOIN ({_encode_items(counts, compat)}) USING (user_id)"""


def _partition_filter(first_day: str, last_day: str) -> str:
    return f"{_parse_day('dt')} BETWEEN DATE '{first_day}' AND DATE '{last_day}'"


def _union_all(*queries: str) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def merged(new: str, history: str, compat: bool = False) -> str:
    """Return SQL that merges new and historical profiles into one profile per user."""
    legacy_filter = (
        "in_history OR user_id NOT IN (SELECT user_id FROM lines WHERE is_history)"
    )
    counts = f"""
        SELECT * FROM (SELECT user_id, bucket, sum(cnt) AS cnt, bool_or(is_history) AS in_history
                       FROM ({explode_items("FROM lines")}) GROUP BY ALL)
        WHERE {legacy_filter if compat else "true"}"""
    return f"""
        WITH lines AS MATERIALIZED (
            SELECT *, false AS is_history FROM ({new}) UNION ALL SELECT *, true FROM ({history}))
        SELECT user_id, if(n_lines = 1, only_items, coalesce(items, '')) AS items, last_day, n_lines
        FROM (SELECT user_id, count(*) AS n_lines, min(items) AS only_items,
                     max(last_day) AS last_day
              FROM lines GROUP BY user_id)
        LEFT JOIN ({_encode_items(counts, compat)}) USING (user_id)"""


def compute_profile_scores(profiles: str, as_of: str, compat: bool = False) -> str:
    """Return SQL that scores each profile with at least one item."""
    idle_bucket = bucket_ord(f"{as_of} - last_day - 1")
    in_tail = (
        f"bucket >= {bucket_label(idle_bucket)}"
        if compat
        else f"bucket_ord >= {idle_bucket}"
    )
    tail_shares = f"""
        SELECT user_id, last_day, ({as_of} - last_day - 1)::INT AS idle_days,
               sum(if({in_tail}, pct_milli, 0))::INT AS tail_milli
        FROM ({explode_items(profiles)}) GROUP BY line_no, user_id, last_day"""
    return with_loss_and_code(tail_shares, compat)


def format_profile_lines(profiles: str, *extra_columns: str) -> str:
    """Return SQL that serializes each profile into a ``line`` column."""
    line = "concat_ws('#', user_id, items, strftime(last_day, '%Y%m%d')) AS line"
    return f"SELECT {', '.join(['user_id', 'last_day', line, *extra_columns])} FROM ({profiles})"


def _build_risk_list(profiles: str, as_of: str, compat: bool = False) -> str:
    return f"""
        SELECT user_id, last_day, idle_days, loss_milli, risk_code,
               concat_ws('#', user_id, strftime(last_day, '%Y%m%d'), idle_days, loss_milli / 1000,
                         risk_code) AS line
        FROM ({compute_profile_scores(profiles, as_of, compat)}) WHERE risk_code IS NOT NULL"""


_PERIOD_FILTERS = [
    _partition_filter("2017-02-28", "2017-03-29"),
    _partition_filter("2017-03-30", "2017-04-28"),
    _partition_filter("2017-04-29", "2017-05-28"),
]
_ALL_STORED_PROFILES = _union_all(HISTORY, NEW_PROFILES)

BUILD_PROFILES_FULL_LOG = format_profile_lines(_build_profiles())
BUILD_PROFILES_FIXED_WINDOW = format_profile_lines(
    _build_profiles(_partition_filter("2017-05-03", "2017-05-15"))
)
BUILD_PROFILES_ROLLING = format_profile_lines(_build_profiles(_PERIOD_FILTERS[-1]))
BUILD_PROFILES_COMPAT = format_profile_lines(_build_profiles(compat=True))

UPDATE_PROFILES = format_profile_lines(merged(NEW_PROFILES, HISTORY))
UPDATE_PROFILES_NEW_ONLY = format_profile_lines(
    merged(NEW_PROFILES, f"{NEW_PROFILES} LIMIT 0")
)
UPDATE_PROFILES_COMPAT = format_profile_lines(
    merged(NEW_PROFILES, HISTORY, compat=True)
)

SCORE_PROFILES = _build_risk_list(HISTORY, "DATE '2017-01-28'")
SCORE_PROFILES_COMPAT = _build_risk_list(HISTORY, "DATE '2017-01-28'", compat=True)

LAPSE_INITIAL_LOAD = _build_risk_list(
    _build_profiles(_partition_filter("2017-02-28", "2017-05-28")), AS_OF
)
LAPSE_PERIODIC_RUN = _build_risk_list(
    merged(_build_profiles(_PERIOD_FILTERS[0]), _ALL_STORED_PROFILES),
    "DATE '2017-03-29'",
)
LAPSE_RUN_COMPAT = _build_risk_list(
    _build_profiles(_PERIOD_FILTERS[-1], compat=True), AS_OF, compat=True
)
LAPSE_CATCH_UP_RESTART = format_profile_lines(
    merged(_union_all(*map(_build_profiles, _PERIOD_FILTERS)), _ALL_STORED_PROFILES)
)
