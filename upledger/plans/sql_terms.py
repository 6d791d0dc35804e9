"""Shared common table expressions (CTEs) for the DuckDB reference queries.

The reference queries define the expected results and favor clarity over scalability. They share
no code with the Spark plans, and the tests compare the two.
"""


def _valid_time_predicate(time_expr: str) -> str:
    return f"coalesce({time_expr} >= -pow(2, 63) AND {time_expr} < pow(2, 63), false)"


def _parsed_fields_cte(cte_name: str, table: str, quantifier: str) -> str:
    whitespace = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    return rf"""
{cte_name} AS (
    SELECT file_name, byte_offset, line, len(t) AS tokens,
           t[1] AS rec, t[2] AS machine, t[3] AS event_type, t[4] AS start_raw, t[5] AS end_raw,
           CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS id,
           {_valid_time_predicate("TRY_CAST(t[4] AS DOUBLE)")} AND {_valid_time_predicate("TRY_CAST(t[5] AS DOUBLE)")} AS good,
           CASE WHEN good THEN TRY_CAST(t[4] AS DOUBLE) END AS start_s,
           CASE WHEN good THEN TRY_CAST(t[5] AS DOUBLE) END AS end_s
    FROM (SELECT *, regexp_split_to_array(rtrim(line, {whitespace}), '[ \t\n\v\f\r]{quantifier}') AS t
          FROM {table})
)"""


def lenient_log_ctes(table: str) -> str:
    """Build the ``lenient`` (all lines), ``lenient_up`` and ``profiles`` CTEs, keyed by name."""
    return f"""{_parsed_fields_cte("lenient", table, "+")},
lenient_up AS (
    SELECT *, trunc(end_s - start_s)::BIGINT AS seconds, trunc(start_s / 86400)::BIGINT AS day_no
    FROM lenient WHERE tokens >= 5 AND rec <> '' AND rec NOT LIKE '#%' AND event_type = '1'
),
profiles AS (
    SELECT machine, coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
           count(DISTINCT day_no) AS active_days, min(trunc(start_s))::BIGINT AS first_start,
           greatest(max(trunc(end_s)), 0)::BIGINT AS last_end,
           if(active_days = 0, 0, total_seconds / active_days) AS avg_seconds,
           active_days >= 300 AND avg_seconds >= 3600 AS qualified
    FROM lenient_up GROUP BY machine
)"""


NAMED_LOG_CTES = lenient_log_ctes("named_trace_lines")

ID_LOG_CTES = f"""{_parsed_fields_cte("strict", "id_trace_lines", "")},
strict_up AS (
    SELECT * FROM strict
    WHERE tokens >= 5 AND rec <> '' AND rec NOT LIKE '#%' AND id IS NOT NULL AND event_type = '1'
),
totals AS (
    SELECT id AS machine, count(*) AS intervals,
           sum(trunc(end_s)::BIGINT - trunc(start_s)::BIGINT)::BIGINT AS total_seconds
    FROM strict_up WHERE good GROUP BY id
)"""

VALID_TIMES_PREDICATE = (
    f"{_valid_time_predicate('start_s')} AND {_valid_time_predicate('end_s')}"
)


def valid_up_intervals_cte(cte_name: str, table: str) -> str:
    """Build a CTE of up rows with a machine id and valid times, adding duration and start day."""
    return f"""
{cte_name} AS (
    SELECT *, TRY_CAST(trunc(end_s - start_s) AS BIGINT) AS seconds,
           TRY_CAST(trunc(start_s / 86400) AS BIGINT) AS day_no
    FROM {table} WHERE machine_id IS NOT NULL AND event_type = '1' AND {VALID_TIMES_PREDICATE}
)"""


UPTIME_METRICS_CTES = f"""{valid_up_intervals_cte("counted", "machine_intervals")},
figures AS (
    SELECT machine_id, sum(seconds)::BIGINT AS total_seconds, count(DISTINCT day_no) AS active_days,
           active_days >= 300 AND total_seconds / active_days >= 3600 AS qualified
    FROM counted GROUP BY machine_id
)"""

SPANS_CTES = """
spans AS (
    SELECT * FROM (
        SELECT rec, machine_id, event_type, received_at,
               TRY_CAST(trunc(start_s) AS BIGINT) AS s, TRY_CAST(trunc(end_s) AS BIGINT) AS e
        FROM machine_intervals)
    WHERE machine_id IS NOT NULL AND 1000000000 <= s AND s < e AND e < 4000000000
),
up AS (SELECT * FROM spans WHERE event_type = '1')"""


def merged_spans_ctes(cte_name: str, source: str, key: str, min_gap: int = 1) -> str:
    """Build a CTE merging ``source`` spans less than ``min_gap`` seconds apart, per ``key``."""
    return f"""
{cte_name} AS (
    SELECT {key}, min(s) AS s, max(e) AS e, count(DISTINCT rec) AS records,
           lead(min(s)) OVER (PARTITION BY {key} ORDER BY stretch) AS next_s
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY {key} ORDER BY s) AS stretch
        FROM (
            SELECT *, coalesce(s - max(e) OVER earlier >= {min_gap}, true)::INT AS opens
            FROM {source}
            WINDOW earlier AS (
                PARTITION BY {key} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
    GROUP BY {key}, stretch
)"""


SESSIONS_CTES = f"{SPANS_CTES},{merged_spans_ctes('sessions', 'up', 'machine_id')}"

MACHINE_DAYS_CTES = f"""{SESSIONS_CTES},
machine_days AS (
    SELECT machine_id, day_no,
           sum(least(e, (day_no + 1) * 86400) - greatest(s, day_no * 86400))::BIGINT AS up_seconds,
           count(*) FILTER (s >= day_no * 86400) AS sessions_started
    FROM (SELECT *, unnest(generate_series(s // 86400, (e - 1) // 86400)) AS day_no FROM sessions)
    GROUP BY machine_id, day_no
)"""

MAINTENANCE_CTES = f"""
usable_windows AS (
    SELECT window_id AS rec, room_id, start_s AS s, end_s AS e
    FROM maintenance_windows WHERE room_id IS NOT NULL AND start_s < end_s
),{merged_spans_ctes("planned", "usable_windows", "room_id")}"""
