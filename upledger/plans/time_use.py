"""Session, outage, capacity and reliability queries over the interval feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from upledger.analytics import anomalies, capacity, incidents, reliability, uptime
from upledger.plans.sql_terms import (
    MACHINE_DAYS_CTES,
    MAINTENANCE_CTES,
    SESSIONS_CTES,
    merged_spans_ctes,
)
from upledger.sources.scratch import next_run_folder, write_table
from upledger.sources.tables import Tables


def up_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge duplicate and overlapping up intervals into sessions and write them as a table."""
    sessions = uptime.up_sessions(Tables(spark, data_dir).feed)
    return write_table(sessions, f"{next_run_folder(spark, work_dir)}/up_sessions")


UP_SESSIONS_SQL = f"""WITH {SESSIONS_CTES}
SELECT machine_id, s AS start_s, e AS end_s, e - s AS seconds, records FROM sessions"""


def time_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up, down, conflicting, unknown and double-counted seconds per machine."""
    return uptime.time_accounting(Tables(spark, data_dir).feed)


TIME_ACCOUNTING_SQL = f"""WITH {SESSIONS_CTES},
down AS (FROM spans WHERE event_type = '0'), {merged_spans_ctes("pauses", "down", "machine_id")},
either AS (FROM up UNION ALL FROM down), {merged_spans_ctes("recorded", "either", "machine_id")},
sums AS (
    SELECT machine_id, max(e) - min(s) AS span,
           sum(if(part = 'up', e - s, 0))::BIGINT AS up,
           sum(if(part = 'down', e - s, 0))::BIGINT AS down,
           sum(if(part = 'either', e - s, 0))::BIGINT AS either,
           sum(if(part = 'plain', e - s, 0))::BIGINT AS plain
    FROM (SELECT machine_id, s, e, 'up' AS part FROM sessions
          UNION ALL SELECT machine_id, s, e, 'down' FROM pauses
          UNION ALL SELECT machine_id, s, e, 'either' FROM recorded
          UNION ALL SELECT machine_id, s, e, 'plain' FROM up)
    GROUP BY machine_id
)
SELECT machine_id, span AS span_seconds, either - down AS up_seconds, either - up AS down_seconds,
       up + down - either AS conflict_seconds, span - either AS unknown_seconds,
       plain - up AS double_counted_seconds
FROM sums"""


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap in a machine's uptime, split into planned and unplanned seconds."""
    tables = Tables(spark, data_dir)
    return uptime.outages(tables.feed, tables.machines, tables.maintenance)


OUTAGES_SQL = f"""WITH {SESSIONS_CTES}, {MAINTENANCE_CTES}
SELECT machine_id, g.e AS start_s, g.next_s AS end_s,
       sum(if(p.s IS NULL, 0, least(g.next_s, p.e) - greatest(g.e, p.s)))::BIGINT
           AS planned_seconds,
       g.next_s - g.e - planned_seconds AS unplanned_seconds
FROM sessions g LEFT JOIN machines m USING (machine_id)
LEFT JOIN planned p ON p.room_id = m.room_id AND p.s < g.next_s AND p.e > g.e
WHERE g.next_s IS NOT NULL GROUP BY machine_id, g.e, g.next_s"""


def daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated daily uptime and trailing 30-day availability per machine."""
    return uptime.daily_uptime(Tables(spark, data_dir).feed)


DAILY_UPTIME_SQL = f"""WITH {MACHINE_DAYS_CTES}
SELECT *, sum(up_seconds) OVER (PARTITION BY machine_id ORDER BY day_no RANGE 29 PRECEDING)
          / 2592000 AS trailing_ratio
FROM machine_days"""


def monthly_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly server availability with its target, excluding maintenance."""
    tables = Tables(spark, data_dir)
    return uptime.monthly_service_level(
        tables.feed, tables.machines, tables.sites, tables.maintenance
    )


MONTHLY_SERVICE_LEVEL_SQL = f"""WITH {SESSIONS_CTES}, {MAINTENANCE_CTES},
days AS (
    SELECT machine_id, is_up, day_no, greatest(s, day_no * 86400) AS s,
           least(e, day_no * 86400 + 86400) AS e
    FROM (SELECT *, unnest(generate_series(s // 86400, (e - 1) // 86400)) AS day_no
          FROM (SELECT machine_id, s, e, true AS is_up FROM sessions
                UNION ALL SELECT machine_id, e, next_s, false FROM sessions WHERE next_s > e))
),
due AS (
    SELECT machine_id, site_id, target_ratio, is_up,
           date_trunc('month', DATE '1970-01-01' + day_no::INT)::DATE AS month_start,
           d.e - d.s - (SELECT coalesce(sum(least(d.e, p.e) - greatest(d.s, p.s)), 0) FROM planned p
                        WHERE p.room_id = m.room_id AND p.s < d.e AND p.e > d.s) AS seconds
    FROM days d JOIN machines m USING (machine_id) JOIN sites USING (site_id) WHERE kind = 'server'
)
SELECT site_id, month_start, count(DISTINCT machine_id) AS servers,
       sum(seconds)::BIGINT AS due_seconds, sum(if(is_up, seconds, 0))::BIGINT AS up_seconds,
       up_seconds / due_seconds AS availability, availability >= target_ratio AS target_met
FROM due WHERE seconds > 0 GROUP BY site_id, month_start, target_ratio"""


def hourly_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available machine-seconds and core-seconds per site and hour."""
    tables = Tables(spark, data_dir)
    return capacity.hourly_capacity(tables.feed, tables.machines)


HOURLY_CAPACITY_SQL = f"""WITH {SESSIONS_CTES},
hours AS (
    SELECT machine_id, hour_no,
           sum(least(e, hour_no * 3600 + 3600) - greatest(s, hour_no * 3600)) AS seconds
    FROM (SELECT *, unnest(generate_series(s // 3600, (e - 1) // 3600)) AS hour_no FROM sessions)
    GROUP BY ALL
)
SELECT site_id, hour_no, count(*) AS machines, count(*) FILTER (seconds = 3600) AS steady_machines,
       sum(seconds)::BIGINT AS up_seconds,
       sum(if(cores > 0, seconds * cores, 0))::BIGINT AS core_seconds
FROM hours LEFT JOIN machines USING (machine_id) GROUP BY site_id, hour_no"""


def daily_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and minimum number of concurrently running machines per day."""
    return capacity.daily_concurrency(Tables(spark, data_dir).feed)


DAILY_CONCURRENCY_SQL = f"""WITH {MACHINE_DAYS_CTES},
levels AS (
    SELECT t, sum(sum(change)) OVER (ORDER BY t) AS level, lead(t) OVER (ORDER BY t) - t AS seconds
    FROM (SELECT s AS t, 1 AS change FROM sessions UNION ALL SELECT e, -1 FROM sessions
          UNION ALL SELECT day_no * 86400, 0 FROM machine_days)
    GROUP BY t
)
SELECT t // 86400 AS day_no, max(level)::BIGINT AS peak_machines,
       first(t ORDER BY level DESC, t) AS peak_at, min(level)::BIGINT AS low_machines,
       sum(level * seconds) / 86400 AS mean_machines
FROM levels GROUP BY 1 HAVING peak_machines > 0"""


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of uptime by local weekday and hour for each machine kind."""
    tables = Tables(spark, data_dir)
    return capacity.weekly_rhythm(tables.feed, tables.machines, tables.sites)


WEEKLY_RHYTHM_SQL = f"""WITH {SESSIONS_CTES},
shifted AS (
    SELECT machine_id, kind, s + coalesce(utc_offset_min, 0) * 60 AS s,
           e + coalesce(utc_offset_min, 0) * 60 AS e
    FROM sessions LEFT JOIN machines USING (machine_id) LEFT JOIN sites USING (site_id)
)
SELECT *, up_seconds / sum(up_seconds) OVER (PARTITION BY kind) AS share
FROM (SELECT kind, isodow(DATE '1970-01-01' + (h // 24)::INT)::INT AS weekday,
             (h % 24)::INT AS local_hour,
             sum(least(e, h * 3600 + 3600) - greatest(s, h * 3600))::BIGINT AS up_seconds,
             count(DISTINCT machine_id) AS machines
      FROM (SELECT *, unnest(generate_series(s // 3600, (e - 1) // 3600)) AS h FROM shifted)
      GROUP BY ALL)"""


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to failure, mean time to recovery and availability per machine."""
    return reliability.machine_reliability(Tables(spark, data_dir).feed)


MACHINE_RELIABILITY_SQL = f"""WITH {SESSIONS_CTES}
SELECT machine_id, count(*) AS sessions, avg(e - s) AS mean_up_seconds,
       stddev_samp(e - s) AS stddev_up_seconds, avg(next_s - e) AS mean_down_seconds,
       max(next_s - e) AS longest_down_seconds, sum(e - s) / (max(e) - min(s)) AS availability
FROM sessions GROUP BY machine_id"""


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session length quantiles for each machine kind."""
    tables = Tables(spark, data_dir)
    return reliability.session_length_quantiles(tables.feed, tables.machines)


SESSION_LENGTH_QUANTILES_SQL = f"""WITH {SESSIONS_CTES}
SELECT kind, n AS sessions, lengths[(10 * n + 99) // 100] AS p10,
       lengths[(50 * n + 99) // 100] AS p50, lengths[(90 * n + 99) // 100] AS p90,
       lengths[(99 * n + 99) // 100] AS p99, lengths[n] AS longest
FROM (SELECT kind, count(*) AS n, list(e - s ORDER BY e - s) AS lengths
      FROM sessions LEFT JOIN machines USING (machine_id) GROUP BY kind)"""


def task_completion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a task on a running machine finishes before it goes down."""
    tables = Tables(spark, data_dir)
    return reliability.task_completion_odds(tables.feed, tables.machines)


TASK_COMPLETION_ODDS_SQL = f"""WITH {SESSIONS_CTES}
SELECT kind, task AS task_seconds, sum(greatest(e - s - task + 1, 0)) / sum(e - s) AS finish_chance,
       sum((e - s) // task)::BIGINT AS whole_tasks, sum((e - s) % task)::BIGINT AS lost_seconds,
       count(DISTINCT machine_id) FILTER (e - s >= task) AS able_machines
FROM (SELECT *, unnest([600, 3600, 14400, 43200, 86400, 604800]) AS task FROM sessions)
LEFT JOIN machines USING (machine_id) GROUP BY kind, task"""


def site_outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of at least half of a site's running machines and report recovery times."""
    tables = Tables(spark, data_dir)
    return incidents.site_outage_events(tables.feed, tables.machines)


SITE_OUTAGE_EVENTS_SQL = f"""WITH {SESSIONS_CTES},
slots AS (
    SELECT site_id, slot_start, count(*) AS running, count(*) FILTER (stops) AS stopped,
           min(e) FILTER (stops) AS first_stop, list(next_s ORDER BY next_s) FILTER (stops) AS back
    FROM (SELECT *, e <= slot_start + 600 AND next_s IS NOT NULL AS stops
          FROM (SELECT *, unnest(range((s + 599) // 600 * 600, e, 600)) AS slot_start
                FROM sessions))
    JOIN machines USING (machine_id) WHERE site_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (back), back[(stopped + 1) // 2] AS half_back_at, back[stopped] AS all_back_at
FROM slots WHERE stopped >= 3 AND 2 * stopped >= running"""


def outage_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify outages as routine downtime, crash, power fault, maintenance or missing record."""
    tables = Tables(spark, data_dir)
    return incidents.classify_outages(tables.feed, tables.machines, tables.maintenance)


def maintenance_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the room's servers stopped and recovered on time per maintenance window."""
    tables = Tables(spark, data_dir)
    return incidents.maintenance_outcomes(
        tables.feed, tables.machines, tables.maintenance
    )


MAINTENANCE_OUTCOMES_SQL = f"""WITH {SESSIONS_CTES},
servers AS (FROM sessions JOIN machines USING (machine_id) WHERE kind = 'server'),
figures AS (
    SELECT window_id, count(*) FILTER (start_s - 600 BETWEEN s AND e - 1) AS up_before,
           count(DISTINCT machine_id) FILTER (stops) AS stopped,
           count(DISTINCT machine_id) FILTER (stops AND (next_s <= end_s + 600) IS NOT TRUE) AS late
    FROM (SELECT *, e BETWEEN start_s - 599 AND end_s AS stops
          FROM maintenance_windows LEFT JOIN servers USING (room_id)
          WHERE room_id IS NOT NULL AND 1e9 <= start_s AND start_s < end_s AND end_s < 4e9)
    GROUP BY window_id
)
SELECT window_id, room_id, up_before, stopped, late,
       CASE WHEN room_id IS NULL THEN 'no_room' WHEN stopped IS NULL THEN 'bad_times'
            WHEN stopped = 0 THEN if(up_before = 0, 'idle', 'not_done') WHEN late > 0 THEN 'overran'
            WHEN stopped < up_before THEN 'partly_done' ELSE 'on_time' END AS outcome
FROM maintenance_windows LEFT JOIN figures USING (window_id)"""


def unusual_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a machine's uptime is far above or below its median."""
    return anomalies.detect_anomalous_days(Tables(spark, data_dir).feed)


UNUSUAL_MACHINE_DAYS_SQL = f"""WITH {MACHINE_DAYS_CTES},
usual AS (
    SELECT machine_id, list_sort(list(up_seconds))[(count(*) + 1) // 2] AS usual_seconds
    FROM machine_days GROUP BY machine_id HAVING count(*) >= 30
),
spread AS (
    SELECT machine_id,
           list_sort(list(abs(up_seconds - usual_seconds)))[(count(*) + 1) // 2] AS spread_seconds
    FROM machine_days JOIN usual USING (machine_id) GROUP BY machine_id
)
SELECT machine_id, day_no, up_seconds, usual_seconds, spread_seconds,
       if(up_seconds > usual_seconds, 'high', 'low') AS direction
FROM machine_days JOIN usual USING (machine_id) JOIN spread USING (machine_id)
WHERE abs(up_seconds - usual_seconds) > greatest(5 * spread_seconds, 3600)"""


def habit_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each machine's daily uptime."""
    return anomalies.detect_change_points(Tables(spark, data_dir).feed)


HABIT_CHANGE_POINTS_SQL = f"""WITH {MACHINE_DAYS_CTES},
every_day AS (
    SELECT machine_id, unnest(generate_series(min(day_no), max(day_no))) AS day_no
    FROM machine_days GROUP BY machine_id
),
series AS (
    SELECT machine_id, day_no, count(*) OVER by_day AS k, sum(up_seconds) OVER by_day AS so_far,
           count(*) OVER machine AS n, sum(up_seconds) OVER machine AS total
    FROM every_day LEFT JOIN machine_days USING (machine_id, day_no)
    WINDOW machine AS (PARTITION BY machine_id), by_day AS (PARTITION BY machine_id ORDER BY day_no)
)
SELECT machine_id, n AS series_days, day_no + 1 AS change_day, so_far / k AS mean_before,
       (total - so_far) / (n - k) AS mean_after
FROM series WHERE n >= 56 AND k BETWEEN 14 AND n - 14
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY abs(n * so_far - k * total) DESC, k) = 1
"""
