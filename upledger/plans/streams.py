"""Queries that replay historical data through the streaming jobs and read their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from upledger.plans.sql_terms import (
    ID_LOG_CTES,
    NAMED_LOG_CTES,
    SPANS_CTES,
    merged_spans_ctes,
)
from upledger.sources.tables import Tables
from upledger.streaming import (
    availability,
    flapping,
    hourly,
    landing,
    periods,
    restarts,
    silence,
    totals,
)
from upledger.streaming.replay import replay_feed, replay_log


def stream_total_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total uptime per machine, updated incrementally as numeric-id log files arrive."""
    return totals.read(replay_log(Tables(spark, data_dir).id_lines, totals.start))


STREAM_TOTAL_UPTIME_SQL = (
    f"WITH {ID_LOG_CTES} SELECT machine, total_seconds, intervals FROM totals"
)


def stream_availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's availability report status, updated as named-log files arrive."""
    return availability.read(
        replay_log(Tables(spark, data_dir).named_lines, availability.start)
    )


STREAM_AVAILABILITY_REPORT_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT machine, total_seconds, active_days, qualified FROM profiles"""


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of validated, deduplicated records enriched with site ids."""
    tables = Tables(spark, data_dir)
    return landing.read(
        replay_feed(tables.feed, partial(landing.start, machines=tables.machines))
    )


# ``rec`` is omitted because which duplicate is retained depends on micro-batch boundaries.
LANDED_INTERVALS_SQL = """
SELECT DISTINCT machine_id, event_type, start_s, end_s, site_id
FROM machine_intervals LEFT JOIN machines USING (machine_id)
WHERE machine_id IS NOT NULL AND event_type IN ('0', '1')
  AND 1e9 <= start_s AND start_s <= end_s AND end_s < 4e9"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed up intervals by end hour, counting late records separately."""
    return hourly.read(replay_feed(Tables(spark, data_dir).feed, hourly.start))


STREAM_HOURLY_ACTIVITY_SQL = f"""WITH {SPANS_CTES}
SELECT e // 3600 AS hour_no, count(*) FILTER (NOT late) AS intervals,
       count(DISTINCT machine_id) FILTER (NOT late) AS machines,
       sum(if(late, 0, e - s))::BIGINT AS up_seconds, count(*) FILTER (late) AS late_intervals
FROM (SELECT DISTINCT *, floor(epoch(received_at)) - e > 7200 AS late FROM up) GROUP BY 1"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's streamed up intervals, merging across gaps under five minutes."""
    return periods.read(replay_feed(Tables(spark, data_dir).feed, periods.start))


STREAM_SESSIONS_SQL = f"""WITH {SPANS_CTES}, {merged_spans_ctes("periods", "up", "machine_id", min_gap=300)}
SELECT machine_id, s AS start_s, e AS end_s, records FROM periods"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for machines that send no records for over a week, closed when they resume."""
    return silence.read(replay_feed(Tables(spark, data_dir).feed, silence.start))


STREAM_SILENCE_ALERTS_SQL = """
WITH signs AS (
    SELECT DISTINCT machine_id, floor(epoch(received_at))::BIGINT AS heard FROM machine_intervals
)
SELECT machine_id, heard AS last_heard_s, resumed_s,
       coalesce(resumed_s, (SELECT max(heard) FROM signs)) - heard AS silent_seconds
FROM (SELECT *, lead(heard) OVER (PARTITION BY machine_id ORDER BY heard) AS resumed_s FROM signs)
WHERE machine_id IS NOT NULL
  AND coalesce(resumed_s, (SELECT max(heard) FROM signs)) - heard > 604800"""


def stream_flapping_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for machines that start at least six times in a one-hour sliding window."""
    return flapping.read(replay_feed(Tables(spark, data_dir).feed, flapping.start))


STREAM_FLAPPING_ALERTS_SQL = f"""WITH {SPANS_CTES}
SELECT machine_id, window_start, count(DISTINCT s) AS starts, min(s) AS first_start,
       max(s) AS last_start
FROM (SELECT *, (s // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start FROM up)
GROUP BY machine_id, window_start HAVING starts >= 6"""


def stream_restart_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed down record to the next up record within ten minutes, if any."""
    return restarts.read(replay_feed(Tables(spark, data_dir).feed, restarts.start))


STREAM_RESTART_MATCHING_SQL = f"""WITH {SPANS_CTES}
SELECT d.rec AS down_rec, d.machine_id, d.e AS down_end, u.rec AS up_rec,
       u.e - u.s AS next_up_seconds
FROM (FROM spans WHERE event_type = '0') d
LEFT JOIN up u ON u.machine_id = d.machine_id AND u.s BETWEEN d.e AND d.e + 600
QUALIFY row_number() OVER (PARTITION BY d.rec ORDER BY u.s, u.rec) = 1"""
