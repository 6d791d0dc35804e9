"""Queries that run the batch load jobs on a data directory and read back the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from upledger.analytics import qualification
from upledger.jobs import (
    consolidation,
    corrections,
    daily_summary,
    ingest,
    monthly_profiles,
)
from upledger.plans.sql_terms import (
    UPTIME_METRICS_CTES,
    ID_LOG_CTES,
    NAMED_LOG_CTES,
    SPANS_CTES,
    valid_up_intervals_cte,
    merged_spans_ctes,
)
from upledger.sources.scratch import next_run_folder, resolve_work_folder
from upledger.sources.store import Store
from upledger.sources.tables import Tables

# The initial daily summary load covers records received before 2024-04-01 00:00 UTC.
FIRST_PUBLISHED = 1_711_929_600


def trace_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the named log into a typed interval table, quarantining malformed lines."""
    store = Store(spark, resolve_work_folder(spark, work_dir))
    ingest.load_lines(store, Tables(spark, data_dir).named_lines)
    return store.read(ingest.INTERVALS)


TRACE_INGEST_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT file_name, byte_offset, rec, machine, event_type, start_s, end_s,
       trunc(start_s / 86400)::BIGINT AS start_day
FROM lenient WHERE tokens >= 5 AND rec <> '' AND rec NOT LIKE '#%' AND good"""


def incremental_profiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build machine profiles by incrementally merging monthly batches into a stored table."""
    store = Store(spark, resolve_work_folder(spark, work_dir))
    monthly_profiles.load_months(store, Tables(spark, data_dir).feed)
    return monthly_profiles.read_profiles(store)


INCREMENTAL_PROFILES_SQL = f"""WITH {UPTIME_METRICS_CTES}
SELECT machine_id, total_seconds, active_days, min(trunc(start_s))::BIGINT AS first_start,
       greatest(max(trunc(end_s)), 0)::BIGINT AS last_end, qualified,
       date_trunc('month', timezone('UTC', max(received_at)))::DATE AS last_batch
FROM counted JOIN figures USING (machine_id) GROUP BY ALL"""


def corrected_intervals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the stored interval records and return the result."""
    tables = Tables(spark, data_dir)
    store = Store(spark, resolve_work_folder(spark, work_dir))
    corrections.load_records(store, tables.feed)
    corrections.merge_fixes(store, tables.fixes)
    return corrections.read_records(store)


_CORRECTED = """
originals AS (SELECT DISTINCT * EXCLUDE (received_at) FROM machine_intervals),
winners AS (
    FROM interval_fixes WHERE fix_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY rec ORDER BY issued_at DESC, fix_id DESC) = 1
),
corrected AS (
    SELECT *, NULL::BIGINT AS fix_id, 'original' AS origin
    FROM originals ANTI JOIN winners USING (rec)
    UNION ALL
    SELECT rec, machine_id, event_type, start_s, end_s, fix_id,
           if(rec IN (SELECT rec FROM originals), 'updated', 'inserted')
    FROM winners WHERE fix_kind = 'upsert'
)"""

CORRECTED_INTERVALS_SQL = f"WITH {_CORRECTED} SELECT * FROM corrected"


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of corrections on each machine's metrics and report qualification."""
    tables = Tables(spark, data_dir)
    return qualification.correction_impact(tables.feed, tables.fixes)


REPORT_RESTATEMENT_SQL = f"""WITH {_CORRECTED},
{valid_up_intervals_cte("old_rows", "originals")}, {valid_up_intervals_cte("new_rows", "corrected")},
compared AS (
    SELECT machine_id, sum(if(is_new, 0, seconds))::BIGINT AS old_seconds,
           sum(if(is_new, seconds, 0))::BIGINT AS new_seconds,
           count(DISTINCT day_no) FILTER (NOT is_new) AS old_days,
           count(DISTINCT day_no) FILTER (is_new) AS new_days,
           old_days >= 300 AND old_seconds / old_days >= 3600 AS was_in,
           new_days >= 300 AND new_seconds / new_days >= 3600 AS is_in
    FROM (SELECT machine_id, seconds, day_no, false AS is_new FROM old_rows
          UNION ALL SELECT machine_id, seconds, day_no, true FROM new_rows)
    GROUP BY machine_id
)
SELECT * EXCLUDE (was_in, is_in),
       if(was_in, if(is_in, 'stays_in', 'leaves'), if(is_in, 'enters', 'stays_out')) AS effect
FROM compared WHERE old_seconds <> new_seconds OR old_days <> new_days"""


def late_day_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the daily fleet summary after an initial load and a backfill of later arrivals."""
    feed = Tables(spark, data_dir).feed
    store = Store(spark, resolve_work_folder(spark, work_dir))
    in_first_load = col("received_at") < timestamp_seconds(lit(FIRST_PUBLISHED))
    daily_summary.load_batch(store, "first", feed.filter(in_first_load))
    daily_summary.load_batch(store, "second", feed.filter(~in_first_load))
    return daily_summary.read_summary(store)


LATE_DAY_BACKFILL_SQL = f"""WITH {UPTIME_METRICS_CTES}
SELECT day_no, count(*) AS intervals, count(DISTINCT machine_id) AS machines,
       sum(seconds)::BIGINT AS total_seconds,
       count(*) FILTER (received_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS added_intervals,
       CASE added_intervals WHEN 0 THEN 'kept' WHEN intervals THEN 'new' ELSE 'rewritten'
       END AS status
FROM counted GROUP BY day_no"""


def consolidated_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consolidate both logs and the feed into one uptime table with per-source coverage."""
    tables = Tables(spark, data_dir)
    source_dfs = (tables.id_lines, tables.named_lines, tables.feed)
    return consolidation.consolidate(
        *source_dfs, tables.machines, next_run_folder(spark, work_dir)
    )


CONSOLIDATED_HISTORY_SQL = f"""WITH {ID_LOG_CTES}, {NAMED_LOG_CTES}, {SPANS_CTES},
owned AS (
    SELECT machine_id, start_s, end_s
    FROM lenient_up JOIN machines ON machine = machine_name
    WHERE good AND coalesce(epoch_us(registered_at) <= trunc(start_s)::HUGEINT * 1000000, true)
    QUALIFY row_number() OVER (
        PARTITION BY file_name, byte_offset ORDER BY registered_at DESC NULLS LAST, machine_id) = 1
),
seen AS (
    SELECT *, 0 AS rec FROM (
        SELECT 'id' AS source, id AS machine_id, trunc(start_s)::BIGINT AS s,
               trunc(end_s)::BIGINT AS e
        FROM strict_up WHERE good
        UNION ALL SELECT 'name', machine_id, trunc(start_s)::BIGINT, trunc(end_s)::BIGINT FROM owned
        UNION ALL SELECT 'feed', machine_id, s, e FROM up)
    WHERE 1000000000 <= s AND s < e AND e < 4000000000
),{merged_spans_ctes("history", "seen", "machine_id")},{merged_spans_ctes("by_source", "seen", "machine_id, source")},
seen_twice AS (
    SELECT machine_id, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e, 0 AS rec
    FROM by_source a JOIN by_source b USING (machine_id)
    WHERE a.source < b.source AND a.s < b.e AND b.s < a.e
),{merged_spans_ctes("confirmed", "seen_twice", "machine_id")},
parts AS (
    SELECT machine_id, source, s, e - s AS seconds FROM by_source
    UNION ALL SELECT machine_id, 'two', s, e - s FROM confirmed
)
SELECT machine_id, h.s AS start_s, h.e AS end_s,
       sum(if(source = 'id', seconds, 0))::BIGINT AS id_log_seconds,
       sum(if(source = 'name', seconds, 0))::BIGINT AS named_log_seconds,
       sum(if(source = 'feed', seconds, 0))::BIGINT AS feed_seconds,
       sum(if(source = 'two', seconds, 0))::BIGINT AS confirmed_seconds
FROM history h JOIN parts p USING (machine_id) WHERE h.s <= p.s AND p.s < h.e GROUP BY ALL"""
