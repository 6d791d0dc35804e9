"""Data quality audits of the logs, feed and inventory in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from upledger.analytics import feed_audits, log_audits
from upledger.operators import parsing
from upledger.operators.frames import union_by_name
from upledger.plans.sql_terms import (
    UPTIME_METRICS_CTES,
    ID_LOG_CTES,
    NAMED_LOG_CTES,
    VALID_TIMES_PREDICATE,
    SPANS_CTES,
    lenient_log_ctes,
)
from upledger.sources.tables import Tables


def _union_logs(id_log: DataFrame, named_log: DataFrame) -> DataFrame:
    """Union the two logs, adding a ``trace`` column that identifies the source."""
    return union_by_name(
        id_log.select(lit("id").alias("trace"), "*"),
        named_log.select(lit("named").alias("trace"), "*"),
    )


def fatal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in either log that would fail its job, with their location and reason."""
    tables = Tables(spark, data_dir)
    return _union_logs(
        log_audits.fatal_lines(parsing.strict_intervals(tables.id_lines)),
        log_audits.fatal_lines(parsing.intervals_by_name(tables.named_lines)),
    )


FATAL_LINES_SQL = f"""WITH {ID_LOG_CTES}, {NAMED_LOG_CTES}
SELECT 'id' AS trace, file_name, byte_offset,
       CASE WHEN rec = '' THEN 'indented' WHEN id IS NULL THEN 'bad_machine'
            WHEN event_type = '1' AND NOT good THEN 'bad_time' END AS reason, line
FROM strict WHERE tokens >= 5 AND line NOT LIKE '#%' AND reason IS NOT NULL
UNION ALL
SELECT 'named', file_name, byte_offset, 'indented', line
FROM lenient WHERE tokens >= 5 AND rec = ''"""


def trace_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines the availability job uses or skips, by reason, for each named log file."""
    return log_audits.audit_files(Tables(spark, data_dir).named_lines)


TRACE_FILE_AUDIT_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (class = 1) AS short_lines, count(*) FILTER (class = 2) AS indented_lines,
       count(*) FILTER (class = 3) AS comment_lines,
       count(*) FILTER (class = 4) AS other_type_lines,
       count(*) FILTER (class = 5) AS bad_time_lines, count(*) FILTER (class = 6) AS good_lines,
       count(DISTINCT machine) FILTER (class = 6) AS machines,
       (min(trunc(start_s)) FILTER (class = 6))::BIGINT AS first_start,
       (max(trunc(start_s)) FILTER (class = 6))::BIGINT AS last_start
FROM (SELECT *, CASE WHEN tokens < 5 THEN 1 WHEN rec = '' THEN 2 WHEN rec LIKE '#%' THEN 3
                     WHEN event_type <> '1' THEN 4 WHEN NOT good THEN 5 ELSE 6 END AS class
      FROM lenient)
GROUP BY file_name"""


def repeated_trace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in either log redelivered under another name, which would be double-counted."""
    tables = Tables(spark, data_dir)
    return log_audits.find_duplicate_files(
        _union_logs(tables.id_lines, tables.named_lines), ["trace"]
    )


REPEATED_TRACE_FILES_SQL = """
SELECT trace, file_name, min(file_name) OVER (PARTITION BY trace, content) AS original_name,
       len(content) AS line_count
FROM (SELECT trace, file_name, list(line ORDER BY byte_offset) AS content
      FROM (SELECT 'id' AS trace, * FROM id_trace_lines
            UNION ALL SELECT 'named', * FROM named_trace_lines)
      GROUP BY trace, file_name)
QUALIFY file_name <> original_name"""


def rule_set_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines in the numeric-id log whose uptime differs under strict and lenient parsing."""
    return log_audits.rule_set_differences(Tables(spark, data_dir).id_lines)


RULE_SET_DIFFERENCES_SQL = f"""WITH {ID_LOG_CTES}, {lenient_log_ctes("id_trace_lines")}
SELECT machine, total_seconds AS strict_seconds, lenient_seconds,
       total_seconds - lenient_seconds AS difference, coalesce(names, 0) AS spellings
FROM totals FULL JOIN (
    SELECT id AS machine, coalesce(sum(seconds), 0)::BIGINT AS lenient_seconds,
           count(DISTINCT lenient_up.machine) AS names
    FROM lenient_up WHERE id IS NOT NULL GROUP BY id) USING (machine)
WHERE difference IS DISTINCT FROM 0 OR spellings > 1"""


def machine_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines whose active days are split across multiple spellings of their name."""
    return log_audits.find_name_variants(Tables(spark, data_dir).named_lines)


MACHINE_NAME_VARIANTS_SQL = f"""WITH {NAMED_LOG_CTES},
folded AS (
    SELECT machine, day_no,
           CASE WHEN regexp_full_match(machine, '0+') THEN '0'
                WHEN regexp_full_match(machine, '[0-9]+') THEN ltrim(machine, '0')
                ELSE translate(machine, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           END AS folded_name
    FROM lenient_up WHERE good
),
main AS (
    SELECT folded_name, machine AS main_spelling, count(DISTINCT day_no) AS main_days
    FROM folded GROUP BY folded_name, machine
    QUALIFY row_number() OVER (PARTITION BY folded_name ORDER BY count(*) DESC, machine) = 1
)
SELECT folded_name, count(DISTINCT machine) AS spellings, main_spelling, main_days,
       count(DISTINCT day_no) AS merged_days
FROM folded JOIN main USING (folded_name) GROUP BY ALL HAVING spellings > 1"""


def log_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the named log with the typed feed and return the mismatched machine days."""
    tables = Tables(spark, data_dir)
    return log_audits.reconcile_with_feed(
        tables.named_lines, tables.feed, tables.machines
    )


LOG_FEED_RECONCILIATION_SQL = f"""WITH {NAMED_LOG_CTES}, {UPTIME_METRICS_CTES},
logged AS (
    SELECT machine AS machine_name, day_no, count(*) AS n, sum(seconds)::BIGINT AS seconds
    FROM lenient_up WHERE good GROUP BY ALL
),
fed AS (
    SELECT machine_name, day_no, count(*) AS n, sum(seconds)::BIGINT AS seconds
    FROM counted JOIN machines USING (machine_id) WHERE machine_name IS NOT NULL GROUP BY ALL
)
SELECT machine_name, day_no, coalesce(logged.n, 0) AS log_intervals,
       coalesce(fed.n, 0) AS feed_intervals, coalesce(logged.seconds, 0) AS log_seconds,
       coalesce(fed.seconds, 0) AS feed_seconds,
       CASE WHEN fed.n IS NULL THEN 'log_only' WHEN logged.n IS NULL THEN 'feed_only'
            ELSE 'differs' END AS status
FROM logged FULL JOIN fed USING (machine_name, day_no)
WHERE log_intervals <> feed_intervals OR log_seconds <> feed_seconds"""


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed quality: duplicates, missing fields, invalid times and late records."""
    return feed_audits.feed_quality(Tables(spark, data_dir).feed)


FEED_QUALITY_SQL = """
SELECT received_on, count(*) AS delivered, count(DISTINCT rec) AS records,
       count(DISTINCT rec) FILTER (rec > first_rec) AS resent,
       count(DISTINCT rec) FILTER (machine_id IS NULL) AS no_machine,
       count(DISTINCT rec) FILTER (coalesce(event_type, '') NOT IN ('0', '1')) AS odd_type,
       count(DISTINCT rec) FILTER (timed IS NOT TRUE) AS bad_time,
       count(DISTINCT rec) FILTER (timed AND end_s <= start_s) AS not_positive,
       count(DISTINCT rec) FILTER (timed AND epoch(received_at) - end_s > 86400) AS late,
       count(DISTINCT rec) FILTER (timed AND epoch(received_at) < end_s) AS from_future
FROM (SELECT *, timezone('UTC', received_at)::DATE AS received_on,
             start_s >= 1e9 AND start_s < 4e9 AND end_s >= 1e9 AND end_s < 4e9 AS timed,
             min(rec) OVER (PARTITION BY machine_id, event_type, start_s, end_s) AS first_rec
      FROM machine_intervals)
GROUP BY received_on"""


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which machine clocks were reset, ran ahead or used milliseconds, and for how long."""
    return feed_audits.clock_faults(Tables(spark, data_dir).feed)


CLOCK_FAULTS_SQL = f"""
SELECT machine_id,
       CASE WHEN least(start_s, end_s) >= 1e12 AND greatest(start_s, end_s) < 4e12
            THEN 'milliseconds'
            WHEN start_s < 1e9 THEN 'reset'
            WHEN end_s >= 1e9 AND greatest(start_s, end_s) < 4e9
                 AND end_s > floor(epoch(received_at)) + 60 THEN 'ahead' END AS fault,
       count(DISTINCT rec) AS records,
       sum(if(event_type = '1', trunc(end_s - start_s), 0))::BIGINT AS seconds,
       timezone('UTC', min(received_at))::DATE AS first_seen_on,
       timezone('UTC', max(received_at))::DATE AS last_seen_on
FROM machine_intervals
WHERE machine_id IS NOT NULL AND {VALID_TIMES_PREDICATE} AND fault IS NOT NULL
GROUP BY machine_id, fault"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interval arrival latency per site, which determines when a day can be published."""
    tables = Tables(spark, data_dir)
    return feed_audits.arrival_delays(tables.feed, tables.machines)


ARRIVAL_DELAYS_SQL = f"""WITH {SPANS_CTES},
firsts AS (
    SELECT machine_id, greatest(floor(epoch(min(received_at)))::BIGINT - e, 0) AS delay
    FROM up GROUP BY machine_id, s, e
)
SELECT site_id, n AS intervals, delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99,
       delays[n] AS longest
FROM (SELECT site_id, count(*) AS n, list(delay ORDER BY delay) AS delays
      FROM firsts LEFT JOIN machines USING (machine_id) GROUP BY site_id)"""


def shared_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that multiple machines appear to use concurrently, which inflates their uptime."""
    return feed_audits.detect_shared_ids(Tables(spark, data_dir).feed)


SHARED_ID_CHECK_SQL = f"""WITH {SPANS_CTES},
runs AS (SELECT machine_id, s, max(e) AS e FROM up GROUP BY ALL),
depths AS (
    SELECT machine_id, t, count(*) FILTER (change = 1) AS started,
           sum(sum(change)) OVER in_time AS depth, lead(t) OVER in_time - t AS seconds
    FROM (SELECT machine_id, s AS t, 1 AS change FROM runs
          UNION ALL SELECT machine_id, e, -1 FROM runs)
    GROUP BY machine_id, t WINDOW in_time AS (PARTITION BY machine_id ORDER BY t)
)
SELECT machine_id, sum(started)::BIGINT AS runs, max(depth)::BIGINT AS peak_depth,
       first(t ORDER BY depth DESC, t) AS peak_at,
       (sum(seconds) FILTER (depth > 1))::BIGINT AS shared_seconds
FROM depths GROUP BY machine_id HAVING peak_depth > 1"""


def inventory_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines with no records, no up events, no valid times, or no inventory entry."""
    tables = Tables(spark, data_dir)
    return feed_audits.inventory_mismatches(tables.feed, tables.machines)


INVENTORY_MISMATCHES_SQL = f"""
SELECT coalesce(f.machine_id, m.machine_id) AS machine_id,
       CASE WHEN count(m.machine_id) = 0 THEN 'unlisted' WHEN count(rec) = 0 THEN 'silent'
            WHEN count(*) FILTER (event_type = '1') = 0 THEN 'never_up'
            WHEN count(*) FILTER (event_type = '1' AND {VALID_TIMES_PREDICATE}) = 0 THEN 'no_good_times'
       END AS finding,
       any_value(site_id) AS site_id, count(DISTINCT rec) AS records,
       timezone('UTC', max(received_at))::DATE AS last_heard_on
FROM (FROM machine_intervals WHERE machine_id IS NOT NULL) f
FULL JOIN machines m ON f.machine_id = m.machine_id
GROUP BY 1 HAVING finding IS NOT NULL"""
