"""Standalone queries for each step of the two text jobs, run over a full archived log.

They expose intermediate results on real data, to help trace an unexpected report value to its
cause. Rows keep their file name and byte offset, and fatal lines are dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from upledger.functions import clock
from upledger.jobs import log_reports
from upledger.operators import parsing, profiles
from upledger.plans.log_jobs import SHARDS, named_profiles, restore_log
from upledger.plans.sql_terms import ID_LOG_CTES, NAMED_LOG_CTES
from upledger.sources import text
from upledger.sources.scratch import create_scratch_folder
from upledger.sources.tables import Tables

PLACE = ("file_name", "byte_offset")

_PLACE = ", ".join(PLACE)
_PLACE_AND_FIELDS = ", ".join(PLACE + parsing.FIELDS)


def _id_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.drop_fatal(parsing.intervals_by_id(Tables(spark, data_dir).id_lines))


def _id_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.drop_fatal(
        parsing.strict_intervals(Tables(spark, data_dir).id_lines)
    )


def _named_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_space_runs(Tables(spark, data_dir).named_lines)


def _named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.drop_fatal(
        parsing.intervals_by_name(Tables(spark, data_dir).named_lines)
    )


def _named_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_times_lenient(_named_records(spark, data_dir))


def _aggregate_by_name(spark: SparkSession, data_dir: str, figure: Column) -> DataFrame:
    return _named_intervals(spark, data_dir).groupBy("machine").agg(figure)


def _new_output_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'export')}/output"


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the named log to text files and read its lines back."""
    folders = restore_log(Tables(spark, data_dir).named_lines)
    return text.text_scan(spark, folders.log).select("line")


TEXT_SCAN_SQL = "SELECT line FROM named_trace_lines"


def parse_single_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split numeric-id log lines into fields on each whitespace character."""
    fields = parsing.parse_single_space(Tables(spark, data_dir).id_lines)
    return fields.select(*PLACE, *parsing.FIELDS)


PARSE_SINGLE_SPACE_SQL = f"WITH {ID_LOG_CTES} SELECT {_PLACE_AND_FIELDS} FROM strict"


def parse_space_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split named-log lines into fields on runs of whitespace."""
    return _named_fields(spark, data_dir).select(*PLACE, *parsing.FIELDS)


PARSE_SPACE_RUNS_SQL = f"WITH {NAMED_LOG_CTES} SELECT {_PLACE_AND_FIELDS} FROM lenient"


def drop_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop named-log lines with fewer than five fields."""
    complete_records = parsing.drop_short_records(_named_fields(spark, data_dir))
    return complete_records.select(*PLACE, *parsing.FIELDS)


DROP_SHORT_RECORDS_SQL = f"{PARSE_SPACE_RUNS_SQL} WHERE tokens >= 5"


def drop_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete named-log records, excluding comment lines."""
    records = parsing.drop_comments(
        parsing.drop_short_records(_named_fields(spark, data_dir))
    )
    return parsing.drop_fatal(records).select(*PLACE, *parsing.FIELDS)


DROP_COMMENTS_SQL = f"{DROP_SHORT_RECORDS_SQL} AND rec <> '' AND rec NOT LIKE '#%'"


def filter_up_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named-log records whose event type exactly matches the up event type."""
    return _named_records(spark, data_dir).select(*PLACE, *parsing.FIELDS)


FILTER_UP_EVENTS_SQL = f"{DROP_COMMENTS_SQL} AND event_type = '1'"


def intervals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric-id log's up records keyed by integer id, with unparsed timestamps."""
    return _id_records(spark, data_dir).select(
        *PLACE, "machine", "start_raw", "end_raw"
    )


INTERVALS_BY_ID_SQL = f"""WITH {ID_LOG_CTES}
SELECT {_PLACE}, id AS machine, start_raw, end_raw FROM strict_up"""


def intervals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named log's up records keyed by raw machine name, with unparsed timestamps."""
    return _named_records(spark, data_dir).select(
        *PLACE, "machine", "start_raw", "end_raw"
    )


INTERVALS_BY_NAME_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT {_PLACE}, machine, start_raw, end_raw FROM lenient_up"""


def strict_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric-id log's up intervals with timestamps truncated to whole seconds."""
    return _id_intervals(spark, data_dir).select(*PLACE, "machine", "start_s", "end_s")


STRICT_TIMES_SQL = f"""WITH {ID_LOG_CTES}
SELECT {_PLACE}, id AS machine, trunc(start_s)::BIGINT AS start_s, trunc(end_s)::BIGINT AS end_s
FROM strict_up WHERE good"""


def lenient_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse named-log start and end times as fractional seconds; null both if either is invalid."""
    return _named_intervals(spark, data_dir).select(
        *PLACE, "machine", "start_s", "end_s"
    )


LENIENT_TIMES_SQL = (
    f"WITH {NAMED_LOG_CTES} SELECT {_PLACE}, machine, start_s, end_s FROM lenient_up"
)


def duration_truncate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric-id interval durations in seconds, truncating timestamps before subtracting."""
    seconds = clock.duration_truncate_first("start_s", "end_s").alias("seconds")
    return _id_intervals(spark, data_dir).select(*PLACE, "machine", seconds)


DURATION_TRUNCATE_FIRST_SQL = f"""WITH {ID_LOG_CTES}
SELECT {_PLACE}, id AS machine, trunc(end_s)::BIGINT - trunc(start_s)::BIGINT AS seconds
FROM strict_up WHERE good"""


def duration_truncate_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named-log up interval durations truncated to seconds; null for invalid timestamps."""
    seconds = clock.duration_truncate_last("start_s", "end_s").alias("seconds")
    return _named_intervals(spark, data_dir).select(*PLACE, "machine", seconds)


DURATION_TRUNCATE_LAST_SQL = (
    f"WITH {NAMED_LOG_CTES} SELECT {_PLACE}, machine, seconds FROM lenient_up"
)


def start_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch day each named-log up interval starts on; null for invalid timestamps."""
    day = clock.epoch_day("start_s").alias("start_day")
    return _named_intervals(spark, data_dir).select(*PLACE, "machine", day)


START_DAY_SQL = f"WITH {NAMED_LOG_CTES} SELECT {_PLACE}, machine, day_no AS start_day FROM lenient_up"


def uptime_sum_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum uptime seconds per machine id directly from the archive, without writing text files."""
    return profiles.uptime_totals(_id_intervals(spark, data_dir), "machine").drop(
        "intervals"
    )


UPTIME_SUM_BY_ID_SQL = f"WITH {ID_LOG_CTES} SELECT machine, total_seconds FROM totals"


def uptime_sum_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum uptime seconds per machine name; 0 for a machine with no valid timestamps."""
    return _aggregate_by_name(spark, data_dir, profiles.total_seconds())


UPTIME_SUM_BY_NAME_SQL = (
    f"WITH {NAMED_LOG_CTES} SELECT machine, total_seconds FROM profiles"
)


def first_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start time per machine name."""
    return _aggregate_by_name(spark, data_dir, profiles.first_start())


FIRST_START_SQL = f"WITH {NAMED_LOG_CTES} SELECT machine, first_start FROM profiles"


def last_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest end time per machine name, clamped to a minimum of 0."""
    return _aggregate_by_name(spark, data_dir, profiles.last_end())


LAST_END_SQL = f"WITH {NAMED_LOG_CTES} SELECT machine, last_end FROM profiles"


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct interval start days per machine name."""
    return named_profiles(Tables(spark, data_dir)).select("machine", "active_days")


ACTIVE_DAYS_SQL = f"WITH {NAMED_LOG_CTES} SELECT machine, active_days FROM profiles"


def avg_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average uptime seconds per active day for each machine name."""
    return named_profiles(Tables(spark, data_dir)).select("machine", "avg_seconds")


AVG_DAILY_UPTIME_SQL = (
    f"WITH {NAMED_LOG_CTES} SELECT machine, avg_seconds FROM profiles"
)


def avg_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average uptime hours per active day for each machine name."""
    hours = profiles.avg_daily_hours().alias("avg_hours")
    return named_profiles(Tables(spark, data_dir)).select("machine", hours)


AVG_DAILY_HOURS_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT machine, avg_seconds / 3600 AS avg_hours FROM profiles"""


def qualified_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profiles of machines that qualify for the availability report."""
    return profiles.qualified_machines(named_profiles(Tables(spark, data_dir)))


QUALIFIED_MACHINES_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT * EXCLUDE (qualified) FROM profiles WHERE qualified"""


def kv_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uptime per machine name as unquoted ``key<TAB>value`` text and read it back."""
    output = _new_output_path(spark)
    text.write_pairs(
        uptime_sum_by_name(spark, data_dir), "machine", "total_seconds", output
    )
    return text.read_pairs(spark, output)


KV_TEXT_SINK_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT machine AS "key", total_seconds::VARCHAR AS "value" FROM profiles"""


def sharded_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export uptime sharded by machine id and return each id's total seconds and file count."""
    output = _new_output_path(spark)
    partitioned_df = text.repartition_by_key(
        uptime_sum_by_id(spark, data_dir), "machine", SHARDS
    )
    text.write_pairs(partitioned_df, "machine", "total_seconds", output)
    pairs = text.split_pairs(text.written_lines(spark, output))
    return pairs.groupBy(col("key").cast("bigint").alias("machine")).agg(
        F.sum(col("value").cast("bigint")).alias("total_seconds"),
        count_distinct("file_name").alias("files"),
    )


SHARDED_EXPORT_SQL = (
    f"WITH {ID_LOG_CTES} SELECT machine, total_seconds, 1::BIGINT AS files FROM totals"
)


def interval_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the numeric-id log as ``machine<TAB>start:end`` lines and read them back unparsed."""
    output = _new_output_path(spark)
    log_reports.write_intervals(_id_records(spark, data_dir), output)
    return text.text_scan(spark, output).select("line")


INTERVAL_EXPORT_SQL = f"""WITH {ID_LOG_CTES}
SELECT id || chr(9) || start_raw || ':' || end_raw AS line FROM strict_up"""


def _read_line_positions(
    spark: SparkSession, output: str, machine_type: str
) -> DataFrame:
    lines = text.split_pairs(text.read_shards(spark, output))
    return lines.select(
        col("key").cast(machine_type).alias("machine"), "shard", "line_no"
    )


def sorted_export_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's position in the exported totals; each shard is sorted numerically."""
    output = _new_output_path(spark)
    log_reports.write_totals(uptime_sum_by_id(spark, data_dir), output, SHARDS)
    return _read_line_positions(spark, output, "bigint")


def sorted_export_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's position in the report; each shard is sorted lexicographically."""
    output = _new_output_path(spark)
    report = log_reports.build_report_rows(named_profiles(Tables(spark, data_dir)))
    log_reports.write_report(report, output, SHARDS)
    return _read_line_positions(spark, output, "string")
