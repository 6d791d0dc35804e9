"""Queries that run the two text jobs on the archived logs in a data directory.

Each query restores the archived lines as text files, runs the job on them with fatal lines
quarantined, and returns the job's output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from upledger.functions.wording import OUT_OF_RANGE_MESSAGE
from upledger.jobs import log_reports
from upledger.operators import parsing, profiles
from upledger.plans.sql_terms import ID_LOG_CTES, NAMED_LOG_CTES
from upledger.sources import text
from upledger.sources.scratch import materialize, create_scratch_folder
from upledger.sources.tables import Tables

SHARDS = 4


@dataclass(frozen=True)
class RunFolders:
    """Input, output and quarantine paths for one run of a text job."""

    log: str
    output: str
    quarantine: str


def restore_log(lines: DataFrame) -> RunFolders:
    """Write archived lines back to text files in a new scratch folder."""
    root = create_scratch_folder(lines.sparkSession, "log-job")
    folders = RunFolders(f"{root}/log", f"{root}/output", f"{root}/quarantine")
    text.write_lines(lines, folders.log)
    return folders


def named_profiles(tables: Tables) -> DataFrame:
    """Build a profile for each machine with at least one up record in the named log."""
    intervals = parsing.lenient_intervals(tables.named_lines)
    return profiles.profiles(parsing.drop_fatal(intervals), "machine").select(
        "machine",
        "total_seconds",
        "active_days",
        "first_start",
        "last_end",
        profiles.avg_daily_seconds().alias("avg_seconds"),
    )


def _run_total_uptime(spark: SparkSession, data_dir: str, shards: int) -> str:
    folders = restore_log(Tables(spark, data_dir).id_lines)
    log_reports.run_total_uptime(
        spark, folders.log, folders.output, shards, folders.quarantine
    )
    return folders.output


def _run_availability_report(spark: SparkSession, data_dir: str, shards: int) -> str:
    folders = restore_log(Tables(spark, data_dir).named_lines)
    log_reports.run_availability_report(
        spark, folders.log, folders.output, shards, folders.quarantine
    )
    return folders.output


def total_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total uptime in seconds for each machine in the numeric-id log."""
    return log_reports.read_totals(spark, _run_total_uptime(spark, data_dir, SHARDS))


TOTAL_UPTIME_SQL = f"WITH {ID_LOG_CTES} SELECT machine, total_seconds FROM totals"


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named-log machines with 300+ active days, averaging at least an hour per day."""
    return log_reports.read_report(
        spark, _run_availability_report(spark, data_dir, SHARDS)
    )


AVAILABILITY_REPORT_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT machine, avg_seconds / 3600 AS avg_hours, active_days, first_start, last_end
FROM profiles WHERE qualified"""


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the availability report with its shard and line number."""
    lines = text.read_shards(spark, _run_availability_report(spark, data_dir, SHARDS))
    return text.split_pairs(lines).select(
        col("key").alias("machine"), "line", "shard", "line_no"
    )


def out_of_range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines with up records that do not qualify for the report, and print the message."""
    message = format_string(OUT_OF_RANGE_MESSAGE, "out_of_range_machines")
    count_df = profiles.count_out_of_range(named_profiles(Tables(spark, data_dir)))
    result = materialize(count_df.withColumn("message", message))
    print(result.first().message)
    return result


OUT_OF_RANGE_COUNT_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT count(*) AS out_of_range_machines, 'Maquinas fora do intervalo: ' || count(*) AS message
FROM profiles WHERE NOT qualified"""


def interval_export_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric-id log's up intervals, as the total-uptime job exports them with no shards."""
    return log_reports.read_intervals(
        spark, _run_total_uptime(spark, data_dir, 0), "bigint"
    )


INTERVAL_EXPORT_BY_ID_SQL = f"""WITH {ID_LOG_CTES}
SELECT id AS machine, start_raw || ':' || end_raw AS times FROM strict_up"""


def interval_export_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the named log's up intervals by running the availability job with zero shards."""
    return log_reports.read_intervals(
        spark, _run_availability_report(spark, data_dir, 0)
    )


INTERVAL_EXPORT_BY_NAME_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT machine, start_raw || ':' || end_raw AS times FROM lenient_up"""


def machine_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's availability metrics and any reason it is excluded from the report."""
    verdict = profiles.DEFAULT_THRESHOLDS.verdict()
    return named_profiles(Tables(spark, data_dir)).withColumn("verdict", verdict)


MACHINE_PROFILES_SQL = f"""WITH {NAMED_LOG_CTES}
SELECT * EXCLUDE (qualified),
       CASE WHEN first_start IS NULL THEN 'no_good_times' WHEN qualified THEN 'qualified'
            WHEN avg_seconds >= 3600 THEN 'few_days' WHEN active_days >= 300 THEN 'low_average'
            ELSE 'both' END AS verdict
FROM profiles"""
