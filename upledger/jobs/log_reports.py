"""The two text-to-text jobs: total uptime by id, and the availability report by name.

Both take an input path, an output folder and a shard count. With zero shards they export the up
intervals instead of aggregating them. A line with a fatal parse error fails the job and leaves no
output folder, unless a quarantine folder is given for such lines. Existing folders are rejected.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from upledger.functions import wording
from upledger.operators import parsing, profiles
from upledger.operators.profiles import DEFAULT_THRESHOLDS, Thresholds
from upledger.operators.quarantine import (
    QUARANTINE_SCHEMA,
    QUARANTINE_KEY,
    quarantined_lines,
    valid_groups,
    tag_fatal,
)
from upledger.sources import text
from upledger.sources.folders import Folder, all_or_nothing
from upledger.sources.scratch import materialize


def run_total_uptime(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shards: int,
    quarantine_path: str | None = None,
) -> None:
    """Write ``machine<TAB>total_seconds`` for every machine that was up in a numeric-id log."""
    _validate_shard_count(shards)
    with _atomic_output_paths(spark, output_path, quarantine_path) as (
        output,
        quarantine,
    ):
        records = parsing.intervals_by_id(text.text_scan(spark, input_path))
        if shards == 0:
            _export_intervals(records, output, quarantine)
        else:
            totals = _summarize(
                parsing.strict_times(records), profiles.uptime_totals, quarantine
            )
            write_totals(totals, output, shards)


def run_availability_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shards: int,
    quarantine_path: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> int:
    """Write a report entry for every machine that meets the thresholds in a log keyed by name.

    Prints and returns the number of machines that were up at some time but did not qualify.
    """
    _validate_shard_count(shards)
    out_of_range_count = 0
    with _atomic_output_paths(spark, output_path, quarantine_path) as (
        output,
        quarantine,
    ):
        records = parsing.intervals_by_name(text.text_scan(spark, input_path))
        if shards == 0:
            _export_intervals(records, output, quarantine)
        else:
            intervals = parsing.parse_times_lenient(records)
            machines = _summarize(intervals, profiles.profiles, quarantine, reused=True)
            write_report(build_report_rows(machines, thresholds), output, shards)
            out_of_range_count = profiles.count_out_of_range(
                machines, thresholds
            ).first()[0]
    print(wording.OUT_OF_RANGE_MESSAGE % out_of_range_count)
    return out_of_range_count


def build_report_rows(
    machines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the typed rows of the availability report from machine profiles."""
    qualified = profiles.qualified_machines(machines, thresholds)
    with_hours = qualified.withColumn("avg_hours", profiles.avg_daily_hours())
    return with_hours.select(*wording.REPORT_ENTRY_FIELDS)


def write_totals(totals: DataFrame, path: str, shards: int) -> None:
    """Write totals to at most ``shards`` files, each sorted by id in ascending order."""
    partitioned = text.repartition_and_sort_by_key(totals, "machine", shards)
    text.write_pairs(partitioned, "machine", "total_seconds", path)


def write_report(report: DataFrame, path: str, shards: int) -> None:
    """Write report entries to at most ``shards`` files, each sorted by name in ascending order."""
    partitioned = text.repartition_and_sort_by_key(report, "machine", shards)
    text.write_pairs(partitioned, "machine", wording.format_report_entry(), path)


def write_intervals(records: DataFrame, path: str) -> None:
    """Write ``machine<TAB>start:end`` for every record, without a shuffle."""
    text.write_pairs(records, "machine", wording.format_interval(), path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals output as ``machine`` and ``total_seconds``."""
    return text.split_pairs(text.text_scan(spark, path)).select(
        col("key").cast("bigint").alias("machine"),
        col("value").cast("bigint").alias("total_seconds"),
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written report back into typed rows."""
    return text.split_pairs(text.text_scan(spark, path)).select(
        *wording.parse_report_entry("value")
    )


def read_intervals(
    spark: SparkSession, path: str, machine_type: str = "string"
) -> DataFrame:
    """Read exported intervals as ``machine`` and ``times``."""
    read_lines = text.written_lines if machine_type == "string" else text.text_scan
    return text.split_pairs(read_lines(spark, path)).select(
        col("key").cast(machine_type).alias("machine"), col("value").alias("times")
    )


def _validate_shard_count(shards: int) -> None:
    if shards < 0:
        raise ValueError(f"the shard count must not be negative, got {shards}")


@contextmanager
def _atomic_output_paths(
    spark: SparkSession, output_path: str, quarantine_path: str | None
) -> Iterator[tuple[str, str | None]]:
    """Yield staging paths for the output and quarantine, committed only if the job succeeds."""
    if quarantine_path and f"{quarantine_path}/".startswith(
        f"{output_path.rstrip('/')}/"
    ):
        raise ValueError("the quarantine must lie outside the output folder")
    quarantine_context = (
        all_or_nothing(spark, quarantine_path) if quarantine_path else nullcontext()
    )
    with all_or_nothing(spark, output_path) as output, quarantine_context as quarantine:
        yield output, quarantine


def _summarize(
    intervals: DataFrame,
    aggregate: Callable[..., DataFrame],
    quarantine_path: str | None,
    reused: bool = False,
) -> DataFrame:
    """Aggregate per machine in one pass over the log, regardless of the number of outputs."""
    if quarantine_path is None:
        machines = aggregate(parsing.fail_on_fatal(intervals), "machine")
        return materialize(machines) if reused else machines
    groups = materialize(aggregate(tag_fatal(intervals), "machine", QUARANTINE_KEY))
    quarantined_lines(groups).write.parquet(quarantine_path)
    return valid_groups(groups)


def _export_intervals(
    records: DataFrame, path: str, quarantine_path: str | None
) -> None:
    """Export intervals in one pass, staging any quarantined lines as JSON in a separate partition.

    ``path`` is a staging path, so its sibling folders are cleaned up when the job ends.
    """
    if quarantine_path is None:
        write_intervals(parsing.fail_on_fatal(records), path)
        return
    spark = records.sparkSession
    is_fatal = col("fatal").isNotNull()
    quarantine_json = to_json(struct("file_name", col("fatal").alias("reason"), "line"))
    line = when(is_fatal, quarantine_json).otherwise(
        text.format_pair("machine", wording.format_interval())
    )
    staging_folder = Folder(spark, f"{path}-both")
    records.select(line, is_fatal.alias("fatal")).write.partitionBy("fatal").text(
        staging_folder.path
    )
    valid_folder = staging_folder / "fatal=false"
    fatal_folder = staging_folder / "fatal=true"
    for folder in (valid_folder, fatal_folder):
        folder.create()
    valid_folder.move_to(Folder(spark, path))
    Folder(spark, path).publish("_SUCCESS", "")
    spark.read.schema(QUARANTINE_SCHEMA).json(fatal_folder.path).write.parquet(
        quarantine_path
    )
