"""Consolidate both text logs and the feed into one uptime history per machine.

Each source is missing different records, so their union is more complete than any one of them.
The history also reports each source's coverage and how much is confirmed by a second source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct, unix_micros, when

from upledger.functions.numbers import ceil_quotient
from upledger.operators import asof, parsing, spans
from upledger.operators.feed import (
    EARLIEST_SECOND,
    LATEST_SECOND,
    plausible_spans,
    up_spans,
)
from upledger.operators.frames import union_by_name
from upledger.sources.scratch import materialize, write_table

UNKNOWN_MACHINE = "unknown_machine"
MICROS_PER_SECOND = 1_000_000


def consolidate(
    id_lines: DataFrame,
    named_lines: DataFrame,
    feed: DataFrame,
    machines: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write new ``quarantine`` and ``history`` tables under ``output_dir``; return the history.

    The quarantine holds fatal lines (with their text) and named intervals that match no machine
    (with their name and times), each with its ``source``, file, offset and ``reason``. Intervals
    with implausible or reversed times are ignored. Ids need not be in the inventory. Each log is
    parsed once.
    """
    id_records = _stage_records(parsing.strict_intervals(id_lines), "machine_id")
    named_records = _stage_records(
        parsing.lenient_intervals(named_lines), "machine_name"
    )
    resolved = materialize(
        resolve_machine_ids(
            plausible_spans(parsing.drop_fatal(named_records)), machines
        )
    )
    has_machine_id = col("machine_id").isNotNull()

    unmatched = resolved.filter(~has_machine_id).withColumn(
        "reason", lit(UNKNOWN_MACHINE)
    )
    union_by_name(
        _to_quarantine_rows(parsing.filter_fatal(id_records), "id_log", "line"),
        _to_quarantine_rows(parsing.filter_fatal(named_records), "named_log", "line"),
        _to_quarantine_rows(unmatched, "named_log", "machine_name", "start_s", "end_s"),
    ).write.parquet(f"{output_dir}/quarantine")

    history = merge_source_intervals(
        id_log=plausible_spans(parsing.drop_fatal(id_records)),
        named_log=resolved.filter(has_machine_id),
        feed=up_spans(feed),
    )
    return write_table(history, f"{output_dir}/history")


def resolve_machine_ids(intervals: DataFrame, machines: DataFrame) -> DataFrame:
    """Add the ``machine_id`` for ``machine_name`` as of each plausible ``start_s``, or null.

    A name maps to a machine from its registration time. A machine with no registration time is
    treated as registered from the beginning. Ties on registration time go to the lowest id.
    """
    micros = unix_micros("registered_at")
    min_micros, max_micros = (
        lit(s * MICROS_PER_SECOND) for s in (EARLIEST_SECOND, LATEST_SECOND)
    )
    valid_from = ceil_quotient(
        least(greatest(micros, min_micros), max_micros), MICROS_PER_SECOND
    )
    registration = struct(
        micros.isNull().alias("undated"), (-micros).alias("age"), "machine_id"
    )
    registrations = machines.filter(col("machine_name").isNotNull()).select(
        "machine_name", valid_from.alias("at"), registration.alias("event")
    )
    starts = intervals.withColumn("at", col("start_s"))
    joined = asof.with_last_event(starts, registrations, "machine_name")
    return joined.select(*intervals.columns, "event.machine_id")


def merge_source_intervals(**sources: DataFrame) -> DataFrame:
    """Merge the spans from all sources into maximal continuous intervals per machine.

    ``<source>_seconds`` counts the distinct seconds of an interval covered by that source, and
    ``confirmed_seconds`` those covered by at least two sources. Duplicate spans have no effect.
    """

    def add_source_flags(source: str) -> DataFrame:
        flags = (lit(int(name == source)).alias(name) for name in sources)
        return sources[source].select("machine_id", "start_s", "end_s", *flags)

    def seconds_if(condition: Column) -> Column:
        return when(condition, spans.length()).otherwise(0)

    segments = spans.sweep(
        union_by_name(*map(add_source_flags, sources)), ["machine_id"], list(sources)
    )
    source_count = sum((col(name) > 0).cast("int") for name in sources)
    totals = {f"{name}_seconds": seconds_if(col(name) > 0) for name in sources}
    totals["confirmed_seconds"] = seconds_if(source_count >= 2)
    covered = segments.filter(source_count > 0).withColumns(totals)
    merged = spans.merge(covered, "machine_id", list(totals))
    return merged.select("machine_id", "start_s", "end_s", *totals)


def _stage_records(records: DataFrame, machine_col: str) -> DataFrame:
    """Materialize parsed records, retaining the raw text only for fatal lines."""
    fatal_line = when(col("fatal").isNotNull(), col("line")).alias("line")
    content_cols = (col("machine").alias(machine_col), "start_s", "end_s")
    return materialize(
        records.select("file_name", "byte_offset", "fatal", fatal_line, *content_cols)
    )


def _to_quarantine_rows(
    records: DataFrame, source: str, *detail_cols: str
) -> DataFrame:
    lineage_cols = (lit(source).alias("source"), "file_name", "byte_offset")
    return records.select(*lineage_cols, "reason", *detail_cols)
