"""Data quality checks on raw text logs: input the two jobs would fail on, drop or double-count."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from upledger.functions.clock import epoch_day, duration_truncate_last
from upledger.functions.daysets import count_days, day_bit, day_block
from upledger.functions.numbers import parse_integer, quotient, sum_if, sum_or_zero
from upledger.operators import parsing, profiles
from upledger.operators.feed import valid_up_intervals
from upledger.operators.frames import skew_join, union_by_name
from upledger.operators.ranking import with_running_total
from upledger.sources.scratch import materialize

LINE_CLASSES = ("short", "indented", "comment", "other_type", "bad_time", "good")

# Lines of a file are numbered in chunks of this many bytes, with at most one task per chunk.
CHUNK_BYTES = 4 * 1024 * 1024


def fatal_lines(records: DataFrame) -> DataFrame:
    """Return the location, reason and text of each parsed log line that would fail its job."""
    return parsing.filter_fatal(records).select(
        "file_name", "byte_offset", "reason", "line"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the lines of each named log file by class.

    A line is counted in the first matching class of ``LINE_CLASSES``. ``machines``,
    ``first_start`` and ``last_start`` describe the ``good`` lines, the only ones that add uptime.
    """
    line_class = (
        when(parsing.is_short(), "short")
        .when(parsing.is_indented(), "indented")
        .when(parsing.is_comment(), "comment")
        .when(~parsing.is_up(), "other_type")
        .when(col("start_s").isNull(), "bad_time")
        .otherwise("good")
    )
    is_valid = col("line_class") == "good"
    start = when(is_valid, col("start_s").cast("bigint"))
    per_machine = (
        parsing.parse_times_lenient(parsing.parse_space_runs(lines))
        .withColumn("line_class", line_class)
        .groupBy("file_name", "line_class", when(is_valid, col("machine")))
        .agg(
            count("*").alias("lines"),
            F.min(start).alias("first"),
            F.max(start).alias("last"),
        )
    )
    return per_machine.groupBy("file_name").agg(
        F.sum("lines").alias("total_lines"),
        *(
            sum_if(col("line_class") == name, "lines").alias(f"{name}_lines")
            for name in LINE_CLASSES
        ),
        count_if(is_valid).alias("machines"),
        F.min("first").alias("first_start"),
        F.max("last").alias("last_start"),
    )


def find_duplicate_files(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Find files with the same lines in the same order, treating the lowest name as the original.

    Files are compared only if they match on ``group_cols``. An order-independent checksum rules
    out nearly every file without shuffling lines. Only files with matching checksums have
    their lines numbered and compared by SHA-256.
    """
    file_keys = [*group_cols, "file_name"]
    checksum = struct(*group_cols, count("*"), bit_xor(xxhash64("line"))).alias(
        "checksum"
    )
    file_checksums = materialize(lines.groupBy(*file_keys).agg(checksum))
    duplicate_checksums = (
        file_checksums.groupBy("checksum").count().filter(col("count") > 1)
    )
    candidates = file_checksums.join(
        duplicate_checksums, "checksum", "left_semi"
    ).select(*file_keys)
    digests = materialize(
        _ordered_digests(
            skew_join(lines, candidates, file_keys, "left_semi"), file_keys
        )
    )
    originals = digests.groupBy(*group_cols, "digest").agg(
        F.min("file_name").alias("original_name")
    )
    return (
        digests.join(originals, [*group_cols, "digest"])
        .filter(col("file_name") != col("original_name"))
        .select(*file_keys, "original_name", "line_count")
    )


def rule_set_differences(lines: DataFrame) -> DataFrame:
    """Find machines in a numeric-id log whose uptime differs between strict and lenient parsing.

    The rules differ in field splitting, in truncating fractions, and in whether 7 and 007 are the
    same machine; ``spellings`` counts the variants of an id under the lenient rules.
    """
    strict = profiles.uptime_totals(
        parsing.drop_fatal(parsing.strict_intervals(lines)), "machine"
    ).select("machine", col("total_seconds").alias("strict_seconds"))
    lenient = (
        parsing.drop_fatal(parsing.lenient_intervals(lines))
        .groupBy("machine")
        .agg(profiles.total_seconds())
        .groupBy(parse_integer("machine").alias("machine"))
        .agg(
            F.sum("total_seconds").alias("lenient_seconds"),
            count("*").alias("spellings"),
        )
    )
    totals_match = col("strict_seconds").eqNullSafe(col("lenient_seconds"))
    return (
        strict.join(lenient, "machine", "full")
        .filter(col("machine").isNotNull() & (~totals_match | (col("spellings") > 1)))
        .select(
            "machine",
            "strict_seconds",
            "lenient_seconds",
            (col("strict_seconds") - col("lenient_seconds")).alias("difference"),
            coalesce("spellings", lit(0)).alias("spellings"),
        )
    )


def find_name_variants(lines: DataFrame) -> DataFrame:
    """Find machine names with multiple spellings in a log, and the effect on their active days.

    Spellings are grouped if they differ only in ASCII case or, for numbers, in leading
    zeros. ``main_days`` is the reported day count for the most frequent spelling, and
    ``merged_days`` is the count with all spellings merged.
    """
    day = epoch_day("start_s")
    day_bits = bit_or("day_bits").alias("day_bits")
    blocks = materialize(
        parsing.valid_named_intervals(lines)
        .groupBy("machine", day_block(day).alias("block"))
        .agg(count("*").alias("lines"), bit_or(day_bit(day)).alias("day_bits"))
        .withColumn("folded_name", _normalize_name("machine"))
    )
    by_frequency = struct(-col("lines"), "machine", "days")
    names_with_variants = (
        blocks.groupBy("folded_name", "machine")
        .agg(F.sum("lines").alias("lines"), count_days("day_bits").alias("days"))
        .groupBy("folded_name")
        .agg(count("*").alias("spellings"), F.min(by_frequency).alias("main"))
        .filter(col("spellings") > 1)
    )
    merged_blocks = blocks.groupBy("folded_name", "block").agg(day_bits)
    merged_days = merged_blocks.groupBy("folded_name").agg(
        count_days("day_bits").alias("merged_days")
    )
    return names_with_variants.join(merged_days, "folded_name").select(
        "folded_name",
        "spellings",
        col("main.machine").alias("main_spelling"),
        col("main.days").alias("main_days"),
        "merged_days",
    )


def reconcile_with_feed(
    lines: DataFrame, feed: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return mismatches between the named log and the typed feed, by machine name and day.

    Machines that share an inventory name are combined, and those without a name are excluded.
    Most machines have only one or two intervals a day, so pre-aggregating each side would barely
    reduce the data and would hold each day twice. Instead, names are joined to the feed first,
    and a single aggregation sums both sources.
    """

    def select_durations(
        intervals: DataFrame, key: Column | str, source: str
    ) -> DataFrame:
        return intervals.select(
            key,
            epoch_day("start_s").alias("day_no"),
            duration_truncate_last("start_s", "end_s").alias(f"{source}_seconds"),
        )

    name = col("machine").alias("machine_name")
    log_by_name = select_durations(parsing.valid_named_intervals(lines), name, "log")
    feed_by_id = select_durations(valid_up_intervals(feed), "machine_id", "feed")
    name_lookup = machines.select("machine_id", "machine_name").dropna()
    feed_by_name = skew_join(feed_by_id, name_lookup, ["machine_id"], "inner").drop(
        "machine_id"
    )
    aggregations = [
        agg_fn(f"{source}_seconds").alias(f"{source}_{metric}")
        for metric, agg_fn in (("intervals", count), ("seconds", sum_or_zero))
        for source in ("log", "feed")
    ]
    status = (
        when(col("feed_intervals") == 0, "log_only")
        .when(col("log_intervals") == 0, "feed_only")
        .otherwise("differs")
    )
    return (
        union_by_name(log_by_name, feed_by_name)
        .groupBy("machine_name", "day_no")
        .agg(*aggregations)
        .filter("log_intervals != feed_intervals OR log_seconds != feed_seconds")
        .withColumn("status", status)
    )


def _normalize_name(name_col: str) -> Column:
    lower_case = translate(name_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(lower_case, r"\A0+(?=[0-9]+\z)", "")


def _ordered_digests(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Compute each file's digest as the sums of four 60-bit parts of each numbered line's SHA-256."""
    chunk = quotient("byte_offset", CHUNK_BYTES)
    numbered = with_running_total(lines, file_keys, chunk, ["byte_offset"])
    hashed = numbered.withColumn(
        "hash", sha2(concat_ws(" ", "running_total", "line"), 256)
    )
    digest_parts = [
        F.sum(conv(substring("hash", start_pos, 15), 16, 10).cast("decimal(28, 0)"))
        for start_pos in (1, 16, 31, 46)
    ]
    return hashed.groupBy(*file_keys).agg(
        count("*").alias("line_count"), array(*digest_parts).alias("digest")
    )
