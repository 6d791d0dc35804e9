"""Per-machine uptime aggregates and availability thresholds.

Intervals are summed as reported: duplicates and overlaps are double-counted, reversed intervals
have negative durations, and only an interval's start day counts as active. See
``operators.spans`` for the alternative that counts each second once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from upledger.functions.clock import (
    HOUR,
    epoch_day,
    duration_truncate_first,
    duration_truncate_last,
)
from upledger.functions.daysets import (
    calendar_size,
    calendar_union,
    count_days,
    day_bit,
    day_block,
)
from upledger.functions.numbers import as_column, sum_or_zero


def avg_daily_seconds(
    seconds: Column | str = "total_seconds", days: Column | str = "active_days"
) -> Column:
    """Return average seconds per active day, or 0 with no active days. May exceed 24 hours."""
    return coalesce(try_divide(seconds, days), lit(0.0))


def avg_daily_hours(
    seconds: Column | str = "total_seconds", days: Column | str = "active_days"
) -> Column:
    """Return average hours per active day, without rounding."""
    return avg_daily_seconds(seconds, days) / HOUR


@dataclass(frozen=True)
class Thresholds:
    """Inclusive minimums that a machine must meet to appear in the availability report."""

    min_days: int = 300
    min_avg_seconds: int = HOUR

    def met(
        self,
        seconds: Column | str = "total_seconds",
        days: Column | str = "active_days",
    ) -> Column:
        """Return whether the given uptime and active day count meet both thresholds."""
        meets_min_days = as_column(days) >= self.min_days
        return meets_min_days & (
            avg_daily_seconds(seconds, days) >= self.min_avg_seconds
        )

    def verdict(self) -> Column:
        """Return ``qualified`` or the reason the profile does not qualify."""
        below_min_days = col("active_days") < self.min_days
        below_min_avg = avg_daily_seconds() < self.min_avg_seconds
        return (
            when(self.met(), "qualified")
            .when(col("active_days") == 0, "no_good_times")
            .when(below_min_days & below_min_avg, "both")
            .when(below_min_days, "few_days")
            .otherwise("low_average")
        )


DEFAULT_THRESHOLDS = Thresholds()


def total_seconds(sum_type: str = "bigint") -> Column:
    """Aggregate: total duration in whole seconds of the intervals with valid timestamps."""
    seconds = duration_truncate_last("start_s", "end_s").cast(sum_type)
    return sum_or_zero(seconds).alias("total_seconds")


def first_start() -> Column:
    """Aggregate: earliest start time in whole seconds, or null if no interval is valid."""
    return F.min(col("start_s").cast("bigint")).alias("first_start")


def last_end() -> Column:
    """Aggregate: latest end time in whole seconds, clamped to a minimum of 0."""
    return greatest(F.max(col("end_s").cast("bigint")), lit(0)).alias("last_end")


def uptime_totals(
    intervals: DataFrame, *keys: Column | str, sum_type: str = "bigint"
) -> DataFrame:
    """Compute ``total_seconds`` and ``intervals`` per key, truncating times to seconds first."""
    return intervals.groupBy(*keys).agg(
        F.sum(duration_truncate_first("start_s", "end_s").cast(sum_type)).alias(
            "total_seconds"
        ),
        count("*").alias("intervals"),
    )


def block_profiles(
    intervals: DataFrame, *keys: str, sum_type: str = "bigint"
) -> DataFrame:
    """Build a fixed-size partial profile per key and 64-day ``block``, with a ``day_bits`` mask."""
    day = epoch_day("start_s")
    return intervals.groupBy(*keys, day_block(day).alias("block")).agg(
        count("*").alias("intervals"),
        total_seconds(sum_type),
        bit_or(day_bit(day)).alias("day_bits"),
        first_start(),
        last_end(),
    )


def merge_block_profiles(partials: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up partial profiles to a coarser key, counting each active day once."""
    day_bits = bit_or("day_bits").alias("day_bits")
    return partials.groupBy(*keys, "block").agg(day_bits, *merge_aggregates())


def finalize_profiles(partials: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate partial profiles into one profile per key."""
    active_days = count_days("day_bits").alias("active_days")
    return partials.groupBy(*keys).agg(active_days, *merge_aggregates())


def profiles(intervals: DataFrame, *keys: str) -> DataFrame:
    """Compute an uptime profile for each key.

    A profile has ``intervals``, ``total_seconds``, ``active_days``, ``first_start`` and
    ``last_end``. Both shuffles carry only partial aggregates, so even a heavily skewed key costs
    at most one row per input partition and block.
    """
    return finalize_profiles(block_profiles(intervals, *keys), *keys)


def mergeable_profiles(
    intervals: DataFrame, *keys: str, sum_type: str = "bigint"
) -> DataFrame:
    """Build profiles that store active days in a ``calendar`` map to allow incremental merges."""
    entry = when(col("block").isNotNull(), struct("block", "day_bits"))
    calendar = map_from_entries(collect_list(entry)).alias("calendar")
    partials = block_profiles(intervals, *keys, sum_type=sum_type)
    return partials.groupBy(*keys).agg(calendar, *merge_aggregates())


def merge_profiles(partials: DataFrame, key: str, *max_cols: str) -> DataFrame:
    """Merge a small number of mergeable profiles per key, taking the maximum of ``max_cols``."""
    null_calendar = lit(None).cast(partials.schema["calendar"].dataType)
    calendar = aggregate(collect_list("calendar"), null_calendar, calendar_union).alias(
        "calendar"
    )
    max_aggs = (F.max(name).alias(name) for name in max_cols)
    return partials.groupBy(key).agg(calendar, *merge_aggregates(), *max_aggs)


def merge_with_stored(
    incoming: DataFrame, stored: DataFrame, key: str, *max_cols: str
) -> DataFrame:
    """Merge each ``incoming`` mergeable profile with the ``stored`` profile for its key, if any.

    Additional columns listed in ``max_cols`` take the greater of the two values.
    """
    history = stored.select(key, struct("*").alias("old"))

    def sum_with_stored(name: str) -> Column:
        return col(name) + coalesce(f"old.{name}", lit(0))

    merged_cols = {
        "intervals": sum_with_stored("intervals"),
        "total_seconds": sum_with_stored("total_seconds"),
        "first_start": least("first_start", "old.first_start"),
        **{name: greatest(name, f"old.{name}") for name in ("last_end", *max_cols)},
        "calendar": calendar_union(col("calendar"), col("old.calendar")),
    }
    merged = incoming.join(history, key, "left").withColumns(merged_cols).drop("old")
    return merged.withColumn("active_days", calendar_size("calendar"))


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge all partial profile metrics except days."""
    return [
        F.sum("intervals").alias("intervals"),
        F.sum("total_seconds").alias("total_seconds"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    ]


def qualified_machines(
    profiles_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the profiles that meet the thresholds."""
    return profiles_df.filter(thresholds.met())


def count_out_of_range(
    profiles_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a single row with the number of profiles that do not meet the thresholds.

    Uses an aggregate rather than an accumulator so that task retries cannot inflate the count.
    """
    return profiles_df.agg(count_if(~thresholds.met()).alias("out_of_range_machines"))
