"""Variants of the availability report with different thresholds, periods and groupings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from upledger.functions.clock import epoch_day, duration_truncate_last
from upledger.functions.daysets import count_days, day_bit, day_block
from upledger.functions.numbers import sum_if
from upledger.operators import profiles, timeline
from upledger.operators.feed import valid_up_intervals, up_spans, with_inventory
from upledger.operators.fixes import UPSERT, get_latest_fixes
from upledger.operators.frames import union_by_name
from upledger.operators.profiles import DEFAULT_THRESHOLDS, Thresholds
from upledger.operators.ranking import cumulative_window

DAY_CHOICES = (1, 30, 90, 180, 270, 300, 330, 365)
AVERAGE_CHOICES = (0, 1800, 3600, 7200, 14400, 28800)


def feed_profiles(feed: DataFrame) -> DataFrame:
    """Compute the availability report metrics for each ``machine_id`` in the feed."""
    return profiles.profiles(valid_up_intervals(feed), "machine_id")


def threshold_sweep(
    feed: DataFrame,
    day_choices: Sequence[int] = DAY_CHOICES,
    average_choices: Sequence[int] = AVERAGE_CHOICES,
) -> DataFrame:
    """Return the count and total uptime of qualifying machines for each pair of thresholds.

    Machines are first bucketed by the highest thresholds they meet, so each pair is evaluated on a
    few dozen rows instead of every machine. A placeholder row keeps all pairs if the feed is empty.
    """

    def max_threshold_met(value: Column, choices: Sequence[int]) -> Column:
        return coalesce(
            *(
                when(value >= threshold, threshold)
                for threshold in sorted(choices, reverse=True)
            )
        )

    buckets = (
        feed_profiles(feed)
        .groupBy(
            max_threshold_met(col("active_days"), day_choices).alias("days"),
            max_threshold_met(profiles.avg_daily_seconds(), average_choices).alias(
                "average"
            ),
        )
        .agg(count("*").alias("machines"), F.sum("total_seconds").alias("seconds"))
    )
    placeholder_row = feed.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("machines")
    )
    is_qualified = (col("days") >= col("min_days")) & (
        col("average") >= col("min_avg_seconds")
    )
    return (
        union_by_name(buckets, placeholder_row)
        .withColumn("min_days", explode(lit(list(day_choices))))
        .withColumn("min_avg_seconds", explode(lit(list(average_choices))))
        .groupBy("min_days", "min_avg_seconds")
        .agg(
            sum_if(is_qualified, "machines").alias("qualified"),
            (F.sum("machines") - sum_if(is_qualified, "machines")).alias(
                "out_of_range"
            ),
            sum_if(is_qualified, "seconds").alias("qualified_seconds"),
        )
    )


def qualification_history(
    feed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return when each machine first qualified, how often it lapsed, and if it still qualifies.

    A machine is evaluated on its cumulative totals after each active day. Rows are aggregated
    by day first, so the window processes one row per day regardless of record volume.
    """
    by_day = Window.partitionBy("machine_id").orderBy("day")
    history = (
        valid_up_intervals(feed)
        .groupBy("machine_id", epoch_day("start_s").alias("day"))
        .agg(profiles.total_seconds().alias("seconds"))
        .withColumns(
            {
                "total_seconds": F.sum("seconds").over(cumulative_window(by_day)),
                "active_days": row_number().over(by_day),
            }
        )
    )
    is_qualified = thresholds.met()
    was_qualified = thresholds.met(
        col("total_seconds") - col("seconds"), col("active_days") - 1
    )
    return (
        history.groupBy("machine_id")
        .agg(
            F.min("day").alias("first_day"),
            F.min(when(is_qualified, col("day"))).alias("qualified_day"),
            min_by("total_seconds", when(is_qualified, col("day"))).alias(
                "seconds_then"
            ),
            count_if(was_qualified & ~is_qualified).alias("lapses"),
            max_by(is_qualified, "day").alias("still_qualified"),
        )
        .filter(col("qualified_day").isNotNull())
    )


def rolling_report(
    feed: DataFrame,
    window_days: int = 365,
    step_days: int = 30,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the availability report over trailing windows ending at multiples of ``step_days``.

    Days that belong to the same windows are pre-aggregated into panes, and only those are exploded.
    """
    day = epoch_day("start_s")

    def floor_to_step(day_number: Column) -> Column:
        return day_number - pmod(day_number, lit(step_days))

    panes = (
        valid_up_intervals(feed)
        .groupBy(
            "machine_id",
            day_block(day),
            floor_to_step(day + step_days - 1).alias("first_end"),
            floor_to_step(day + window_days - 1).alias("last_end"),
        )
        .agg(bit_or(day_bit(day)).alias("day_bits"), profiles.total_seconds())
        .filter(col("first_end") <= col("last_end"))
    )
    window_ends = explode(
        sequence("first_end", "last_end", lit(step_days).cast("bigint"))
    )
    return (
        panes.withColumn("window_end_day", window_ends)
        .groupBy("window_end_day", "machine_id")
        .agg(
            count_days("day_bits").alias("active_days"),
            F.sum("total_seconds").alias("total_seconds"),
        )
        .filter(thresholds.met())
        .withColumn("avg_hours", profiles.avg_daily_hours())
    )


def covered_day_report(
    feed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute an availability report that counts every day on which a machine was up.

    The standard report counts only the days on which intervals start, shown here as
    ``start_days``, and so misses machines that never restart.
    """
    covered = (
        timeline.machine_days(feed)
        .groupBy("machine_id")
        .agg(count("*").alias("covered_days"), F.sum("up_seconds").alias("up_seconds"))
        .filter(thresholds.met("up_seconds", "covered_days"))
    )
    return covered.join(
        profiles.profiles(up_spans(feed), "machine_id"), "machine_id"
    ).select(
        "machine_id",
        "covered_days",
        col("active_days").alias("start_days"),
        "up_seconds",
        profiles.avg_daily_hours("up_seconds", "covered_days").alias("avg_hours"),
    )


def top_machines_per_site(
    feed: DataFrame,
    machines: DataFrame,
    top_n: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each site's ``top_n`` qualified machines by uptime; null sites form one group.

    Spark applies the rank limit on ``place`` before the shuffle, so a large site costs no more.
    """
    qualified = profiles.qualified_machines(feed_profiles(feed), thresholds)
    by_uptime_desc = Window.partitionBy("site_id").orderBy(
        desc("total_seconds"), desc("active_days"), "machine_id"
    )
    return (
        with_inventory(qualified, machines, "site_id", "machine_name")
        .withColumn("place", row_number().over(by_uptime_desc))
        .filter(col("place") <= top_n)
        .select(
            "machine_id",
            "site_id",
            "place",
            "machine_name",
            "total_seconds",
            "active_days",
        )
    )


def fleet_rollup(
    feed: DataFrame,
    machines: DataFrame,
    sites: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate machine counts and uptime by area, site and kind, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null value.
    """
    levels = ("area", "site_id", "kind")
    return (
        with_inventory(feed_profiles(feed), machines, "site_id", "kind")
        .join(sites.select("site_id", "area"), "site_id", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("machines"),
            count_if(thresholds.met()).alias("qualified"),
            F.sum("total_seconds").alias("total_seconds"),
            F.sum("active_days").alias("machine_days"),
        )
        .select(
            "depth", *levels, "machines", "qualified", "total_seconds", "machine_days"
        )
    )


def active_day_streaks(feed: DataFrame) -> DataFrame:
    """Return each machine's number of active-day streaks, longest streak and longest gap."""
    by_day = Window.partitionBy("machine_id").orderBy("day")
    days = (
        valid_up_intervals(feed)
        .select("machine_id", epoch_day("start_s").alias("day"))
        .distinct()
    )
    streaks = (
        days.withColumns(
            {
                "streak": col("day") - row_number().over(by_day),
                "idle_before": col("day") - lag("day").over(by_day) - 1,
            }
        )
        .groupBy("machine_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("from_day"),
            F.max("idle_before").alias("idle_before"),
        )
    )
    return streaks.groupBy("machine_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        min_by("from_day", struct(-col("days"), "from_day")).alias("longest_from"),
        coalesce(F.max("idle_before"), lit(0)).alias("longest_break"),
    )


def correction_impact(
    feed: DataFrame, fixes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return machines whose uptime or active days the fixes change, and the effect on qualification.

    Records are deduplicated, and both states are aggregated in one pass: a record belongs to the
    old state, and to the new one unless a fix replaces it; an upsert belongs only to the new one.
    """
    latest_fixes = get_latest_fixes(fixes)
    interval_cols = ("machine_id", "start_s", "end_s")
    records = (
        valid_up_intervals(feed)
        .select("rec", *interval_cols)
        .distinct()
        .join(latest_fixes.select("rec", "fix_id"), "rec", "left")
        .select(
            *interval_cols, lit(True).alias("old"), col("fix_id").isNull().alias("new")
        )
    )
    upserts = valid_up_intervals(latest_fixes.filter(col("fix_kind") == UPSERT)).select(
        *interval_cols, lit(False).alias("old"), lit(True).alias("new")
    )
    states = ("old", "new")
    day = epoch_day("start_s")
    seconds = duration_truncate_last("start_s", "end_s")
    was_qualified, is_qualified = (
        thresholds.met(f"{state}_seconds", f"{state}_days") for state in states
    )
    effect = (
        when(was_qualified & is_qualified, "stays_in")
        .when(was_qualified, "leaves")
        .when(is_qualified, "enters")
        .otherwise("stays_out")
    )
    return (
        union_by_name(records, upserts)
        .groupBy("machine_id", day_block(day))
        .agg(
            *(
                sum_if(col(state), seconds).alias(f"{state}_seconds")
                for state in states
            ),
            *(bit_or(when(col(state), day_bit(day))).alias(state) for state in states),
        )
        .groupBy("machine_id")
        .agg(
            *(F.sum(f"{state}_seconds").alias(f"{state}_seconds") for state in states),
            *(count_days(state).alias(f"{state}_days") for state in states),
        )
        .filter("old_seconds != new_seconds OR old_days != new_days")
        .withColumn("effect", effect)
    )
