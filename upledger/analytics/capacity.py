"""Fleet capacity, concurrency and seasonality metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from upledger.functions.clock import DAY, HOUR
from upledger.functions.numbers import quotient
from upledger.operators import spans, timeline
from upledger.operators.feed import with_inventory_skewed, with_inventory


def hourly_capacity(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute active and continuously up machines, uptime and core seconds per site and hour.

    Instead of being exploded into one row per hour, each uptime span is split into at most three
    hour ranges with a constant contribution (its first hour, its last, and those between). A sweep
    line sums the ranges, and only the site-level results are exploded.
    """
    first_hour = quotient("start_s", HOUR)
    last_hour = quotient(col("end_s") - 1, HOUR)

    def build_hour_range(start_hour: Column, end_hour: Column) -> Column:
        seconds = least("end_s", (start_hour + 1) * HOUR) - greatest(
            "start_s", start_hour * HOUR
        )
        counted_by_next_span = quotient("next_start_s", HOUR).eqNullSafe(start_hour)
        return struct(
            start_hour.alias("start_s"),
            end_hour.alias("end_s"),
            (~counted_by_next_span).cast("int").alias("machines"),
            seconds.alias("up_seconds"),
        )

    range_structs = array(
        build_hour_range(first_hour, first_hour + 1),
        build_hour_range(first_hour + 1, last_hour),
        build_hour_range(greatest(last_hour, first_hour + 1), last_hour + 1),
    )
    ranges = (
        with_inventory_skewed(
            timeline.uptime_coverage(feed), machines, "site_id", "cores"
        )
        .select("site_id", "cores", inline(range_structs))
        .filter(spans.length() > 0)
        .withColumns(
            {
                "steady_machines": (col("up_seconds") == HOUR).cast("int"),
                "core_seconds": col("up_seconds") * greatest("cores", lit(0)),
            }
        )
    )
    metric_cols = ["machines", "steady_machines", "up_seconds", "core_seconds"]
    segments = spans.sweep(
        ranges, ["site_id"], metric_cols, width=spans.SLAB_SECONDS // HOUR
    )
    active_segments = segments.filter(col("machines") > 0)
    return active_segments.select(
        "site_id", spans.explode_periods(1).alias("hour_no"), *metric_cols
    )


def daily_concurrency(feed: DataFrame) -> DataFrame:
    """Compute the daily max, min and mean number of machines up at once, and the peak's start."""
    uptime_spans = timeline.uptime_coverage(feed).withColumn("level", lit(1))
    segments = spans.sweep(uptime_spans, [], ["level"], width=DAY)
    covers_full_day = F.sum(spans.length()) == DAY
    return segments.groupBy(col("slab").alias("day_no")).agg(
        F.max("level").alias("peak_machines"),
        min_by("start_s", struct(-col("level"), "start_s")).alias("peak_at"),
        when(covers_full_day, F.min("level")).otherwise(0).alias("low_machines"),
        (F.sum(col("level") * spans.length()) / DAY).alias("mean_machines"),
    )


def weekly_rhythm(feed: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute uptime and its weekly share by machine kind, local weekday (1 is Monday) and hour."""
    return (
        with_inventory(
            timeline.uptime_by_week_hour(feed, machines, sites), machines, "kind"
        )
        .groupBy(
            "kind",
            (quotient("week_hour", 24) + 1).cast("int").alias("weekday"),
            (col("week_hour") % 24).alias("local_hour"),
        )
        .agg(F.sum("up_seconds").alias("up_seconds"), count("*").alias("machines"))
        .withColumn(
            "share",
            col("up_seconds") / F.sum("up_seconds").over(Window.partitionBy("kind")),
        )
    )
