"""Anomaly and change point detection on daily machine uptime."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from upledger.functions.clock import HOUR
from upledger.operators import timeline
from upledger.operators.ranking import cumulative_window


def detect_anomalous_days(
    feed: DataFrame,
    min_days: int = 30,
    mad_multiplier: int = 5,
    min_difference: int = HOUR,
) -> DataFrame:
    """Find outliers in each machine's daily uptime using the median absolute deviation (MAD).

    Only days with uptime are considered, and only for machines with at least ``min_days`` of them.
    """
    machine_window = Window.partitionBy("machine_id")

    def lower_median(column: str) -> Column:
        median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")
        return median.over(machine_window).cast("bigint")

    threshold = greatest(col("spread_seconds") * mad_multiplier, lit(min_difference))
    direction = when(col("up_seconds") > col("usual_seconds"), "high").otherwise("low")
    return (
        timeline.machine_days(feed)
        .withColumns(
            {
                "days": count("*").over(machine_window),
                "usual_seconds": lower_median("up_seconds"),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("difference", F.abs(col("up_seconds") - col("usual_seconds")))
        .withColumn("spread_seconds", lower_median("difference"))
        .filter(col("difference") > threshold)
        .select(
            "machine_id",
            "day_no",
            "up_seconds",
            "usual_seconds",
            "spread_seconds",
            direction.alias("direction"),
        )
    )


def detect_change_points(
    feed: DataFrame, min_days: int = 56, min_segment_days: int = 14
) -> DataFrame:
    """Find the strongest change point in each machine's daily uptime using CUSUM.

    Let n be the number of days from the machine's first active day to its last, and S(k) the
    uptime in seconds over the first k days. The split is the k, at least ``min_segment_days`` from
    either end, that maximises ``|n S(k) - k S(n)|``.

    S is constant across idle days, so the score peaks at one end of each gap and idle days need no
    rows. Each active day has two candidate splits: just after it and just before the next active
    day. The better one is selected within the row, so the days are sorted only once.
    """
    machine_window = Window.partitionBy("machine_id")
    ordered_window = machine_window.orderBy("day_no")
    first_day = F.min("day_no").over(machine_window)
    series = timeline.machine_days(feed).select(
        "machine_id",
        "day_no",
        lead("day_no").over(ordered_window).alias("next_day"),
        F.sum("up_seconds").over(cumulative_window(ordered_window)).alias("before"),
        F.sum("up_seconds").over(machine_window).alias("total"),
        first_day.alias("first_day"),
        (F.max("day_no").over(machine_window) - first_day + 1).alias("series_days"),
    )
    days, split = col("series_days"), col("split")
    min_split = greatest(col("day_no") - col("first_day") + 1, lit(min_segment_days))
    max_split = least(col("next_day") - col("first_day"), days - min_segment_days)

    def score(candidate_split: Column) -> Column:
        return F.abs(days * col("before") - candidate_split * col("total"))

    change_point = struct(
        "series_days",
        (col("first_day") + split).alias("change_day"),
        (col("before") / split).alias("mean_before"),
        ((col("total") - col("before")) / (days - split)).alias("mean_after"),
    )
    return (
        series.filter((days >= min_days) & (min_split <= max_split))
        .withColumn(
            "split",
            when(score(max_split) > score(min_split), max_split).otherwise(min_split),
        )
        .groupBy("machine_id")
        .agg(min_by(change_point, struct(-score(split), split)).alias("change"))
        .select("machine_id", "change.*")
    )
