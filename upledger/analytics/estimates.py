"""Approximate aggregates from mergeable sketches, and machine sampling for experiments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from upledger.functions.clock import epoch_day, month_of, month_start, utc_month
from upledger.functions.numbers import ceil_quotient
from upledger.operators import spans
from upledger.operators.feed import (
    valid_up_intervals,
    filter_by_machines,
    with_inventory_skewed,
    up_spans,
    with_inventory,
    drop_null_machine_ids,
)
from upledger.operators.ranking import with_running_total
from upledger.sources.scratch import materialize

# Each daily sketch retains at most 2 ** 13 hashes (64 KB), for a standard error of about 1.1%.
SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_sketches(feed: DataFrame) -> DataFrame:
    """Compute the exact up-interval count and a Theta ``sketch`` of machine ids per start day.

    A Theta sketch depends only on the set of machines, so duplicates and row order do not affect
    the estimate. It is exact until it reaches capacity.
    """
    return (
        valid_up_intervals(feed)
        .groupBy(epoch_day("start_s").alias("day_no"))
        .agg(
            count("*").alias("intervals"),
            theta_sketch_agg("machine_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_machines(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct machines over trailing windows ending on each day of ``daily_sketches``."""

    def estimate_distinct(days: int) -> Column:
        merged_sketch = theta_union_agg(
            when(col("age") < days, col("sketch")), SKETCH_BITS
        )
        return theta_sketch_estimate(merged_sketch).alias(f"machines_{days}d")

    current_day_intervals = F.max(when(col("age") == 0, col("intervals")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy((col("day_no") + col("age")).alias("day_no"))
        .agg(
            current_day_intervals.alias("intervals"),
            *map(estimate_distinct, window_days),
        )
        .filter(col("intervals").isNotNull())
    )


def duration_quantiles(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Estimate quantiles of reported up-interval durations per site and start month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        spans.length(), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        with_inventory_skewed(up_spans(feed), machines, "site_id")
        .groupBy("site_id", month_start(month_of("start_s")).alias("month_start"))
        .agg(
            count("*").alias("intervals"),
            F.max(spans.length()).alias("longest"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the machines that sent at least ``min_share`` of a month's rows.

    Partial aggregation by machine and month reduces hot keys before the shuffle, so exact counts
    cost no more than a sketch.
    """
    counts = (
        drop_null_machine_ids(feed)
        .groupBy(utc_month("received_at").alias("month_start"), "machine_id")
        .agg(count("*").alias("estimated_rows"))
    )
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    is_heavy_hitter = col("estimated_rows") / col("month_rows") >= min_share
    return counts.join(monthly_totals, "month_start").filter(is_heavy_hitter)


def sample_machines(
    feed: DataFrame, machines: DataFrame, seed: int, downsample_factor: int = 10
) -> DataFrame:
    """Return a sample of reporting machines, stratified by kind.

    Exactly one in ``downsample_factor`` is selected, rounded up so each kind has at least one.
    Machines are ranked by a hash of the seed and their id, so the sample is deterministic and
    independent of row counts. ``weight`` is the number of machines each sampled one represents.
    """
    population = (
        drop_null_machine_ids(feed)
        .groupBy("machine_id")
        .agg(count("*").alias("row_count"))
    )
    hashed = materialize(with_inventory(population, machines, "kind")).withColumn(
        "lot", xxhash64(lit(seed).cast("bigint"), "machine_id")
    )
    ranked = with_running_total(
        hashed, ["kind"], shiftright("lot", 50), ["lot", "machine_id"]
    )
    sample_size = ceil_quotient("total", downsample_factor)
    return ranked.filter(col("running_total") <= sample_size).select(
        "machine_id", "kind", (col("total") / sample_size).alias("weight"), "row_count"
    )


def filter_feed_by_sample(sample: DataFrame, feed: DataFrame) -> DataFrame:
    """Return all feed rows for the sampled machines, unchanged."""
    return filter_by_machines(feed, sample)
