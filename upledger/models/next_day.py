"""Predict which machines will be up for at least an hour tomorrow, for workload placement."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    rint,
    sequence,
    signum,
    when,
)

from upledger.functions.clock import DAY, HOUR, weekday_of
from upledger.functions.daysets import bit_mask
from upledger.functions.numbers import quotient
from upledger.models import linear
from upledger.operators import timeline
from upledger.operators.feed import with_inventory

LOOKBACK_DAYS = 28
BLOCK_DAYS = 32
FEATURES = linear.Features(
    numbers=(
        "up_yesterday",
        "up_at_midnight",
        "week_share",
        "month_share",
        "weekday_share",
    ),
    categories=("kind_weekday", "kind_idle"),
)


def build_day_masks(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Build 64-day bitmasks per machine and 32-day block, from ``origin`` to the block's end.

    Each row holds the full lookback for its block's days, which avoids a window sort over history.
    """
    block = quotient("day_no", BLOCK_DAYS)
    origins = explode(array((block - 1) * BLOCK_DAYS, block * BLOCK_DAYS))

    def build_mask(condition: Column) -> Column:
        return bit_or(
            when(condition, bit_mask(col("day_no") - col("origin"))).otherwise(0)
        )

    masks = (
        timeline.machine_days(feed)
        .withColumn("origin", origins)
        .groupBy("machine_id", "origin")
        .agg(
            build_mask(lit(True)).alias("seen"),
            build_mask(col("up_seconds") >= HOUR).alias("up"),
            build_mask(col("last_end") % DAY == 0).alias("overnight"),
        )
    )
    return with_inventory(masks, machines, "kind")


def train(masks: DataFrame, before_day: int) -> PipelineModel:
    """Fit on every day before ``before_day``."""
    train_df = _build_examples(masks).filter(col("day_no") < before_day)
    return linear.fit_chance(train_df, FEATURES, col("was_up"))


def score(
    model: PipelineModel, masks: DataFrame, from_day: int, to_day: int
) -> DataFrame:
    """Return ``chance`` and ``was_up`` per day and machine with uptime in the prior four weeks."""
    relevant_masks = masks.filter(col("origin") > from_day - 2 * BLOCK_DAYS)
    examples = _build_examples(relevant_masks).filter(
        col("day_no").between(from_day, to_day)
    )
    scored = linear.predict_chance(model, examples, "chance")
    return scored.select("machine_id", "day_no", "was_up", "chance")


def _build_examples(masks: DataFrame) -> DataFrame:
    """Build one row per machine and day with recent uptime; ``place`` is the day's bit index."""

    def count_days(mask: str, *lags: int) -> Column:
        shifted = call_function(
            "shiftrightunsigned", col(mask), col("place") - LOOKBACK_DAYS
        )
        return bit_count(
            shifted.bitwiseAND(sum(1 << (LOOKBACK_DAYS - lag) for lag in lags))
        )

    def count_recent(mask: str, num_days: int) -> Column:
        return count_days(mask, *range(1, num_days + 1))

    def seen_on_or_before(days_ago: int) -> Column:
        return signum(count_days("seen", *range(days_ago, LOOKBACK_DAYS + 1)))

    weekly_lags = range(7, LOOKBACK_DAYS + 1, 7)
    weeks_observed = sum(map(seen_on_or_before, weekly_lags))
    idle_bucket = coalesce(
        *(when(count_recent("seen", n) > 0, n) for n in (1, 3, 7, 14, LOOKBACK_DAYS))
    )
    bit_indices = sequence(lit(BLOCK_DAYS), lit(2 * BLOCK_DAYS - 1))
    day = col("origin") + col("place")
    return (
        masks.withColumn("place", explode(bit_indices))
        .filter(count_recent("seen", LOOKBACK_DAYS) > 0)
        .select(
            "machine_id",
            day.alias("day_no"),
            (count_days("up", 0) == 1).alias("was_up"),
            count_days("up", 1).alias("up_yesterday"),
            count_days("overnight", 1).alias("up_at_midnight"),
            (count_recent("up", 7) / 7).alias("week_share"),
            (rint(count_recent("up", LOOKBACK_DAYS) / 4) / 7).alias("month_share"),
            ((count_days("up", *weekly_lags) + 0.5) / (weeks_observed + 1)).alias(
                "weekday_share"
            ),
            linear.category("kind", weekday_of(day)).alias("kind_weekday"),
            linear.category("kind", idle_bucket).alias("kind_idle"),
        )
    )
