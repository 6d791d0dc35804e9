"""Predict the length of a machine's uptime session when it starts."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
)

from upledger.functions.clock import HOUR
from upledger.functions.numbers import quotient
from upledger.models import linear
from upledger.operators import spans, timeline
from upledger.operators.feed import LATEST_SECOND, with_inventory_skewed
from upledger.sources.scratch import materialize

# Lengths are modelled as log ratios to this baseline, which is also the default prediction.
TYPICAL_SECONDS = 4 * HOUR
FEATURES = linear.Features(
    numbers=("usual", "usual_at_this_time", "latest"),
    categories=("kind_experience", "kind_rest"),
)


def build_examples(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Build one row per session, with features from the machine's sessions in earlier hours.

    History is pre-aggregated by machine and start hour, so window partitions stay small even for
    a machine that restarts every few seconds.
    """
    hour = quotient("start_s", HOUR).alias("hour")
    sessions = materialize(
        timeline.sessions(feed).select("machine_id", "start_s", "end_s", hour)
    )
    hourly_stats = sessions.groupBy("machine_id", "hour").agg(
        count("*").alias("n"),
        F.sum(_log_length()).alias("log_sum"),
        F.max("end_s").alias("last_end"),
    )
    examples = with_inventory_skewed(
        sessions.join(_history_features(hourly_stats), ["machine_id", "hour"]),
        machines,
        "kind",
    )
    downtime_bucket = floor(log(4.0, col("start_s") - col("rested_since")))
    return examples.withColumns(
        {
            "kind_experience": linear.category("kind", "experience"),
            "kind_rest": linear.category("kind", downtime_bucket),
        }
    ).select("machine_id", "start_s", "end_s", *FEATURES.columns)


def train(sessions: DataFrame, cutoff: int) -> PipelineModel:
    """Fit on the sessions that ended before ``cutoff``, given in epoch seconds."""
    return linear.fit_amount(
        sessions.filter(col("end_s") < cutoff), FEATURES, _log_length()
    )


def score(model: PipelineModel, sessions: DataFrame, cutoff: int) -> DataFrame:
    """Return predicted and actual lengths for sessions starting at or after ``cutoff``."""
    scored = linear.predict_amount(
        model, sessions.filter(col("start_s") >= cutoff), "log_length"
    )
    log_seconds = col("log_length") + math.log(TYPICAL_SECONDS)
    clamped = least(greatest(log_seconds, lit(0.0)), lit(math.log(LATEST_SECOND)))
    return scored.select(
        "machine_id",
        "start_s",
        spans.length().alias("seconds"),
        exp(clamped).alias("predicted_seconds"),
    )


def _log_length() -> Column:
    return log(spans.length() / TYPICAL_SECONDS)


def _history_features(hourly_stats: DataFrame) -> DataFrame:
    """Add features from preceding hours, smoothing small-sample means toward a broader prior."""
    by_machine = Window.partitionBy("machine_id").orderBy("hour")
    by_time_of_day = Window.partitionBy(
        "machine_id", quotient(col("hour") % 24, 3)
    ).orderBy("hour")

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    def smoothed_mean(window: WindowSpec, prior: Column, prior_weight: int) -> Column:
        total = sum_preceding("log_sum", window) + prior * prior_weight
        return total / (sum_preceding("n", window) + prior_weight)

    return hourly_stats.withColumns(
        {
            "usual": smoothed_mean(by_machine, lit(0), 1),
            "latest": lag(col("log_sum") / col("n"), 1, 0.0).over(by_machine),
            "experience": least(sum_preceding("n", by_machine), lit(3)),
            "rested_since": lag("last_end").over(by_machine),
        }
    ).withColumn("usual_at_this_time", smoothed_mean(by_time_of_day, col("usual"), 2))
