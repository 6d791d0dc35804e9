"""Reliability metrics based on machine uptime and downtime durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from upledger.functions.clock import DAY, HOUR, MINUTE, WEEK
from upledger.functions.numbers import exact_stddev, quotient
from upledger.operators import spans, timeline
from upledger.operators.feed import with_inventory_skewed, with_inventory
from upledger.operators.ranking import exact_quantiles

TASK_LENGTHS = (10 * MINUTE, HOUR, 4 * HOUR, 12 * HOUR, DAY, WEEK)


def machine_reliability(feed: DataFrame) -> DataFrame:
    """Compute mean time to failure, mean time to recovery and availability for each machine."""
    uptime = spans.length()
    downtime = col("next_start_s") - col("end_s")
    return (
        timeline.sessions(feed)
        .groupBy("machine_id")
        .agg(
            count("*").alias("sessions"),
            avg(uptime).alias("mean_up_seconds"),
            exact_stddev(uptime).alias("stddev_up_seconds"),
            avg(downtime).alias("mean_down_seconds"),
            F.max(downtime).alias("longest_down_seconds"),
            (F.sum(uptime) / (F.max("end_s") - F.min("start_s"))).alias("availability"),
        )
    )


def session_lengths(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the machine ``kind`` and duration in ``seconds`` of each session."""
    sessions = with_inventory_skewed(timeline.sessions(feed), machines, "kind")
    return sessions.select("kind", spans.length().alias("seconds"))


def session_length_quantiles(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute exact session length quantiles for each machine kind."""
    percentiles = {"p10": 10, "p50": 50, "p90": 90, "p99": 99, "longest": 100}
    quantiles = exact_quantiles(
        session_lengths(feed, machines), ["kind"], "seconds", percentiles
    )
    return quantiles.withColumnRenamed("total", "sessions")


def task_completion_odds(
    feed: DataFrame, machines: DataFrame, task_lengths: Sequence[int] = TASK_LENGTHS
) -> DataFrame:
    """Compute the probability that a task completes, per machine kind and task length.

    Tasks are assumed to start at a random second of uptime. ``whole_tasks`` is the number of tasks
    that fit back to back, ``lost_seconds`` is the remaining uptime, and ``able_machines`` counts
    the machines with at least one session long enough for the task.
    """
    session_seconds = spans.length()

    def build_task_metrics(task_seconds: int) -> Column:
        return struct(
            lit(task_seconds).alias("task_seconds"),
            F.sum(greatest(session_seconds - task_seconds + 1, lit(0))).alias(
                "finishing_starts"
            ),
            F.sum(quotient(session_seconds, task_seconds)).alias("whole_tasks"),
        )

    per_machine = (
        timeline.sessions(feed)
        .groupBy("machine_id")
        .agg(
            F.sum(session_seconds).alias("up_seconds"),
            array(*map(build_task_metrics, task_lengths)).alias("outcomes"),
        )
    )
    unused_seconds = col("up_seconds") - col("whole_tasks") * col("task_seconds")
    return (
        with_inventory(per_machine, machines, "kind")
        .select("kind", "up_seconds", inline("outcomes"))
        .groupBy("kind", "task_seconds")
        .agg(
            (F.sum("finishing_starts") / F.sum("up_seconds")).alias("finish_chance"),
            F.sum("whole_tasks").alias("whole_tasks"),
            F.sum(unused_seconds).alias("lost_seconds"),
            count_if(col("whole_tasks") > 0).alias("able_machines"),
        )
    )
