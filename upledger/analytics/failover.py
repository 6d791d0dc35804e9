"""Simulate a service that fails over to another machine whenever its host goes down."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from upledger.operators import timeline
from upledger.operators.feed import join_location
from upledger.operators.ranking import (
    value_block,
    with_preceding_max,
    with_running_total,
)
from upledger.sources.scratch import materialize


def simulate_failover(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each room's host assignments, numbered chronologically, and the downtime before each.

    A service without a host starts on the machine that has been up the longest (ties go to the
    lowest id) and runs there until it stops. ``waited_seconds`` is 0 for an immediate failover and
    null for a room's first assignment. Machines without a room are excluded.

    Failovers need not be replayed sequentially. With a room's sessions ordered by start and id, the
    service always picks the first that has not ended, so its hosts are exactly the sessions that
    end after all preceding ones. This is a running maximum, computed in parallel over time blocks.
    """
    sessions = materialize(
        join_location(timeline.sessions(feed), machines, "room_id")
        .groupBy("room_id", "start_s", "end_s")
        .agg(F.min("machine_id").alias("machine_id"))
    )
    sessions_with_max = with_preceding_max(
        sessions,
        ["room_id"],
        value_block("start_s"),
        ["start_s", "machine_id"],
        "end_s",
    )
    previous_end = col("earlier_max")
    hosts = materialize(
        sessions_with_max.filter(previous_end.isNull() | (col("end_s") > previous_end))
    )
    start = greatest("start_s", previous_end)
    return with_running_total(
        hosts, ["room_id"], value_block("end_s"), ["end_s"]
    ).select(
        "room_id",
        col("running_total").alias("stay_no"),
        "machine_id",
        start.alias("start_s"),
        "end_s",
        (start - previous_end).alias("waited_seconds"),
    )
