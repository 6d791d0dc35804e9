"""Alerts for machines that have sent nothing for a week, closed when they report again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.clock import WEEK
from upledger.functions.numbers import floor_quotient
from upledger.operators import spans
from upledger.operators.feed import drop_null_machine_ids
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.runner import start_foreach_batch_query

# One row per machine activity session, describing the inactivity gap that follows it.
SILENCES = Table(
    "silences",
    "machine_id bigint, last_heard_s bigint, resumed_s bigint, alert boolean, heard_since_s bigint",
    key=("machine_id", "last_heard_s"),
)
CLOCK = Table("clock", "now_s bigint")


def start(feed: DataFrame, store: Store, limit: int = WEEK) -> StreamingQuery:
    """Track inactivity gaps in ``SILENCES`` and alert on those longer than ``limit`` seconds.

    Any row from a machine counts as a heartbeat. The current time is the feed's latest
    ``received_at``, never the wall clock; once it passes the limit, the alert is written without
    waiting for the machine to report. An out-of-order heartbeat shortens or splits its gap.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        # No gap within a bucket can exceed the limit, so its first and last heartbeats suffice.
        batch_activity = batch.stage(
            batch_df.groupBy("machine_id", floor_quotient("at", limit).alias("period"))
            .agg(F.min("at").alias("start_s"), (F.max("at") + 1).alias("end_s"))
            .drop("period")
        )
        timestamps = union_by_name(
            store.read(CLOCK), batch_activity.select((col("end_s") - 1).alias("now_s"))
        )
        feed_time = batch.replace(
            CLOCK, timestamps.agg(F.max("now_s").alias("now_s"))
        ).scalar()
        exceeds_limit = feed_time - col("last_heard_s") > limit

        overdue_gaps = store.read(SILENCES).filter(~col("alert") & exceeds_limit)
        affected_machines = union_by_name(
            batch_activity.select("machine_id"), overdue_gaps.select("machine_id")
        )
        stored_gaps = batch.stage(store.read_keys(SILENCES, affected_machines))
        stored_activity = stored_gaps.select(
            "machine_id", "heard_since_s", col("last_heard_s") + 1
        )
        combined = union_by_name(
            drop_null_machine_ids(batch_activity),
            stored_activity.toDF(*batch_activity.columns),
        )
        updated_gaps = spans.merge(combined, "machine_id", min_gap=limit).select(
            "machine_id",
            (col("end_s") - 1).alias("last_heard_s"),
            col("next_start_s").alias("resumed_s"),
            col("start_s").alias("heard_since_s"),
        )
        batch.exchange(
            SILENCES, stored_gaps, updated_gaps.withColumn("alert", exceeds_limit)
        )

    heartbeats = feed.select("machine_id", unix_seconds("received_at").alias("at"))
    return start_foreach_batch_query(heartbeats, store, process_batch)


def read(store: Store) -> DataFrame:
    """Return the alerts. Open ones have a null ``resumed_s`` and run to the latest feed time."""
    gap_end = coalesce("resumed_s", store.read(CLOCK).scalar())
    return (
        store.read(SILENCES)
        .filter("alert")
        .select("machine_id", "last_heard_s", "resumed_s")
        .withColumn("silent_seconds", gap_end - col("last_heard_s"))
    )
