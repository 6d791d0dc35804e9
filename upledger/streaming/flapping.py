"""Streaming alerts for machines that restart repeatedly within an hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.clock import HOUR, MINUTE, epoch_day
from upledger.operators.feed import up_spans
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.runner import start_foreach_batch_query

ALERTS = Table(
    "alerts",
    "machine_id bigint, window_start bigint, starts bigint, first_start bigint, last_start bigint",
    key=("machine_id", "window_start"),
)
STARTS = Table(
    "starts",
    "machine_id bigint, day_no bigint, start_s bigint",
    key=("machine_id", "day_no", "start_s"),
    cluster_by="day_no",
)

WINDOW = HOUR
SLIDE = 15 * MINUTE


def start(feed: DataFrame, store: Store, min_starts: int = 6) -> StreamingQuery:
    """Upsert sliding windows with at least ``min_starts`` distinct starts into ``ALERTS``.

    Each distinct start is stored in ``STARTS`` under every day on which one of its windows begins.
    A batch recomputes the windows of each machine-day that gains a start, however late it arrives.
    Starts are append-only, so alerts are never retracted.
    """
    latest_window = col("start_s") - col("start_s") % SLIDE
    earliest_window = latest_window - WINDOW + SLIDE
    window_days = sequence(epoch_day(earliest_window), epoch_day(latest_window))
    window_starts = sequence(earliest_window, latest_window, lit(SLIDE).cast("bigint"))

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_starts = batch.append_new(STARTS, batch_df.distinct())
        stored_starts = store.read_clusters(STARTS, new_starts).join(
            new_starts, ["machine_id", "day_no"], "left_semi"
        )
        window_counts = (
            union_by_name(stored_starts, new_starts)
            .withColumn("window_start", explode(window_starts))
            .filter(epoch_day("window_start") == col("day_no"))
            .groupBy("machine_id", "window_start")
            .agg(
                count("*").alias("starts"),
                F.min("start_s").alias("first_start"),
                F.max("start_s").alias("last_start"),
            )
        )
        batch.upsert(ALERTS, window_counts.filter(col("starts") >= min_starts))

    starts_by_day = up_spans(feed).withColumn("day_no", explode(window_days))
    return start_foreach_batch_query(
        starts_by_day.select(*STARTS.columns), store, process_batch
    )


def read(store: Store) -> DataFrame:
    """Return the stored alerts. Overlapping windows produce separate alerts."""
    return store.read(ALERTS)
