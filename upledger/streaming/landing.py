"""Ingest the live feed into a clean table: validate, deduplicate and enrich with site IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.clock import epoch_day
from upledger.operators.feed import (
    CONTENT_COLUMNS,
    has_known_type,
    has_plausible_times,
    with_inventory_skewed,
)
from upledger.sources.store import Batch, Store, Table
from upledger.sources.tables import FEED_SCHEMA
from upledger.streaming.runner import start_foreach_batch_query

CLEAN = Table(
    "intervals",
    "machine_id bigint, event_type string, start_s double, end_s double, site_id bigint, "
    "rec bigint, day_no bigint",
    key=CONTENT_COLUMNS,
    cluster_by="day_no",
)
QUARANTINE = Table("quarantine", f"{FEED_SCHEMA}, reason string")


def fault() -> Column:
    """Return the reason a feed row fails validation, or null if it is valid."""
    return (
        when(col("machine_id").isNull(), "no_machine")
        .when(~has_known_type(), "odd_type")
        .when(~has_plausible_times(), "bad_time")
        .when(col("start_s") > col("end_s"), "reversed")
    )


def start(feed: DataFrame, store: Store, machines: DataFrame) -> StreamingQuery:
    """Append deduplicated valid intervals to ``CLEAN`` and invalid rows to ``QUARANTINE``.

    Duplicates of an interval share a start day, so a batch only needs to check the stored rows for
    its own days, however far apart the duplicates arrive.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch.append(QUARANTINE, batch_df.filter(col("reason").isNotNull()))
        valid_rows = batch_df.filter(col("reason").isNull()).withColumn(
            "day_no", epoch_day("start_s")
        )
        intervals = batch.stage(
            valid_rows.groupBy(*CONTENT_COLUMNS, "day_no").agg(
                F.min("rec").alias("rec")
            )
        )
        batch.append_new(CLEAN, with_inventory_skewed(intervals, machines, "site_id"))

    return start_foreach_batch_query(
        feed.withColumn("reason", fault()), store, process_batch
    )


def read(store: Store) -> DataFrame:
    """Return the clean intervals ingested so far."""
    return store.read(CLEAN).drop("day_no")
