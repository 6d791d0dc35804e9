"""Sessionize the live feed into per-machine service periods, merging across short reboots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.clock import MINUTE
from upledger.operators import spans
from upledger.operators.feed import up_spans
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.records import store_new_records
from upledger.streaming.runner import start_foreach_batch_query

PERIODS = Table(
    "periods",
    "machine_id bigint, start_s bigint, end_s bigint, records bigint",
    key=("machine_id", "start_s"),
    cluster_by="end_s",
)


def start(feed: DataFrame, store: Store, min_gap: int = 5 * MINUTE) -> StreamingQuery:
    """Maintain uptime periods separated by at least ``min_gap`` seconds in ``PERIODS``.

    New intervals are merged with stored periods less than ``min_gap`` away. The scan skips periods
    that ended at least ``min_gap`` before the batch's earliest start. A late interval can extend a
    period or merge several, and the superseded periods are deleted.
    """

    def merge_periods(*dfs: DataFrame) -> DataFrame:
        combined = union_by_name(*(df.select(*PERIODS.columns) for df in dfs))
        return spans.merge(combined, "machine_id", ["records"], min_gap)

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_records = store_new_records(batch, batch_df).withColumn(
            "records", lit(1).cast("bigint")
        )
        if not store.batch_count():
            batch.replace(PERIODS, merge_periods(new_records))
            return
        lower_bound = F.min("start_s") - min_gap
        upper_bound = F.max("end_s") + min_gap
        merge_bounds = batch.stage(
            new_records.groupBy("machine_id").agg(
                lower_bound.alias("after"), upper_bound.alias("before")
            )
        )
        affected_periods = batch.stage(
            store.read(PERIODS)
            .filter(col("end_s") > merge_bounds.agg(F.min("after")).scalar())
            .join(merge_bounds, "machine_id")
            .filter((col("end_s") > col("after")) & (col("start_s") < col("before")))
            .select(*PERIODS.columns)
        )
        batch.exchange(
            PERIODS, affected_periods, merge_periods(affected_periods, new_records)
        )

    return start_foreach_batch_query(up_spans(feed), store, process_batch)


def read(store: Store) -> DataFrame:
    """Return the stored periods, including those that are still open."""
    return store.read(PERIODS)
