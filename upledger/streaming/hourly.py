"""Streaming hourly aggregates of completed up intervals, with late records counted separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.clock import HOUR, epoch_day
from upledger.functions.numbers import quotient, sum_if
from upledger.operators import spans
from upledger.operators.feed import up_spans
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.records import SPAN_SCHEMA, store_new_records
from upledger.streaming.runner import start_foreach_batch_query

HOURS = Table(
    "hours",
    "hour_no bigint, intervals bigint, machines bigint, up_seconds bigint, late_intervals bigint",
    key=("hour_no",),
)
LATE = Table("late_records", SPAN_SCHEMA)
MACHINE_HOURS = Table(
    "machine_hours",
    "hour_no bigint, machine_id bigint, day_no bigint",
    key=("hour_no", "machine_id"),
    cluster_by="day_no",
)


def start(feed: DataFrame, store: Store, late_after: int = 2 * HOUR) -> StreamingQuery:
    """Aggregate intervals by end hour into ``HOURS`` and append late records to ``LATE``.

    A record is late if it was received more than ``late_after`` seconds after its end, which
    depends on the record alone. Only on-time records contribute to the machine count, so a record
    that is months late does not trigger a read of old ``MACHINE_HOURS`` rows.
    """
    is_late = unix_seconds("received_at") - col("end_s") > late_after

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_records = store_new_records(batch, batch_df).withColumn(
            "hour_no", quotient("end_s", HOUR)
        )
        batch.append(LATE, new_records.filter(is_late))
        on_time_records = new_records.filter(~is_late).withColumn(
            "day_no", epoch_day("end_s")
        )
        new_machine_hours = batch.append_new(
            MACHINE_HOURS, on_time_records.select(*MACHINE_HOURS.columns).distinct()
        )
        batch_totals = new_records.groupBy("hour_no").agg(
            count_if(~is_late).alias("intervals"),
            sum_if(~is_late, spans.length()).alias("up_seconds"),
            count_if(is_late).alias("late_intervals"),
        )
        stored_totals = store.read_keys(HOURS, batch_totals)
        partial_totals = union_by_name(
            stored_totals,
            batch_totals,
            new_machine_hours.withColumn("machines", lit(1)),
        )
        sum_exprs = (F.sum(name).alias(name) for name in HOURS.values)
        batch.upsert(HOURS, partial_totals.groupBy("hour_no").agg(*sum_exprs).fillna(0))

    return start_foreach_batch_query(up_spans(feed), store, process_batch)


def read(store: Store) -> DataFrame:
    """Return the current hourly aggregates."""
    return store.read(HOURS)
