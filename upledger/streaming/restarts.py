"""Match each down record in the live feed to the up record that confirms recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.clock import MINUTE, epoch_day
from upledger.operators import spans
from upledger.operators.asof import with_next_event
from upledger.operators.feed import DOWN_EVENT_TYPE, UP_EVENT_TYPE, spans_of_types
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.runner import start_foreach_batch_query

MATCHES = Table(
    "matches",
    "down_rec bigint, machine_id bigint, down_end bigint, up_rec bigint, next_up_seconds bigint, "
    "day_no bigint",
    key=("down_rec",),
    cluster_by="day_no",
)
STARTS = Table(
    "starts",
    "machine_id bigint, start_s bigint, up_rec bigint, next_up_seconds bigint, day_no bigint",
    cluster_by="day_no",
)
MACHINE_DAY = ["machine_id", "day_no"]


def start(feed: DataFrame, store: Store, within: int = 10 * MINUTE) -> StreamingQuery:
    """Upsert each down record and the first up record ``within`` seconds of it into ``MATCHES``.

    The tolerance runs forward from the down record's end. Either side may arrive arbitrarily late,
    and a late up record may replace the stored match. Each up record is stored under every day
    whose down records it could match, and a batch recomputes the affected machine-days. Their down
    records are materialized once, and stored up records are read only for days with a down record.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_starts = batch.append(
            STARTS,
            _deduplicate_starts(
                batch_df.filter(col("event_type") == UP_EVENT_TYPE), within
            ),
        )
        new_downs = batch_df.filter(col("event_type") == DOWN_EVENT_TYPE).select(
            col("rec").alias("down_rec"),
            "machine_id",
            col("end_s").alias("down_end"),
            epoch_day("end_s").alias("day_no"),
        )
        affected_days = _get_affected_days(batch_df, within)
        # An empty store needs no lookups, so the first batch never evaluates the affected days.
        if store.batch_count():
            affected_days = batch.stage(affected_days)

        def read_affected(table: Table, days: DataFrame) -> DataFrame:
            return store.read_clusters(table, days).join(
                affected_days, MACHINE_DAY, "left_semi"
            )

        downs = batch.stage(
            union_by_name(
                read_affected(MATCHES, affected_days).withColumn("known", lit(True)),
                new_downs,
            )
            .groupBy(*new_downs.columns)
            .agg(F.max("known").alias("known"), F.max("up_rec").alias("known_match"))
        )
        matches = _match_restarts(
            downs, union_by_name(read_affected(STARTS, downs), new_starts), within
        )
        is_new_or_changed = col("known").isNull() | ~col("up_rec").eqNullSafe(
            col("known_match")
        )
        batch.upsert(MATCHES, matches.filter(is_new_or_changed))

    return start_foreach_batch_query(
        spans_of_types(feed, UP_EVENT_TYPE, DOWN_EVENT_TYPE), store, process_batch
    )


def read(store: Store) -> DataFrame:
    """Return down records with their matches. A null ``up_rec`` means recovery is unconfirmed."""
    return store.read(MATCHES).drop("day_no")


def _lookback_days(within: int) -> Column:
    return sequence(epoch_day(col("start_s") - within), epoch_day("start_s"))


def _get_affected_days(df: DataFrame, within: int) -> DataFrame:
    """Return the machine-days on which a down record ends or an up record could match one."""
    is_up = col("event_type") == UP_EVENT_TYPE
    days = when(is_up, _lookback_days(within)).otherwise(array(epoch_day("end_s")))
    return df.select("machine_id", explode(days).alias("day_no")).distinct()


def _deduplicate_starts(ups: DataFrame, within: int) -> DataFrame:
    """Keep the lowest ``rec`` per machine and start second, with one row per lookback day."""
    return (
        ups.groupBy("machine_id", "start_s")
        .agg(
            F.min("rec").alias("up_rec"),
            min_by(spans.length(), "rec").alias("next_up_seconds"),
        )
        .withColumn("day_no", explode(_lookback_days(within)))
    )


def _match_restarts(downs: DataFrame, starts: DataFrame, within: int) -> DataFrame:
    down_events = downs.withColumn("at", col("down_end"))
    up_events = starts.withColumns(
        {"at": col("start_s"), "event": struct("up_rec", "next_up_seconds")}
    )
    return with_next_event(down_events, up_events, "machine_id", within).select(
        *downs.columns, "event.*"
    )
