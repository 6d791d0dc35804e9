"""Incrementally update the machine profiles table with one batch per arrival month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, map_entries, sort_array, xxhash64

from upledger.functions.clock import utc_month
from upledger.operators import profiles
from upledger.operators.feed import valid_up_intervals
from upledger.operators.frames import union_by_name
from upledger.operators.profiles import DEFAULT_THRESHOLDS, Thresholds
from upledger.sources.folders import Folder
from upledger.sources.scratch import create_scratch_folder
from upledger.sources.store import Batch, Store, Table

PROFILES = Table(
    "profiles",
    "machine_id bigint, total_seconds bigint, active_days bigint, first_start bigint, "
    "last_end bigint, qualified boolean, last_batch date, intervals bigint, "
    "calendar map<bigint, bigint>",
    key=("machine_id",),
)
MONTH_SCHEMA = (
    "machine_id bigint, total_seconds bigint, first_start bigint, last_end bigint, "
    "last_batch date, intervals bigint, calendar map<bigint, bigint>"
)


def load_months(
    store: Store, feed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Merge the feed into the profiles by UTC arrival month, oldest first.

    A month is applied if it is new or has changed since it was loaded, so it is safe to rerun after
    an interruption or after loading a partial latest month. The feed must contain all rows to date
    for each month it covers; a month is rejected if any machine's row count has decreased.
    The feed is read once for all months, and each batch then reads only its own summary.
    """
    spark = store.spark
    intervals = valid_up_intervals(feed).withColumn("month", utc_month("received_at"))
    summaries = profiles.mergeable_profiles(intervals, "month", "machine_id")
    folder = Folder(spark, create_scratch_folder(spark, "months")) / "summaries"
    summaries.hint("rebalance", "month").write.partitionBy("month").parquet(folder.path)
    staged = spark.read.schema(summaries.schema).parquet(folder.path)
    scalar_columns = [name for name in staged.columns if name != "calendar"]
    checksum = bit_xor(xxhash64(*scalar_columns, sort_array(map_entries("calendar"))))
    for month, version in sorted(staged.groupBy("month").agg(checksum).collect()):
        merge_month(
            store, month, version, staged.filter(col("month") == month), thresholds
        )


def merge_month(
    store: Store,
    month: date,
    version: int,
    summary: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert one month's mergeable profiles, unless this ``version`` is already loaded.

    New machines are inserted and existing ones updated. Profiles store active days as bitmaps, so
    a day that appears in several months is counted once without rereading raw rows. Each month's
    summary is retained so that a later version can replace it.
    """
    month_key = month.isoformat()

    def merge(batch: Batch) -> None:
        if batch.notes.get(month_key) == version:
            return
        incoming = batch.replace(
            _month_table(month_key), summary.withColumn("last_batch", lit(month))
        )
        if month_key in batch.notes:
            _validate_no_missing_rows(
                store.read(_month_table(month_key)), incoming, month_key
            )
            all_months = union_by_name(
                *(store.read(_month_table(key)) for key in batch.notes)
            )
            other_months = all_months.filter(col("last_batch") != month).join(
                incoming, "machine_id", "semi"
            )
            history = profiles.merge_profiles(other_months, "machine_id", "last_batch")
        else:
            history = store.read_keys(PROFILES, incoming)
        merged = profiles.merge_with_stored(
            incoming, history, "machine_id", "last_batch"
        )
        batch.upsert(PROFILES, merged.withColumn("qualified", thresholds.met()))
        batch.notes[month_key] = version

    store.apply(merge)


def read_profiles(store: Store) -> DataFrame:
    """Read the current profiles; ``last_batch`` is the latest month that updated each one."""
    return store.read(PROFILES).drop("intervals", "calendar")


def _month_table(month: str) -> Table:
    return Table(f"month_{month}", MONTH_SCHEMA)


def _validate_no_missing_rows(
    existing: DataFrame, incoming: DataFrame, month: str
) -> None:
    signed_counts = union_by_name(
        incoming, existing.withColumn("intervals", -col("intervals"))
    )
    deltas = signed_counts.groupBy("machine_id").agg(F.sum("intervals").alias("gain"))
    if not deltas.filter(col("gain") < 0).isEmpty():
        raise ValueError(
            f"the feed lacks rows that were loaded for the month of {month}"
        )
