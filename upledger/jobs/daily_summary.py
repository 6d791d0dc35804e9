"""Incrementally maintain a published daily summary, handling late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from upledger.functions.clock import epoch_day
from upledger.operators import profiles
from upledger.operators.feed import valid_up_intervals
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table

MACHINE_DAYS = Table(
    "machine_days",
    "load string, day_no bigint, machine_id bigint, intervals bigint, total_seconds bigint",
    key=("load", "day_no", "machine_id"),
    cluster_by="day_no",
)
LOADED_DAYS = Table(
    "loaded_days",
    "load string, day_no bigint, intervals bigint, checksum bigint",
    key=("load", "day_no"),
)
SUMMARY = Table(
    "summary",
    "day_no bigint, intervals bigint, machines bigint, total_seconds bigint",
    key=("day_no",),
)
LOADS = "loads"


def load_batch(store: Store, label: str, feed: DataFrame) -> None:
    """Load feed rows under a label, recomputing only the days with new or changed rows.

    A label can be reloaded with additional rows. For each day in ``feed``, the label's earlier
    rows are then replaced; a day with fewer rows than before raises ``ValueError``. Distinct
    machine counts are not additive across loads, so totals per machine and day are stored
    alongside the summary.
    """
    matches_label = col("load") == label

    def load(batch: Batch) -> None:
        if label not in batch.notes.setdefault(LOADS, []):
            batch.notes[LOADS].append(label)
        machine_days = batch.stage(
            valid_up_intervals(feed)
            .groupBy(
                lit(label).alias("load"),
                epoch_day("start_s").alias("day_no"),
                "machine_id",
            )
            .agg(count("*").alias("intervals"), profiles.total_seconds())
        )
        changed_days = batch.stage(
            _find_changed_days(
                machine_days, store.read(LOADED_DAYS).filter(matches_label)
            )
        )
        changed_count, shrunk_count = changed_days.agg(
            count("*"), count_if("shrunk")
        ).first()
        if shrunk_count:
            raise ValueError(
                f"load {label!r} has fewer rows than before on {shrunk_count} days"
            )
        if not changed_count:
            return
        updates = machine_days.join(changed_days, "day_no", "left_semi")
        stored = store.read_clusters(MACHINE_DAYS, changed_days)
        batch.upsert(LOADED_DAYS, changed_days)
        batch.exchange(MACHINE_DAYS, stored.filter(matches_label), updates)
        batch.upsert(
            SUMMARY, _summarize(union_by_name(updates, stored.filter(~matches_label)))
        )

    store.apply(load)


def read_summary(store: Store) -> DataFrame:
    """Return the summary, marking days as ``kept``, ``new`` or ``rewritten`` by the newest label."""
    latest_load = store.read(LOADED_DAYS).filter(
        col("load").isin(store.notes().get(LOADS, [])[-1:])
    )
    added = coalesce("added_intervals", lit(0))
    status = (
        when(added == 0, "kept")
        .when(added == col("intervals"), "new")
        .otherwise("rewritten")
    )
    return (
        store.read(SUMMARY)
        .join(
            latest_load.selectExpr("day_no", "intervals AS added_intervals"),
            "day_no",
            "left",
        )
        .withColumns({"added_intervals": added, "status": status})
    )


def _find_changed_days(machine_days: DataFrame, loaded_days: DataFrame) -> DataFrame:
    previous = loaded_days.select("day_no", struct(*LOADED_DAYS.values).alias("before"))
    return (
        machine_days.groupBy("load", "day_no")
        .agg(
            F.sum("intervals").alias("intervals"),
            bit_xor(xxhash64(*MACHINE_DAYS.columns)).alias("checksum"),
        )
        .join(previous, "day_no", "left")
        .filter(~struct(*LOADED_DAYS.values).eqNullSafe(col("before")))
        .select(
            *LOADED_DAYS.columns, expr("intervals < before.intervals").alias("shrunk")
        )
    )


def _summarize(machine_days: DataFrame) -> DataFrame:
    return machine_days.groupBy("day_no").agg(
        F.sum("intervals").alias("intervals"),
        count_distinct("machine_id").alias("machines"),
        F.sum("total_seconds").alias("total_seconds"),
    )
