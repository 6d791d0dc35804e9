"""Maintain a stored table of interval records and merge later corrections into it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when

from upledger.functions.clock import utc_day
from upledger.operators.feed import CONTENT_COLUMNS
from upledger.operators.fixes import (
    DELETE,
    is_accepted,
    fix_precedence,
    get_latest_fixes,
)
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.sources.tables import FIXES_SCHEMA

REC_RANGE_BITS = 16

RECORDS = Table(
    "intervals",
    "rec bigint, machine_id bigint, event_type string, start_s double, end_s double, "
    "fix_id bigint, issued_at timestamp, fix_kind string, from_feed boolean, rec_range bigint",
    key=("rec",),
    cluster_by="rec_range",
)
REJECTED_FIXES = Table(
    "quarantine",
    f"{FIXES_SCHEMA}, issued_day bigint",
    key=("fix_id",),
    cluster_by="issued_day",
)


def load_records(store: Store, feed: DataFrame) -> None:
    """Insert feed records that have not been loaded before, storing each ``rec`` once.

    A record that a fix has already inserted or deleted keeps that fix.
    """
    records = feed.select("rec", *CONTENT_COLUMNS, _rec_range())

    def load(batch: Batch) -> None:
        stored = store.read_clusters(RECORDS, records)
        already_corrected = stored.filter(~col("from_feed")).join(
            records, "rec", "left_semi"
        )
        updates = union_by_name(
            already_corrected, records.join(stored, "rec", "left_anti")
        )
        batch.upsert(
            RECORDS, _deduplicate_records(updates).withColumn("from_feed", lit(True))
        )

    store.apply(load)


def merge_fixes(store: Store, fixes: DataFrame) -> None:
    """Apply a batch of fixes, reading only affected record ranges and writing only changed rows.

    Every corrected record, including tombstones, stores the fix applied to it. A late-arriving
    older fix therefore never overwrites a newer one, and batches can be applied in any order.
    """

    def merge(batch: Batch) -> None:
        latest_fixes = batch.stage(get_latest_fixes(fixes).select("*", _rec_range()))
        stored = store.read_clusters(RECORDS, latest_fixes).join(
            latest_fixes, "rec", "left_semi"
        )
        applied_precedence = when(col("fix_id").isNotNull(), fix_precedence()).alias(
            "applied"
        )
        updates = (
            latest_fixes.join(
                stored.select("rec", "from_feed", applied_precedence), "rec", "left"
            )
            .filter(col("applied").isNull() | (fix_precedence() > col("applied")))
            .fillna(False, ["from_feed"])
        )
        batch.upsert(RECORDS, updates)
        rejected = fixes.filter(~is_accepted()).distinct()
        batch.append_new(
            REJECTED_FIXES, rejected.withColumn("issued_day", utc_day("issued_at"))
        )

    store.apply(merge)


def read_records(store: Store) -> DataFrame:
    """Return the current records; ``origin`` indicates whether a fix updated or inserted each."""
    origin = (
        when(col("fix_id").isNull(), "original")
        .when(col("from_feed"), "updated")
        .otherwise("inserted")
    )
    active_records = store.read(RECORDS).filter(~col("fix_kind").eqNullSafe(DELETE))
    return active_records.select(
        "rec", *CONTENT_COLUMNS, "fix_id", origin.alias("origin")
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and sort them in the table's write order.

    A single sort does both, whereas ``distinct`` would also hold a task's rows in two hash tables.
    """
    window = Window.partitionBy("rec_range", "rec", *CONTENT_COLUMNS).orderBy("rec")
    ranked = records.repartition("rec_range").withColumn(
        "copy", row_number().over(window)
    )
    return ranked.filter(col("copy") == 1).drop("copy")


def _rec_range() -> Column:
    return shiftright("rec", REC_RANGE_BITS).alias("rec_range")
