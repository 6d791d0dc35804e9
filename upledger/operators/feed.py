"""Validity filters and inventory joins for the typed feed.

There are two levels of validation. ``valid_up_intervals`` accepts the same rows as the
availability report, for metrics that must reconcile with it. ``up_spans`` accepts only intervals
with plausible timestamps and a positive duration, for all timeline calculations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from upledger.functions.numbers import fits_bigint
from upledger.operators.frames import skew_join
from upledger.operators.parsing import UP_EVENT_TYPE

DOWN_EVENT_TYPE = "0"
CONTENT_COLUMNS = ("machine_id", "event_type", "start_s", "end_s")

# Timestamps outside the years 2001 to 2096 come from faulty clocks.
EARLIEST_SECOND = 1_000_000_000
LATEST_SECOND = 4_000_000_000


def has_valid_times() -> Column:
    """Check that both timestamps are finite and within bigint range."""
    return fits_bigint("start_s") & fits_bigint("end_s")


def is_plausible(timestamp: Column) -> Column:
    """Check that a timestamp is non-null and within the plausible range. Never null."""
    return (
        timestamp.isNotNull()
        & (timestamp >= EARLIEST_SECOND)
        & (timestamp < LATEST_SECOND)
    )


def has_plausible_times() -> Column:
    """Check that both timestamps are plausible. Never null."""
    return is_plausible(col("start_s")) & is_plausible(col("end_s"))


def has_known_type() -> Column:
    """Check that ``event_type`` exactly matches the up or down type. Never null."""
    return col("event_type").isNotNull() & col("event_type").isin(
        UP_EVENT_TYPE, DOWN_EVENT_TYPE
    )


def drop_null_machine_ids(feed: DataFrame) -> DataFrame:
    """Drop rows with a null ``machine_id``."""
    return feed.filter(col("machine_id").isNotNull())


def valid_up_intervals(feed: DataFrame) -> DataFrame:
    """Return up rows with a machine id and valid timestamps, unchanged. Duplicates are kept."""
    return drop_null_machine_ids(feed).filter(
        (col("event_type") == UP_EVENT_TYPE) & has_valid_times()
    )


def plausible_spans(intervals: DataFrame) -> DataFrame:
    """Keep rows with plausible timestamps, truncate to seconds and require a positive duration."""
    return (
        intervals.filter(has_plausible_times())
        .withColumns(
            {column: col(column).cast("bigint") for column in ("start_s", "end_s")}
        )
        .filter(col("start_s") < col("end_s"))
    )


def spans_of_types(feed: DataFrame, *event_types: str) -> DataFrame:
    """Return the ``plausible_spans`` of the given event types that have a machine id."""
    return plausible_spans(
        drop_null_machine_ids(feed).filter(col("event_type").isin(*event_types))
    )


def up_spans(feed: DataFrame) -> DataFrame:
    """Return plausible up intervals in whole seconds, with exclusive ends. Duplicates are kept."""
    return spans_of_types(feed, UP_EVENT_TYPE)


def with_inventory(df: DataFrame, machines: DataFrame, *columns: str) -> DataFrame:
    """Left-join inventory columns onto a DataFrame with few rows per machine.

    The columns are null for machines missing from the inventory. The inventory grows with the
    fleet, so Spark decides from its size whether to broadcast it.
    """
    return df.join(machines.select("machine_id", *columns), "machine_id", "left")


def with_inventory_skewed(
    df: DataFrame, machines: DataFrame, *columns: str
) -> DataFrame:
    """Like ``with_inventory``, for input that may be skewed on ``machine_id``."""
    return skew_join(
        df, machines.select("machine_id", *columns), ["machine_id"], "left"
    )


def join_location(df: DataFrame, machines: DataFrame, location_col: str) -> DataFrame:
    """Add the machine's ``site_id`` or ``room_id``, dropping rows whose machine has none."""
    return skew_join(
        df,
        machines.select("machine_id", location_col).dropna(),
        ["machine_id"],
        "inner",
    )


def filter_by_machines(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the rows whose ``machine_id`` is in ``machines``, preserving column order."""
    filtered_df = skew_join(
        df, machines.select("machine_id"), ["machine_id"], "left_semi"
    )
    return filtered_df.select(*df.columns)
