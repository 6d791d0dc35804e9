"""As-of joins that avoid a many-to-many range join between each key's rows and events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    sequence,
    struct,
    when,
)

from upledger.functions.clock import DAY
from upledger.functions.numbers import floor_quotient
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import cumulative_window, with_preceding_max
from upledger.operators.spans import SLAB_SECONDS


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, tolerance: int
) -> DataFrame:
    """Add the first ``event`` for each row's key in ``[at, at + tolerance]``, or null if none.

    Both inputs hold whole seconds in ``at``; ties within a second resolve to the smallest event.
    The inputs are unioned, aggregated per second and partitioned by key and day, so a task sorts
    at most a day's worth of seconds. Events early in a day are replicated to the previous day.
    """
    day = floor_quotient("at", DAY)
    candidate_days = explode(sequence(floor_quotient(col("at") - tolerance, DAY), day))
    lookups = df.select(key, day.alias("day"), "at", lit(True).alias("asked"))
    candidates = events.select(key, candidate_days.alias("day"), "at", "event")
    timeline = (
        union_by_name(lookups, candidates)
        .groupBy(key, "day", "at")
        .agg(F.max("asked").alias("asked"), F.min("event").alias("event"))
    )
    forward_window = cumulative_window(
        Window.partitionBy(key, "day").orderBy(desc("at"))
    )
    event_at = when(col("event").isNotNull(), col("at"))
    matches = (
        timeline.withColumns(
            {
                "event_at": F.min(event_at).over(forward_window),
                "event": last("event", ignorenulls=True).over(forward_window),
            }
        )
        .filter(col("asked") & (col("event_at") <= col("at") + tolerance))
        .select(key, "at", "event")
    )
    return df.join(matches, [key, "at"], "left")


def with_last_event(df: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add the latest ``event`` for each row's key at or before ``at``, or null if none.

    The lookback is unbounded. Inputs and tie-breaking match ``with_next_event``. A task sorts at
    most one time bucket of ``SLAB_SECONDS``, and only each bucket's last event is carried forward.
    """
    lookups = df.select(key, "at", lit(True).alias("asked"))
    timeline = (
        union_by_name(lookups, events.select(key, "at", "event"))
        .groupBy(key, "at")
        .agg(F.max("asked").alias("asked"), F.min("event").alias("event"))
        .withColumn("dated", when(col("event").isNotNull(), struct("at", "event")))
    )
    matches = (
        with_preceding_max(
            timeline, [key], floor_quotient("at", SLAB_SECONDS), ["at"], "dated"
        )
        .filter("asked")
        .select(key, "at", coalesce("dated", "earlier_max")["event"].alias("event"))
    )
    return df.join(matches, [key, "at"], "left")
