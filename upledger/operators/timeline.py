"""Machine uptime derived from the typed feed, with overlapping time counted only once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from upledger.functions.clock import (
    DAY,
    DAYS_SINCE_MONDAY_AT_ZERO,
    HOUR,
    HOURS_PER_WEEK,
    MINUTE,
    WEEK,
)
from upledger.functions.numbers import floor_quotient, quotient
from upledger.operators import spans
from upledger.operators.feed import (
    EARLIEST_SECOND,
    LATEST_SECOND,
    with_inventory_skewed,
    up_spans,
)
from upledger.operators.ranking import cumulative_window


def uptime_coverage(feed: DataFrame) -> DataFrame:
    """Return disjoint uptime segments per machine; cheaper than sessions for summing seconds."""
    return spans.coverage(up_spans(feed), "machine_id")


def sessions(feed: DataFrame) -> DataFrame:
    """Merge uptime into sessions: ``machine_id``, ``start_s``, ``end_s``, ``next_start_s``."""
    return spans.merge(up_spans(feed), "machine_id")


def machine_days(feed: DataFrame) -> DataFrame:
    """Return one row per machine and UTC day with uptime.

    ``up_seconds`` ranges from 1 to 86400 and ``pieces`` counts the sessions that overlap the day.
    ``first_start`` and ``last_end`` bound the day's uptime. The plausible time range is under
    35,000 days, so a per-machine window partition stays small regardless of input volume.
    """
    daily_uptime = spans.daily_coverage(up_spans(feed), "machine_id")
    return daily_uptime.withColumnRenamed("seconds", "up_seconds")


def uptime_by_week_hour(
    feed: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each machine's ``up_seconds`` per local ``week_hour``, where 0 is Monday 00:00.

    Spans are not exploded into hours. The cumulative seconds spent in an hour of the week up to a
    timestamp depend only on the number of full weeks elapsed and the offset within the current
    week. Starts and ends are therefore summed with opposite signs by hour of the week, and a
    window over at most 168 rows per machine derives the totals.
    """
    machine_offsets = machines.join(
        sites.select("site_id", "utc_offset_min"), "site_id"
    )
    offset_seconds = coalesce(col("utc_offset_min").cast("bigint"), lit(0)) * MINUTE
    local_time = col("at") + offset_seconds + DAYS_SINCE_MONDAY_AT_ZERO * DAY
    sign = col("sign")
    hourly_deltas = (
        with_inventory_skewed(uptime_coverage(feed), machine_offsets, "utc_offset_min")
        .select("machine_id", "utc_offset_min", spans.explode_endpoints())
        .groupBy(
            "machine_id", quotient(pmod(local_time, lit(WEEK)), HOUR).alias("edge_hour")
        )
        .agg(
            F.sum(sign).alias("net_starts"),
            F.sum(-sign * floor_quotient(local_time, WEEK)).alias("week_turns"),
            F.sum(-sign * pmod(local_time, lit(HOUR))).alias("odd_seconds"),
        )
    )
    machine_window = Window.partitionBy("machine_id")
    hour_window = machine_window.orderBy("edge_hour")
    whole_hours = F.sum("week_turns").over(machine_window) + F.sum("net_starts").over(
        cumulative_window(hour_window)
    )
    next_edge_hour = coalesce(
        lead("edge_hour").over(hour_window),
        F.min("edge_hour").over(machine_window) + HOURS_PER_WEEK,
    )
    remainder_seconds = when(
        col("hour") == col("edge_hour"), col("odd_seconds")
    ).otherwise(0)
    return (
        hourly_deltas.withColumns(
            {"whole_hours": whole_hours, "next_edge": next_edge_hour}
        )
        .withColumn("hour", explode(sequence("edge_hour", col("next_edge") - 1)))
        .select(
            "machine_id",
            (col("hour") % HOURS_PER_WEEK).cast("int").alias("week_hour"),
            (col("whole_hours") * HOUR + remainder_seconds).alias("up_seconds"),
        )
        .filter(col("up_seconds") > 0)
    )


def maintenance_spans(maintenance: DataFrame) -> DataFrame:
    """Return disjoint maintenance spans per ``room_id``.

    Maintenance windows are dropped unless they have a room and start before they end. They are
    clipped to the plausible time range, outside which there can be no uptime.
    """
    non_null = maintenance.select("room_id", "start_s", "end_s").dropna()
    clipped = spans.clip(non_null, lit(EARLIEST_SECOND), lit(LATEST_SECOND))
    return spans.coverage(clipped.filter(col("start_s") < col("end_s")), "room_id")
