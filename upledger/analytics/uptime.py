"""Machine uptime metrics: sessions, outages, daily totals and service levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from upledger.functions.clock import DAY
from upledger.functions.numbers import sum_if
from upledger.operators import spans, timeline
from upledger.operators.feed import (
    DOWN_EVENT_TYPE,
    UP_EVENT_TYPE,
    filter_by_machines,
    with_inventory_skewed,
    spans_of_types,
    up_spans,
)
from upledger.operators.frames import union_by_name


def up_sessions(feed: DataFrame) -> DataFrame:
    """Merge up intervals into sessions, with their ``seconds`` and distinct ``records`` count."""
    records = up_spans(feed).select("rec", "machine_id", "start_s", "end_s").distinct()
    merged = spans.merge(
        records.withColumn("records", lit(1)), "machine_id", ["records"]
    )
    seconds = spans.length().alias("seconds")
    return merged.select("machine_id", "start_s", "end_s", seconds, "records")


def time_accounting(feed: DataFrame) -> DataFrame:
    """Split each machine's observed time into up, down, conflicting and unknown seconds.

    ``double_counted_seconds`` is the amount by which a naive sum of up intervals overstates uptime.
    """
    weighted = spans_of_types(feed, UP_EVENT_TYPE, DOWN_EVENT_TYPE).withColumns(
        {
            "ups": (col("event_type") == UP_EVENT_TYPE).cast("int"),
            "downs": (col("event_type") == DOWN_EVENT_TYPE).cast("int"),
        }
    )
    segments = spans.sweep(weighted, ["machine_id"], ["ups", "downs"])
    is_up = col("ups") > 0
    is_down = col("downs") > 0
    seconds = spans.length()
    observed_seconds = F.max("end_s") - F.min("start_s")
    return segments.groupBy("machine_id").agg(
        observed_seconds.alias("span_seconds"),
        sum_if(is_up & ~is_down, seconds).alias("up_seconds"),
        sum_if(is_down & ~is_up, seconds).alias("down_seconds"),
        sum_if(is_up & is_down, seconds).alias("conflict_seconds"),
        (observed_seconds - sum_if(is_up | is_down, seconds)).alias("unknown_seconds"),
        sum_if(is_up, (col("ups") - 1) * seconds).alias("double_counted_seconds"),
    )


def outages(feed: DataFrame, machines: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Return gaps between sessions, split into planned (room maintenance) and unplanned seconds."""
    gaps = with_inventory_skewed(
        spans.gaps(timeline.sessions(feed), "machine_id"), machines, "room_id"
    )
    maintenance_windows = timeline.maintenance_spans(maintenance)
    return spans.with_overlap(
        gaps, maintenance_windows, "room_id", "planned_seconds"
    ).select(
        "machine_id",
        "start_s",
        "end_s",
        "planned_seconds",
        (spans.length() - col("planned_seconds")).alias("unplanned_seconds"),
    )


def daily_uptime(feed: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Compute uptime, sessions started and rolling availability per machine and day."""
    day_window = Window.partitionBy("machine_id").orderBy("day_no")
    continues_session = lag("last_end").over(day_window).eqNullSafe(col("first_start"))
    trailing_uptime = F.sum("up_seconds").over(
        day_window.rangeBetween(1 - trailing_days, 0)
    )
    return timeline.machine_days(feed).select(
        "machine_id",
        "day_no",
        "up_seconds",
        (col("pieces") - continues_session.cast("int")).alias("sessions_started"),
        (trailing_uptime / (trailing_days * DAY)).alias("trailing_ratio"),
    )


def monthly_service_level(
    feed: DataFrame,
    machines: DataFrame,
    sites: DataFrame,
    maintenance: DataFrame,
    kind: str = "server",
) -> DataFrame:
    """Compare each site's monthly availability for one kind of machine with the site's target.

    A machine is expected to be up from its first to its last second of uptime, except during its
    room's maintenance windows. Uptime during maintenance is excluded from all totals.
    """
    servers = machines.filter(col("kind") == kind)
    server_spans = filter_by_machines(up_spans(feed), servers)
    uptime = spans.coverage(server_spans, "machine_id").select(
        "machine_id", "start_s", "end_s"
    )
    expected = uptime.groupBy("machine_id").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s")
    )
    combined = union_by_name(
        uptime.withColumn("is_up", lit(True)), expected.withColumn("is_up", lit(False))
    )
    monthly_spans = spans.split_by_month(
        with_inventory_skewed(combined, servers, "site_id", "room_id")
    )
    service_seconds = spans.length() - col("planned")
    is_expected = ~col("is_up") & (service_seconds > 0)
    availability = col("up_seconds") / col("due_seconds")
    return (
        spans.with_overlap(
            monthly_spans, timeline.maintenance_spans(maintenance), "room_id", "planned"
        )
        .groupBy("site_id", "month_start")
        .agg(
            count_if(is_expected).alias("servers"),
            sum_if(is_expected, service_seconds).alias("due_seconds"),
            sum_if(col("is_up"), service_seconds).alias("up_seconds"),
        )
        .filter(col("servers") > 0)
        .join(sites.select("site_id", "target_ratio"), "site_id")
        .withColumns(
            {
                "availability": availability,
                "target_met": availability >= col("target_ratio"),
            }
        )
        .drop("target_ratio")
    )
