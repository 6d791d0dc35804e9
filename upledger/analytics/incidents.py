"""Mass outage detection, maintenance outcomes and outage cause classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
)

from upledger.functions.clock import DAY, HOUR, MINUTE, WEEK
from upledger.functions.numbers import ceil_quotient, quotient
from upledger.operators import spans, timeline
from upledger.operators.feed import (
    DOWN_EVENT_TYPE,
    has_plausible_times,
    join_location,
    filter_by_machines,
    with_inventory_skewed,
    spans_of_types,
    up_spans,
)
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import exact_quantiles
from upledger.sources.scratch import materialize

SLOT_SECONDS = 10 * MINUTE
MIN_STOPPED = 3

# Thresholds for classifying outage causes.
MIN_UNREPORTED_SECONDS = MINUTE
MAINTENANCE_MARGIN = 10 * MINUTE
MIN_RECURRING_OUTAGE_SECONDS = 15 * MINUTE
MIN_RECURRENCES = 2
MAX_RECURRENCE_INTERVAL = 2 * WEEK
HOURS_PER_DAY = DAY // HOUR


def detect_mass_outages(sessions: DataFrame, location_col: str) -> DataFrame:
    """Find ten-minute slots where at least half of a location's running machines stop (minimum 3).

    A machine is ``running`` if it is up at the first second of the ``slot``. It is ``stopped`` if
    that session ends within the slot and is not its last, so the end of the trace is not counted
    as an outage. The sweep operates on slot ranges, so sessions are never exploded into slots.
    """
    first_slot = ceil_quotient("start_s", SLOT_SECONDS)
    last_slot = _stop_slot("end_s")
    stop_flag = col("next_start_s").isNotNull().cast("int")
    segments = array(
        struct(
            first_slot.alias("start_s"),
            last_slot.alias("end_s"),
            lit(0).alias("stopped"),
        ),
        struct(
            last_slot.alias("start_s"),
            (last_slot + 1).alias("end_s"),
            stop_flag.alias("stopped"),
        ),
    )
    ranges = sessions.filter(first_slot <= last_slot).select(
        location_col, lit(1).alias("running"), inline(segments)
    )
    ranges = ranges.filter(spans.length() > 0)
    return (
        spans.sweep(
            ranges,
            [location_col],
            ["running", "stopped"],
            spans.SLAB_SECONDS // SLOT_SECONDS,
        )
        .filter(
            (col("stopped") >= MIN_STOPPED) & (col("stopped") * 2 >= col("running"))
        )
        .select(location_col, col("start_s").alias("slot"), "running", "stopped")
    )


def site_outage_events(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Return site-level mass outages with their first stop and 50% and 100% recovery times."""
    sessions = materialize(join_location(timeline.sessions(feed), machines, "site_id"))
    event_keys = ["site_id", "slot", "running", "stopped"]
    affected_sessions = materialize(
        sessions.withColumn("slot", _stop_slot("end_s"))
        .filter(
            col("next_start_s").isNotNull()
            & (col("start_s") <= col("slot") * SLOT_SECONDS)
        )
        .join(detect_mass_outages(sessions, "site_id"), ["site_id", "slot"])
    )
    percentiles = {"half_back_at": 50, "all_back_at": 100}
    recovery_times = exact_quantiles(
        affected_sessions, event_keys, "next_start_s", percentiles
    )
    return (
        affected_sessions.groupBy(*event_keys)
        .agg(F.min("end_s").alias("first_stop"))
        .join(recovery_times.drop("total"), event_keys)
        .withColumn("slot", col("slot") * SLOT_SECONDS)
        .withColumnRenamed("slot", "slot_start")
    )


def classify_outages(
    feed: DataFrame, machines: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Label each gap between sessions with its most likely ``cause`` and supporting evidence.

    The first matching cause applies:

    * ``lost_record``: the machine's own down records cover only part of the gap, so it was
      probably up for the ``unreported_seconds``.
    * ``maintenance``: the gap starts during, or just before, a maintenance window for the
      machine's room, and is not an outage that already recurs at this time of day.
    * ``power_fault``: the gap starts with a mass outage of the site, or with one of the room that
      the machine's recurring outages do not explain. ``stopped_together`` is that outage's size.
    * ``habit``: the machine has an outage of similar duration at least every other week.
      ``similar_outages`` counts those that start outside maintenance windows.
    * ``crash``: no other cause matches.
    """
    sessions = materialize(
        with_inventory_skewed(timeline.sessions(feed), machines, "site_id", "room_id")
    )
    cycles = sessions.withColumn("cycle_seconds", col("next_start_s") - col("start_s"))
    gaps = spans.gaps(cycles, "machine_id", "site_id", "room_id", "cycle_seconds")
    reported_down = spans.coverage(spans_of_types(feed, DOWN_EVENT_TYPE), "machine_id")
    gaps = spans.with_overlap(gaps, reported_down, "machine_id", "reported_seconds")
    gaps = _with_planned_start_flag(gaps, timeline.maintenance_spans(maintenance))
    hour = quotient("start_s", HOUR) % HOURS_PER_DAY
    gaps = materialize(gaps).withColumns(
        {
            "slot": _stop_slot("start_s"),
            "size_class": floor(log2(spans.length())),
            "hour": hour,
        }
    )
    gaps = gaps.join(
        _detect_recurring_outages(gaps), ["machine_id", "size_class", "hour"]
    )
    for level in ("site", "room"):
        mass_outages = detect_mass_outages(sessions, f"{level}_id").withColumnRenamed(
            "stopped", f"{level}_stops"
        )
        gaps = gaps.join(mass_outages.drop("running"), [f"{level}_id", "slot"], "left")

    unreported_seconds = spans.length() - col("reported_seconds")
    is_recurring = col("recurs") & (spans.length() >= MIN_RECURRING_OUTAGE_SECONDS)
    is_partly_reported = (col("reported_seconds") > 0) & (
        unreported_seconds >= MIN_UNREPORTED_SECONDS
    )
    cause = (
        when(is_partly_reported, "lost_record")
        .when(
            col("planned_start") & ~(is_recurring & col("recurs_at_hour")),
            "maintenance",
        )
        .when(col("site_stops").isNotNull(), "power_fault")
        .when(is_recurring, "habit")
        .when(col("room_stops").isNotNull(), "power_fault")
        .otherwise("crash")
    )
    return gaps.select(
        "machine_id",
        "start_s",
        "end_s",
        cause.alias("cause"),
        unreported_seconds.alias("unreported_seconds"),
        "planned_start",
        coalesce("site_stops", "room_stops", lit(0)).alias("stopped_together"),
        "similar_outages",
    )


def maintenance_outcomes(
    feed: DataFrame, machines: DataFrame, maintenance: DataFrame, kind: str = "server"
) -> DataFrame:
    """Report per maintenance window if the room's ``kind`` machines stopped and recovered on time.

    Each window is padded by ten minutes on both sides. ``up_before`` counts the machines that were
    up at the padded start, and ``stopped`` those with a session that ends between then and the
    planned end. Of these, ``late`` counts those not recovered from their last such stop by the
    padded end. The first matching ``outcome`` applies:

    * ``no_room``, ``bad_times``: the window is invalid, and its counts are null.
    * ``idle``: no machine was up or stopped. ``not_done``: none stopped.
    * ``overran``: a machine recovered late.
    * ``partly_done``: fewer stopped than had been up. Otherwise it is ``on_time``.
    """
    validation_error = (
        when(col("room_id").isNull(), "no_room")
        .when(~has_plausible_times() | (col("start_s") >= col("end_s")), "bad_times")
        .alias("flaw")
    )
    windows = maintenance.filter(validation_error.isNull()).select(
        "window_id",
        "room_id",
        (col("start_s") - MAINTENANCE_MARGIN).alias("start_s"),
        "end_s",
    )
    target_spans = filter_by_machines(
        up_spans(feed), machines.filter(col("kind") == kind)
    )
    sessions = materialize(
        join_location(spans.merge(target_spans, "machine_id"), machines, "room_id")
    )
    window_counts = (
        _count_up_at_window_start(windows, sessions)
        .join(_count_stops_in_windows(windows, sessions), "window_id", "left")
        .fillna(0)
    )
    outcome = (
        when(col("up_before") + col("stopped") == 0, "idle")
        .when(col("stopped") == 0, "not_done")
        .when(col("late") > 0, "overran")
        .when(col("stopped") < col("up_before"), "partly_done")
        .otherwise("on_time")
    )
    return (
        maintenance.select("window_id", "room_id", validation_error)
        .join(window_counts, "window_id", "left")
        .withColumn("outcome", coalesce("flaw", outcome))
        .drop("flaw")
    )


def _count_up_at_window_start(windows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count machines up at each window start by adding it to the sweep as a zero-weight span."""
    weighted_spans = union_by_name(
        sessions.withColumn("up_before", lit(1)),
        windows.withColumns({"end_s": col("start_s") + 1, "up_before": lit(0)}),
    )
    up_counts = spans.sweep(weighted_spans, ["room_id"], ["up_before"])
    return windows.join(up_counts, ["room_id", "start_s"]).select(
        "window_id", "up_before"
    )


def _count_stops_in_windows(windows: DataFrame, sessions: DataFrame) -> DataFrame:
    last_second = (col("end_s") - 1).alias("at")
    stops = sessions.select("room_id", "machine_id", last_second, "next_start_s")
    recovered_at = col("next_start_s")
    is_late = recovered_at.isNull() | (recovered_at > col("end_s") + MAINTENANCE_MARGIN)
    return (
        spans.join_points_in_spans(windows, stops, "room_id")
        .groupBy("window_id")
        .agg(
            count_distinct("machine_id").alias("stopped"),
            count_if(is_late).alias("late"),
        )
    )


def _stop_slot(session_end_col: str) -> Column:
    """Return the slot containing a session's last second."""
    return quotient(col(session_end_col) - 1, SLOT_SECONDS)


def _with_planned_start_flag(
    gaps: DataFrame, maintenance_spans: DataFrame
) -> DataFrame:
    clipped_end = least("end_s", col("start_s") + MAINTENANCE_MARGIN)
    clipped_gaps = gaps.withColumns({"gap_end": col("end_s"), "end_s": clipped_end})
    return (
        spans.with_overlap(clipped_gaps, maintenance_spans, "room_id", "planned_start")
        .withColumns(
            {"end_s": col("gap_end"), "planned_start": col("planned_start") > 0}
        )
        .drop("gap_end")
    )


def _detect_recurring_outages(gaps: DataFrame) -> DataFrame:
    """Flag recurring outages per machine, log2 duration bucket and hour of day.

    Adjacent buckets and hours count as matches. Outages during maintenance are not counted.
    """
    by_machine = Window.partitionBy("machine_id")
    adjacent_buckets = by_machine.orderBy("size_class").rangeBetween(-1, 1)
    hour_diff = F.abs(col("hour") - col("other.hour"))
    is_similar_hour = least(hour_diff, HOURS_PER_DAY - hour_diff) <= 1

    def is_recurring(outage_count: Column) -> Column:
        return (outage_count >= MIN_RECURRENCES) & (
            outage_count * MAX_RECURRENCE_INTERVAL >= F.max("observed")
        )

    return (
        gaps.groupBy("machine_id", "size_class", "hour")
        .agg(
            count_if(~col("planned_start")).alias("outages"),
            F.sum("cycle_seconds").alias("cycle_seconds"),
        )
        .withColumn("observed", F.sum("cycle_seconds").over(by_machine))
        .withColumn(
            "others", collect_list(struct("hour", "outages")).over(adjacent_buckets)
        )
        .withColumn("other", explode("others"))
        .groupBy("machine_id", "size_class", "hour")
        .agg(
            F.sum("other.outages").alias("similar_outages"),
            is_recurring(F.sum("other.outages")).alias("recurs"),
            is_recurring(F.sum(when(is_similar_hour, col("other.outages")))).alias(
                "recurs_at_hour"
            ),
        )
    )
