"""Typed feed audits: data quality, clock faults, latency, shared ids and inventory mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from upledger.functions.clock import DAY, MINUTE, duration_truncate_last, utc_date
from upledger.functions.numbers import sum_if
from upledger.operators import spans
from upledger.operators.feed import (
    CONTENT_COLUMNS,
    EARLIEST_SECOND,
    UP_EVENT_TYPE,
    has_known_type,
    has_plausible_times,
    has_valid_times,
    is_plausible,
    with_inventory_skewed,
    up_spans,
    drop_null_machine_ids,
)
from upledger.operators.ranking import exact_quantiles


def feed_quality(feed: DataFrame, late_threshold_seconds: int = DAY) -> DataFrame:
    """Count delivered rows and records failing each quality check, per UTC arrival date.

    A record is ``resent`` if one with a lower ``rec`` has the same content. To avoid ranking
    potentially large groups of duplicates, each distinct payload is counted once on the date of
    its first record; all other records count as resent.
    """
    # No-op filter: makes both branches below read the same columns so the shuffle is reused.
    records = (
        feed.groupBy("rec", "received_at", *CONTENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("received_on", utc_date("received_at"))
    )
    times_plausible = has_plausible_times()
    delay = unix_micros("received_at") / 1_000_000 - col("end_s")
    fault_conditions = {
        "no_machine": col("machine_id").isNull(),
        "odd_type": ~has_known_type(),
        "bad_time": ~times_plausible,
        "not_positive": times_plausible & (col("end_s") <= col("start_s")),
        "late": times_plausible & (delay > late_threshold_seconds),
        "from_future": times_plausible & (delay < 0),
    }
    daily_counts = records.groupBy("received_on").agg(
        F.sum("copies").alias("delivered"),
        count("*").alias("records"),
        *(
            count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ),
    )
    original_counts = (
        records.groupBy(*CONTENT_COLUMNS)
        .agg(min_by("received_on", "rec").alias("received_on"))
        .groupBy("received_on")
        .agg(count("*").alias("originals"))
    )
    resent_count = col("records") - coalesce("originals", lit(0))
    return daily_counts.join(original_counts, "received_on", "left").select(
        "received_on",
        "delivered",
        "records",
        resent_count.alias("resent"),
        *fault_conditions,
    )


def clock_faults(feed: DataFrame, tolerance: int = MINUTE) -> DataFrame:
    """Find machines with clock faults and the uptime those faults add to their raw totals.

    The fault is ``milliseconds`` if a record's times are plausible in that unit, ``reset`` if it
    starts before the earliest plausible time, and ``ahead`` if it is plausible but ends more than
    ``tolerance`` seconds after it was received. ``records`` is a distinct count, whereas
    ``seconds`` includes duplicate deliveries to match the raw total.
    """
    start, end = col("start_s"), col("end_s")
    fault = (
        when(is_plausible(start / 1000) & is_plausible(end / 1000), "milliseconds")
        .when(start < EARLIEST_SECOND, "reset")
        .when(
            has_plausible_times() & (end > unix_seconds("received_at") + tolerance),
            "ahead",
        )
    )
    return (
        drop_null_machine_ids(feed)
        .withColumn("fault", fault)
        .filter(has_valid_times() & col("fault").isNotNull())
        .groupBy("machine_id", "fault")
        .agg(
            count_distinct("rec").alias("records"),
            sum_if(
                col("event_type") == UP_EVENT_TYPE, duration_truncate_last(start, end)
            ).alias("seconds"),
            utc_date(F.min("received_at")).alias("first_seen_on"),
            utc_date(F.max("received_at")).alias("last_seen_on"),
        )
    )


def arrival_delays(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute exact per-site quantiles of seconds from an up interval's end to its first arrival.

    These indicate how long to wait before publishing daily metrics. Duplicate intervals count
    once, and negative delays caused by a clock running ahead are clamped to zero.
    """
    delay = greatest(unix_seconds(F.min("received_at")) - col("end_s"), lit(0))
    intervals = (
        up_spans(feed)
        .groupBy("machine_id", "start_s", "end_s")
        .agg(delay.alias("delay"))
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "longest": 100}
    delays = with_inventory_skewed(intervals, machines, "site_id")
    quantiles = exact_quantiles(delays, ["site_id"], "delay", percentiles)
    return quantiles.withColumnRenamed("total", "intervals")


def deduplicate_runs(feed: DataFrame) -> DataFrame:
    """Keep the longest up span per machine and start, dropping duplicates and interim reports."""
    return (
        up_spans(feed)
        .groupBy("machine_id", "start_s")
        .agg(F.max("end_s").alias("end_s"))
    )


def detect_shared_ids(feed: DataFrame) -> DataFrame:
    """Find ids with overlapping runs, as happens when machines are cloned from one image.

    ``peak_depth`` is the maximum number of concurrent runs, ``peak_at`` the second it is first
    reached, and ``shared_seconds`` the total time with two or more concurrent runs.
    """
    # No-op filter: makes both branches below read the same columns so the shuffle is reused.
    all_runs = deduplicate_runs(feed).filter(spans.length() > 0)
    segments = spans.sweep(
        all_runs.withColumn("depth", lit(1)), ["machine_id"], ["depth"]
    )
    overlap_stats = (
        segments.filter(col("depth") > 1)
        .groupBy("machine_id")
        .agg(
            F.max("depth").alias("peak_depth"),
            min_by("start_s", struct(-col("depth"), "start_s")).alias("peak_at"),
            F.sum(spans.length()).alias("shared_seconds"),
        )
    )
    return (
        all_runs.groupBy("machine_id")
        .agg(count("*").alias("runs"))
        .join(overlap_stats, "machine_id")
    )


def inventory_mismatches(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Reconcile the feed with the inventory, returning the first matching finding per machine.

    ``unlisted`` machines appear only in the feed and ``silent`` machines only in the inventory.
    ``never_up`` machines have no up records, and ``no_good_times`` machines none with valid times.
    """
    is_up = col("event_type") == UP_EVENT_TYPE
    feed_stats = (
        drop_null_machine_ids(feed)
        .groupBy("machine_id")
        .agg(
            count_distinct("rec").alias("records"),
            count_if(is_up).alias("up_rows"),
            count_if(is_up & has_valid_times()).alias("good_rows"),
            utc_date(F.max("received_at")).alias("last_heard_on"),
        )
    )
    inventory = machines.select("machine_id", "site_id", lit(True).alias("listed"))
    finding = (
        when(col("listed").isNull(), "unlisted")
        .when(col("records").isNull(), "silent")
        .when(col("up_rows") == 0, "never_up")
        .when(col("good_rows") == 0, "no_good_times")
    )
    return (
        feed_stats.join(inventory, "machine_id", "full")
        .select(
            "machine_id",
            finding.alias("finding"),
            "site_id",
            coalesce("records", lit(0)).alias("records"),
            "last_heard_on",
        )
        .filter(col("finding").isNotNull())
    )
