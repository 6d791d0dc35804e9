"""Skew-resistant set operations on time spans.

A span is a row with an integer ``start_s`` and an exclusive ``end_s`` greater than ``start_s``.

Merging and sweeping both need spans in time order, and partitioning by key alone would put a hot
key's entire history in one task. Spans are therefore first split into fixed-width time buckets
(slabs) and pre-aggregated per second. This leaves at most one row per key and second of a slab,
regardless of input size, and slabs are processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log2,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from upledger.functions.clock import DAY, date_to_epoch_seconds, month_of, month_start
from upledger.functions.numbers import floor_quotient, sum_if, sum_or_zero
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import cumulative_window

SLAB_SECONDS = 28 * DAY


def length() -> Column:
    """Return the span's duration in seconds."""
    return col("end_s") - col("start_s")


def explode_periods(width: int) -> Column:
    """Explode a span into the index of each period of ``width`` seconds that it overlaps."""
    first = floor_quotient("start_s", width)
    last = floor_quotient(col("end_s") - 1, width)
    return explode(sequence(first, last))


def explode_endpoints() -> Column:
    """Explode a span into its start and end times as ``at``, with a ``sign`` of 1 and -1."""
    start = struct(col("start_s").alias("at"), lit(1).alias("sign"))
    end = struct(col("end_s").alias("at"), lit(-1).alias("sign"))
    return inline(F.array(start, end))


def clip(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip spans to the given bounds, treating a null bound as unbounded."""
    return spans.withColumns(
        {"start_s": greatest("start_s", start), "end_s": least("end_s", end)}
    )


def split_by_period(spans: DataFrame, width: int, period_col: str) -> DataFrame:
    """Split spans at every multiple of ``width`` and add the period index as ``period_col``."""
    return _clip_to_period(
        spans.withColumn(period_col, explode_periods(width)), width, period_col
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at UTC month boundaries and add each segment's ``month_start``."""
    months = explode(sequence(month_of("start_s"), month_of(col("end_s") - 1)))
    segments = spans.withColumn("month", months).withColumn(
        "month_start", month_start("month")
    )
    month_end = date_to_epoch_seconds(add_months("month_start", 1))
    return clip(segments, date_to_epoch_seconds("month_start"), month_end).drop("month")


def coverage(spans: DataFrame, key: str, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Return the union of each key's spans as disjoint segments, each within a single ``slab``.

    Overlapping and adjacent spans are merged. ``next_start_s`` is the start of the next segment in
    the same slab, and ``opens_slab`` flags the first. Columns in ``sum_cols`` are summed into the
    segment in which their span starts. This is sufficient for any metric that sums seconds;
    ``merge`` also merges segments across slabs.
    """
    premerged = _premerge_per_slab(spans, key, sum_cols)
    slab_window = Window.partitionBy(key, "slab").orderBy("start_s")
    segment_ends = premerged.select(
        key,
        "slab",
        "start_s",
        F.first("start_s").over(cumulative_window(slab_window)).alias("first_start_s"),
        F.max("end_s").over(cumulative_window(slab_window)).alias("end_s"),
        lead("start_s").over(slab_window).alias("next_start_s"),
        *(
            F.sum(name).over(cumulative_window(slab_window)).alias(name)
            for name in sum_cols
        ),
    ).filter(col("next_start_s").isNull() | (col("next_start_s") > col("end_s")))
    segment_start = lag("next_start_s").over(slab_window)
    return segment_ends.select(
        key,
        "slab",
        coalesce(segment_start, "first_start_s").alias("start_s"),
        "end_s",
        "next_start_s",
        segment_start.isNull().alias("opens_slab"),
        *(
            (col(name) - lag(name, 1, 0).over(slab_window)).alias(name)
            for name in sum_cols
        ),
    )


def daily_coverage(spans: DataFrame, key: str) -> DataFrame:
    """Aggregate each key's ``coverage`` for every ``day_no`` that it overlaps.

    ``seconds`` is the day's covered duration, ``pieces`` counts its disjoint segments, and
    ``first_start`` and ``last_end`` bound them. Days often outnumber spans, so they are derived
    from the sorted spans instead of a hash aggregate, and a task only has to hold the spans.
    """
    start, day = col("start_s"), col("day_no")
    day_start, day_end = day * DAY, (day + 1) * DAY
    # Both windows share a single sort.
    slab_window = Window.partitionBy(key, "slab").orderBy("day_no", "start_s")
    day_window = cumulative_window(
        Window.partitionBy(key, "slab", "day_no").orderBy("start_s")
    )
    preceding_window = slab_window.rowsBetween(Window.unboundedPreceding, -1)
    with_neighbors = (
        _premerge_per_slab(spans, key)
        .withColumn("day_no", floor_quotient("start_s", DAY))
        .withColumns(
            {
                "reached": F.max("end_s").over(preceding_window),
                "next_day": lead("day_no").over(slab_window),
            }
        )
    )
    has_gap = (col("reached") > day_start) & (col("reached") < start)
    coverage_start = when(col("reached") > day_start, day_start).otherwise(start)
    next_day = col("next_day")
    last_row_per_day = with_neighbors.select(
        key,
        "day_no",
        "next_day",
        greatest("end_s", "reached").alias("last_end"),
        F.first(coverage_start).over(day_window).alias("first_start"),
        F.sum(has_gap.cast("int")).over(day_window).alias("gaps"),
        F.sum(when(has_gap, start - col("reached"))).over(day_window).alias("idle"),
    ).filter(next_day.isNull() | (next_day > day))
    # Also generate rows for subsequent days that are covered but in which no span starts.
    last_day = least(floor_quotient(col("last_end") - 1, DAY), next_day - 1)
    days = last_row_per_day.withColumn("start_day", day).withColumn(
        "day_no", explode(sequence(day, last_day))
    )

    def zero_unless_start_day(metric_col: str) -> Column:
        return coalesce(when(day == col("start_day"), col(metric_col)), lit(0))

    first_start = greatest("first_start", day_start)
    last_end = least("last_end", day_end)
    return days.select(
        key,
        "day_no",
        (last_end - first_start - zero_unless_start_day("idle")).alias("seconds"),
        (zero_unless_start_day("gaps") + 1).alias("pieces"),
        first_start.alias("first_start"),
        last_end.alias("last_end"),
    )


def merge(
    spans: DataFrame, key: str, sum_cols: Sequence[str] = (), min_gap: int = 1
) -> DataFrame:
    """Merge each key's spans into maximal spans at least ``min_gap`` seconds apart.

    ``next_start_s`` is the start of the key's next merged span, or null for the last one. Columns
    in ``sum_cols`` are summed per merged span. Only a slab's first and last segments can merge
    across slabs, so only those are shuffled to one task per key and sorted again.
    """
    padding = min_gap - 1
    segments = coverage(
        spans.withColumn("end_s", col("end_s") + padding), key, sum_cols
    )
    is_boundary = col("opens_slab") | col("next_start_s").isNull()
    segment = struct(
        "start_s", "end_s", "next_start_s", *sum_cols, is_boundary.alias("at_edge")
    )
    # The generator blocks predicate pushdown and column pruning, so both branches below reuse the
    # same shuffle and the slabs are sorted only once.
    repartitioned = (
        segments.select(
            key, when(~is_boundary, col("slab")).alias("slab"), segment.alias("piece")
        )
        .repartition(key, "slab")
        .select(key, "slab", inline(F.array("piece")))
    )
    interior = repartitioned.filter(~col("at_edge")).drop("slab", "at_edge")
    merged_spans = union_by_name(
        interior, _merge_across_slabs(repartitioned.filter("at_edge"), key, sum_cols)
    )
    return merged_spans.withColumn("end_s", col("end_s") - padding)


def gaps(merged_spans: DataFrame, *keys: str) -> DataFrame:
    """Return the gaps between consecutive spans of a ``merge`` result."""
    return merged_spans.filter(col("next_start_s").isNotNull()).select(
        *keys, col("end_s").alias("start_s"), col("next_start_s").alias("end_s")
    )


def sweep(
    spans: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
    width: int = SLAB_SECONDS,
) -> DataFrame:
    """Compute each key's step function of summed weights over time, using a sweep line.

    A step runs from one span endpoint to the next and stays within a ``slab`` of ``width``
    seconds. Each weight column holds the sum over the spans that cover the step, which is 0
    between spans.
    """
    deltas = (
        split_by_period(spans, width, "slab")
        .select(*keys, "slab", *weight_cols, explode_endpoints())
        .groupBy(*keys, "slab", "at")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in weight_cols))
    )
    slab_window = Window.partitionBy(*keys, "slab").orderBy("at")
    return deltas.select(
        *keys,
        "slab",
        col("at").alias("start_s"),
        lead("at").over(slab_window).alias("end_s"),
        *(
            F.sum(name).over(cumulative_window(slab_window)).alias(name)
            for name in weight_cols
        ),
    ).filter(col("end_s").isNotNull())


def with_overlap(
    spans: DataFrame, other_spans: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the seconds by which each span overlaps its key's ``other_spans``.

    The rows of ``spans`` must be distinct, and ``other_spans`` must be disjoint per key. The latter
    are collected into one row of sorted arrays per key and day, with a prefix sum of durations. The
    overlap is the difference of two prefix sums found by binary search, which avoids a range join.
    """

    def covered_seconds_before(time_col: str, started_count_col: str) -> Column:
        segment_index = col(started_count_col) - 1
        remaining_seconds = greatest(get("ends", segment_index) - col(time_col), lit(0))
        return coalesce(get("totals", segment_index) - remaining_seconds, lit(0))

    join_keys = [key, "cover_day"]
    prefix_sum = F.sum(length()).over(
        cumulative_window(Window.partitionBy(*join_keys).orderBy("start_s"))
    )
    daily_arrays = _collect_sorted_arrays(
        split_by_period(other_spans, DAY, "cover_day").withColumn(
            "total", prefix_sum.cast("int")
        ),
        join_keys,
        starts="start_s",
        ends="end_s",
        totals="total",
    )
    overlap = covered_seconds_before("end_s", "by_end") - covered_seconds_before(
        "start_s", "by_start"
    )
    joined = spans.withColumn("cover_day", explode_periods(DAY)).join(
        daily_arrays, join_keys, "left"
    )
    return (
        _count_below(joined, by_start=("starts", "start_s"), by_end=("starts", "end_s"))
        .groupBy(*spans.columns)
        .agg(sum_or_zero(overlap).alias(output_col))
    )


def subtract(spans: DataFrame, other_spans: DataFrame, key: str) -> DataFrame:
    """Subtract each key's disjoint ``other_spans`` from ``spans``, splitting at day boundaries.

    Within a day, gap ``n`` ends where segment ``n`` of ``other_spans`` starts. Binary search finds
    the first and last gap that each span overlaps.
    """
    join_keys = [key, "cover_day"]
    daily_arrays = _collect_sorted_arrays(
        split_by_period(other_spans, DAY, "cover_day"),
        join_keys,
        starts="start_s",
        ends="end_s",
    )
    joined = split_by_period(spans, DAY, "cover_day").join(
        daily_arrays, join_keys, "left"
    )
    gap_ranges = _count_below(
        joined, lowest=("starts", "start_s"), highest=("ends", "end_s")
    )
    exploded = gap_ranges.withColumn("stretch", explode(sequence("lowest", "highest")))
    remaining = clip(
        exploded, get("ends", col("stretch") - 1), get("starts", col("stretch"))
    )
    return remaining.filter(length() > 0).select(*spans.columns)


def join_points_in_spans(spans: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Join each span to the ``points`` with the same key whose time ``at`` falls within it.

    Points are looked up per key and day by binary search, so only matching pairs are generated.
    """
    distinct_points = points.select(
        key, "at", floor_quotient("at", DAY).alias("day")
    ).distinct()
    daily_arrays = _collect_sorted_arrays(distinct_points, [key, "day"], seconds="at")
    joined = spans.withColumn("day", explode_periods(DAY)).join(
        daily_arrays, [key, "day"], "left"
    )
    matching_points = F.slice(
        "seconds", col("by_start") + 1, col("by_end") - col("by_start")
    )
    return (
        _count_below(
            joined, by_start=("seconds", "start_s"), by_end=("seconds", "end_s")
        )
        .select(*spans.columns, explode(matching_points).alias("at"))
        .join(points, [key, "at"])
    )


def _collect_sorted_arrays(
    df: DataFrame, group_keys: Sequence[str], **columns: str
) -> DataFrame:
    """Collect each column into an ascending array per key and day (at most 86,400 elements)."""
    arrays = (
        sort_array(collect_list(column)).alias(name) for name, column in columns.items()
    )
    return df.groupBy(*group_keys).agg(*arrays)


def _count_below(df: DataFrame, **searches: tuple[str, str]) -> DataFrame:
    """For each ``name=(array, limit)``, add the count of elements below the limit (0 if null).

    The binary search is unrolled into one projection per bit. A lambda would break whole-stage
    codegen, causing the arrays to be copied into every row.
    """
    df = df.withColumns(dict.fromkeys(searches, lit(0)))
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in searches]
    for bit in reversed(range(DAY.bit_length())):
        step_exprs = (
            f"{name} + if(get({array}, {name} + {2**bit - 1}) < {limit}, {2**bit}, 0) AS {name}"
            for name, (array, limit) in searches.items()
        )
        df = df.selectExpr(*passthrough_cols, *step_exprs)
    return df


def _premerge_per_slab(
    spans: DataFrame, key: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Split spans at ``slab`` boundaries and merge those that share an anchor."""
    starts_in_slab = col("slab") == floor_quotient("start_s", SLAB_SECONDS)
    bucketed = spans.withColumn("slab", explode_periods(SLAB_SECONDS)).withColumn(
        "starts_here", starts_in_slab
    )
    return (
        _clip_to_period(bucketed, SLAB_SECONDS, "slab")
        .groupBy(key, "slab", _anchor())
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            *(sum_if(col("starts_here"), name).alias(name) for name in sum_cols),
        )
    )


def _anchor() -> Column:
    """Round ``end_s`` down to a multiple of the largest power of two not above the span's length.

    Spans with the same anchor overlap or are adjacent, so their union runs from the minimum start
    to the maximum end. Spans of similar length and position tend to share an anchor, which lets
    partial aggregation merge most of a hot key's spans before the shuffle.
    """
    bits = log2(length()).cast("int")
    return call_function(
        "shiftleft", call_function("shiftright", col("end_s"), bits), bits
    )


def _clip_to_period(spans: DataFrame, width: int, period_col: str) -> DataFrame:
    return clip(spans, col(period_col) * width, (col(period_col) + 1) * width)


def _merge_across_slabs(
    segments: DataFrame, key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent segments. Their null ``slab`` is included only to reuse the partitioning."""
    key_window = Window.partitionBy(key, "slab").orderBy("start_s")
    starts_new_span = ~lag("end_s").over(key_window).eqNullSafe(col("start_s"))
    with_boundaries = segments.withColumns(
        {
            "opened_at": when(starts_new_span, col("start_s")),
            "next_start_s": coalesce("next_start_s", lead("start_s").over(key_window)),
        }
    )
    return (
        with_boundaries.withColumn(
            "opened_at", F.max("opened_at").over(cumulative_window(key_window))
        )
        .groupBy(key, "slab", col("opened_at").alias("start_s"))
        .agg(
            F.max("end_s").alias("end_s"),
            max_by("next_start_s", "end_s").alias("next_start_s"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("slab")
    )
