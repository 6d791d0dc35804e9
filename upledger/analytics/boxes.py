"""Reconstruct a plausible history for each physical machine (box) that shares a machine id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from upledger.analytics import feed_audits
from upledger.functions.clock import WEEK
from upledger.operators import graphs, spans
from upledger.operators.feed import DOWN_EVENT_TYPE, filter_by_machines, spans_of_types
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import value_block, with_running_total
from upledger.sources.scratch import materialize

RUN_KEY = ["machine_id", "start_s"]


def split_shared_ids(
    feed: DataFrame, min_depth: int = 3, min_shared_seconds: int = WEEK
) -> DataFrame:
    """Assign the runs of shared ids to boxes so that no box has overlapping runs.

    An id is shared if it reaches ``min_depth`` concurrent runs or ``min_shared_seconds`` of
    overlap; anything less is treated as clock skew. Each run gets a ``box_no``, a ``run_no`` within
    that box's history, and a ``link`` describing how it was matched to the previous run:

    * ``down_record``: a down record exactly spans the gap between the two runs.
    * ``longest_idle``: no down record links them, and this box had been idle the longest.
    * ``first``: this is the box's first run.

    The number of boxes is minimal given the down-record links. Runs are never iterated
    sequentially: links are built with joins and ranking, and histories by traversing the links.
    """
    shared_ids = feed_audits.detect_shared_ids(feed).filter(
        (col("peak_depth") >= min_depth) | (col("shared_seconds") >= min_shared_seconds)
    )
    shared_id_feed = filter_by_machines(feed, materialize(shared_ids))
    runs = materialize(feed_audits.deduplicate_runs(shared_id_feed))
    recorded_links = materialize(
        _link_runs_by_down_records(
            runs, spans_of_types(shared_id_feed, DOWN_EVENT_TYPE)
        )
    )
    links = materialize(
        union_by_name(recorded_links, _link_remaining_runs_fifo(runs, recorded_links))
    )

    has_previous = col("previous_s").isNotNull()
    edges = links.filter(has_previous).select(*RUN_KEY, "previous_s")
    histories = graphs.find_origins(
        edges.toDF("machine_id", "node", "parent"), "machine_id"
    )
    boxes = links.filter(~has_previous).select(
        "machine_id", col("start_s").alias("first_s"), col("turn").alias("box_no")
    )
    return (
        runs.join(links, RUN_KEY)
        .join(histories.toDF(*RUN_KEY, "first_s", "depth"), RUN_KEY, "left")
        .withColumn("first_s", coalesce("first_s", "start_s"))
        .join(boxes, ["machine_id", "first_s"])
        .withColumn("run_no", coalesce("depth", lit(0)) + 1)
        .select("machine_id", "box_no", "run_no", "start_s", "end_s", "link")
    )


def _link_runs_by_down_records(runs: DataFrame, down_spans: DataFrame) -> DataFrame:
    """Link runs one-to-one via down records; ``previous_s`` is the predecessor's start time."""
    gaps = (
        down_spans.select("machine_id", "start_s", "end_s")
        .distinct()
        .toDF("machine_id", "stopped_s", "start_s")
        .join(runs, RUN_KEY, "left_semi")
        .groupBy("machine_id", "stopped_s")
        .agg(F.min("start_s").alias("start_s"))
    )
    return (
        runs.groupBy("machine_id", col("end_s").alias("stopped_s"))
        .agg(F.min("start_s").alias("previous_s"))
        .join(gaps, ["machine_id", "stopped_s"])
        .groupBy(*RUN_KEY)
        .agg(max_by("previous_s", "stopped_s").alias("previous_s"))
        .withColumn("link", lit("down_record"))
    )


def _link_remaining_runs_fifo(runs: DataFrame, recorded_links: DataFrame) -> DataFrame:
    """Link runs with no recorded predecessor in FIFO order.

    If at most B boxes are occupied at once, the first B unlinked runs each get a new box. The run
    with ``turn`` B + k reuses the k-th box released, which is guaranteed to be free by then.
    """

    def rank_by_time(df: DataFrame, time_col: str) -> DataFrame:
        ranked = with_running_total(
            df, ["machine_id"], value_block(time_col), [time_col, "start_s"]
        )
        return ranked.select(
            "machine_id", "start_s", col("running_total").alias("turn")
        )

    successors = recorded_links.select(
        "machine_id",
        col("previous_s").alias("start_s"),
        col("start_s").alias("resumes_s"),
    )
    runs_with_successors = runs.join(successors, RUN_KEY, "left")
    occupied_spans = runs_with_successors.withColumns(
        {"end_s": coalesce("resumes_s", "end_s"), "taken": lit(1)}
    )
    box_counts = (
        spans.sweep(occupied_spans, ["machine_id"], ["taken"])
        .groupBy("machine_id")
        .agg(F.max("taken").alias("boxes"))
    )
    releases = rank_by_time(
        runs_with_successors.filter(col("resumes_s").isNull()), "end_s"
    )
    releases = releases.toDF("machine_id", "previous_s", "freed_turn")
    unlinked_runs = rank_by_time(
        runs.join(recorded_links, RUN_KEY, "left_anti"), "start_s"
    )
    return (
        unlinked_runs.join(box_counts, "machine_id")
        .withColumn("freed_turn", col("turn") - col("boxes"))
        .join(releases, ["machine_id", "freed_turn"], "left")
        .withColumn(
            "link", when(col("previous_s").isNull(), "first").otherwise("longest_idle")
        )
        .select("machine_id", "start_s", "previous_s", "link", "turn")
    )
