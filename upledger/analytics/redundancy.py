"""Redundancy analysis: correlated failures, failure domains, uptime coverage and quorums."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, min_by, struct

from upledger.functions.clock import MINUTE
from upledger.functions.numbers import quotient, sum_if
from upledger.operators import graphs, set_joins, spans, timeline
from upledger.operators.feed import join_location
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import cumulative_window
from upledger.sources.scratch import IterationCheckpoints, materialize


def co_failure_pairs(
    feed: DataFrame, machines: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find machine pairs in a room that stopped in the same minute at least ``min_shared`` times.

    ``similarity`` is the Jaccard similarity of the two machines' sets of stop minutes.
    """
    rooms = machines.select(col("machine_id").alias("machine_a"), "room_id")
    return (
        set_joins.find_overlapping_pairs(_stop_minutes(feed, machines), min_shared)
        .toDF("machine_a", "machine_b", "shared_stops", "similarity")
        .join(rooms, "machine_a")
        .select("machine_a", "machine_b", "room_id", "shared_stops", "similarity")
    )


def failure_domains(
    feed: DataFrame, machines: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Group machines into failure domains, the connected components of the co-failure graph.

    A domain's id is its lowest machine id. ``links`` counts a machine's direct neighbours.
    Machines with the same stops are collapsed into one node, so their pairs are never generated.
    """
    stops = materialize(_stop_minutes(feed, machines))
    members, edges = set_joins.find_overlapping_classes(stops, min_shared)
    edges = materialize(edges.select(*set_joins.PAIR))
    class_sizes = members.groupBy(col("representative").alias("node")).count()
    symmetric_edges = union_by_name(
        edges.toDF("node", "other"), edges.toDF("other", "node")
    )
    external_degrees = (
        symmetric_edges.join(class_sizes.toDF("other", "count"), "other")
        .groupBy("node")
        .agg(F.sum("count").alias("outside"))
    )
    nodes = materialize(
        class_sizes.join(external_degrees, "node", "left")
        .join(graphs.connected_components(edges), "node", "left")
        .withColumn("links", col("count") - 1 + coalesce("outside", lit(0)))
        .withColumn("domain_id", coalesce("component", "node"))
        .filter(col("links") > 0)
    )
    domain_sizes = nodes.groupBy("domain_id").agg(F.sum("count").alias("domain_size"))
    return (
        nodes.join(domain_sizes, "domain_id")
        .join(members, col("representative") == col("node"))
        .select(col("owner").alias("machine_id"), "links", "domain_id", "domain_size")
    )


def room_cover_sets(
    feed: DataFrame, machines: DataFrame, max_picks: int = 5
) -> DataFrame:
    """Greedily select machines in each room to maximize their combined uptime coverage.

    Each iteration picks, for all rooms at once, the machine that adds the most uncovered seconds.
    Its uptime is then subtracted from the room's other machines, so each iteration reads less data.
    """
    uptime = join_location(timeline.uptime_coverage(feed), machines, "room_id")
    uncovered = uptime.select("room_id", "machine_id", "start_s", "end_s")
    picks, checkpoints = [], IterationCheckpoints()
    for pick_no in range(1, max_picks + 1):
        uncovered = checkpoints.advance(uncovered)
        pick = materialize(_select_max_gain_machine(uncovered))
        picks.append(
            pick.select("room_id", lit(pick_no).alias("pick_no"), *pick.columns[1:])
        )
        selected_spans = uncovered.join(pick, "machine_id", "left_semi")
        remaining_spans = uncovered.join(pick, "machine_id", "left_anti")
        uncovered = spans.subtract(remaining_spans, selected_spans, "room_id")
    cumulative_by_pick = cumulative_window(
        Window.partitionBy("room_id").orderBy("pick_no")
    )
    return union_by_name(*picks).withColumn(
        "covered_seconds", F.sum("added_seconds").over(cumulative_by_pick)
    )


def room_quorums(
    feed: DataFrame, machines: DataFrame, max_quorum: int = 5
) -> DataFrame:
    """Return how long each room had at least ``quorum`` machines up, from 1 to ``max_quorum``.

    ``availability`` divides that by the time from the room's first to its last second of uptime.
    """
    uptime = join_location(timeline.uptime_coverage(feed), machines, "room_id")
    up_counts = spans.sweep(uptime.withColumn("level", lit(1)), ["room_id"], ["level"])
    observed_seconds = F.max("end_s") - F.min("start_s")

    def build_quorum_metrics(quorum: int) -> Column:
        seconds = sum_if(col("level") >= quorum, spans.length())
        return struct(
            lit(quorum).alias("quorum"),
            seconds.alias("up_seconds"),
            (seconds / observed_seconds).alias("availability"),
        )

    quorum_metrics = array(*map(build_quorum_metrics, range(1, max_quorum + 1))).alias(
        "outcomes"
    )
    return (
        up_counts.groupBy("room_id")
        .agg(quorum_metrics)
        .select("room_id", inline("outcomes"))
    )


def _stop_minutes(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each machine's distinct (room, minute) stops as ``owner`` and ``item`` rows."""
    stop = struct("room_id", quotient("end_s", MINUTE).alias("minute"))
    sessions = join_location(timeline.sessions(feed), machines, "room_id")
    return sessions.select(
        col("machine_id").alias("owner"), stop.alias("item")
    ).distinct()


def _select_max_gain_machine(uncovered: DataFrame) -> DataFrame:
    gains = uncovered.groupBy("room_id", "machine_id").agg(
        F.sum(spans.length()).alias("gain")
    )
    return gains.groupBy("room_id").agg(
        min_by("machine_id", struct(-col("gain"), "machine_id")).alias("machine_id"),
        F.max("gain").alias("added_seconds"),
    )
