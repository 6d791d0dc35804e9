"""Entity resolution for machines with multiple ids: duplicates and replacement lineages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from upledger.operators import graphs, profiles, set_joins
from upledger.operators.feed import valid_up_intervals, up_spans
from upledger.operators.profiles import DEFAULT_THRESHOLDS, Thresholds


def find_duplicate_machines(
    feed: DataFrame, min_similarity: float = 0.7, min_starts: int = 10
) -> DataFrame:
    """Find pairs of ids with nearly identical sets of start times, which are likely duplicates."""
    starts = (
        up_spans(feed).select("machine_id", "start_s").distinct().toDF("owner", "item")
    )
    pairs = set_joins.find_similar_pairs(starts, min_similarity, min_starts)
    return pairs.toDF("machine_a", "machine_b", "shared_starts", "similarity")


def resolve_lineages(
    feed: DataFrame, machines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each inventory machine's root predecessor and the availability of its lineage.

    ``replaces_id`` is followed as long as it references a machine in the inventory. A machine
    whose traversal reaches a cycle has no lineage, and all its metrics are null.
    """
    inventory_ids = machines.select("machine_id")
    edges = machines.select("machine_id", "replaces_id").toDF("node", "parent")
    roots = graphs.find_roots(
        edges.join(inventory_ids.toDF("parent"), "parent", "left_semi")
    )
    is_root = col("node").isNull()
    members = inventory_ids.join(
        roots, col("machine_id") == col("node"), "left"
    ).select(
        "machine_id",
        when(is_root, col("machine_id")).otherwise(col("root")).alias("root_id"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
    )
    blocks = profiles.block_profiles(valid_up_intervals(feed), "machine_id")
    lineage_blocks = profiles.merge_block_profiles(
        blocks.join(members, "machine_id"), "root_id"
    )
    zero_if_resolved = when(col("root_id").isNotNull(), 0)
    return (
        members.join(
            profiles.finalize_profiles(lineage_blocks, "root_id"), "root_id", "left"
        )
        .select(
            *members.columns,
            coalesce("total_seconds", zero_if_resolved).alias("lineage_seconds"),
            coalesce("active_days", zero_if_resolved).alias("lineage_days"),
        )
        .withColumn(
            "lineage_qualified",
            when(
                col("root_id").isNotNull(),
                thresholds.met("lineage_seconds", "lineage_days"),
            ),
        )
    )
