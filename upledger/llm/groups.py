"""Assign connected component IDs to classes of identical rows, given the edges between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from upledger.operators.graphs import connected_components

NUM_SALT_BUCKETS = 1024


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` in each ``node``'s connected component."""
    components = nodes.select("node", "first_id").join(
        connected_components(edges), "node"
    )
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("least_id"))
    node_min_ids = salted_left_join(
        components, min_ids, "component", spread_by="node"
    ).select("node", "least_id")
    return (
        nodes.join(node_min_ids, "node", "left")
        .withColumn("component_id", coalesce("least_id", "first_id"))
        .drop("least_id")
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Perform a many-to-one left join, salting skewed keys across ``NUM_SALT_BUCKETS`` buckets.

    A lookup row is replicated only for the salts that occur with its key, so rare keys are not
    copied needlessly. ``df`` is scanned twice.
    """
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")
