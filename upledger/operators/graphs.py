"""Root finding and connected components in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch directory, which keeps query plans small and
limits recomputation after an executor failure to one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from upledger.functions.numbers import as_column, floor_quotient
from upledger.operators.frames import coalesce_by_size, union_by_name
from upledger.operators.spans import SLAB_SECONDS
from upledger.sources.scratch import IterationCheckpoints, materialize

JUMPS_PER_PASS = 3
EDGE_BYTES_PER_TASK = 8 * 2**20
EDGES_IN_MEMORY = 1_000_000


def find_roots(links: DataFrame, steps: str | int = 1) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following ``parent`` links.

    The root is the first ancestor with no row in ``links``. Each link adds ``steps`` to the depth.
    Both results are null for paths that lead into a cycle.

    Uses pointer jumping, so the distance covered grows fourfold per iteration. The shortest
    unresolved acyclic path always resolves in the next iteration, so an iteration that resolves
    nothing means that all remaining paths lead into cycles.
    """
    checkpoints = IterationCheckpoints()
    paths = checkpoints.advance(
        links.select(
            "node",
            col("parent").alias("root"),
            as_column(steps).cast("bigint").alias("depth"),
            lit(False).alias("ended"),
        )
    )
    prev_unresolved_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, prev_unresolved_count):
        next_hops = paths.select(col("node").alias("root"), struct("*").alias("next"))
        active_paths = paths.where(~col("ended"))
        for _ in range(JUMPS_PER_PASS):
            active_paths = active_paths.join(next_hops, "root", "left").select(
                "node",
                coalesce("next.root", "root").alias("root"),
                (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
                coalesce("next.ended", lit(True)).alias("ended"),
            )
        paths = checkpoints.advance(union_by_name(paths.where("ended"), active_paths))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.where(~col("ended")).count()
    result_cols = (
        when(col("ended"), col(name)).alias(name) for name in ("root", "depth")
    )
    return paths.select("node", *result_cols)


def find_origins(links: DataFrame, key: str) -> DataFrame:
    """Find the roots of long event chains in which each event points to an earlier one.

    ``node`` and ``parent`` are timestamps in seconds, unique per ``key``. Paths are first
    compressed within each time bucket, which holds at most one node per second. Only nodes
    referenced by a later bucket go through the distributed iterations of ``find_roots``.
    """
    schema = links.select(key, "node", "parent", col("node").alias("steps")).schema
    compressed = materialize(
        links.select(key, "node", "parent")
        .groupBy(key, floor_quotient("node", SLAB_SECONDS))
        .applyInPandas(_compress_paths, schema)
    ).withColumns(
        {name: struct(key, col(name).alias("at")) for name in ("node", "parent")}
    )
    boundary_links = compressed.join(
        compressed.select(col("parent").alias("node")), "node", "left_semi"
    )
    parent_roots = find_roots(boundary_links, "steps").withColumnRenamed(
        "node", "parent"
    )
    return compressed.join(parent_roots, "parent", "left").select(
        key,
        col("node.at").alias("node"),
        coalesce("root.at", "parent.at").alias("root"),
        (col("steps") + coalesce("depth", lit(0))).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node ID in it.

    ``edges`` must have two bigint columns and no self-loops. Each task first reduces its edges to
    stars in bounded batches, which resolves most components if their edges are co-located. The
    rest are merged by alternating large-star and small-star steps (Kiveris et al., 2014).
    """
    checkpoints = IterationCheckpoints()
    coalesced_edges = coalesce_by_size(
        checkpoints.advance(edges.toDF("node", "hub")), EDGE_BYTES_PER_TASK
    )
    stars = checkpoints.advance(
        coalesced_edges.mapInPandas(_local_stars, "node bigint, hub bigint")
    )
    while not _is_star_forest(stars):
        stars = checkpoints.advance(_small_star(_large_star(stars)))
    hubs = stars.select("hub").distinct().withColumn("node", col("hub"))
    return union_by_name(stars, hubs).toDF("node", "component")


def merge_components(hub: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by the ``src``-``dst`` edges using in-memory union-find.

    Both ``hub`` and the returned array map each node to the smallest node in its component.
    """
    hub = hub.copy()
    while (hub[src] != hub[dst]).any():
        np.minimum.at(
            hub, np.maximum(hub[src], hub[dst]), np.minimum(hub[src], hub[dst])
        )
        while (hub[hub] != hub).any():
            hub = hub[hub]
    return hub


def _compress_paths(links: pd.DataFrame) -> pd.DataFrame:
    """Point each node to its nearest ancestor outside this group, at a distance of ``steps``."""
    links = links.sort_values("node")
    nodes = links["node"].to_numpy()
    parents = links["parent"].to_numpy(copy=True)
    steps = np.ones(len(links), dtype=np.int64)
    while True:
        parent_idx = np.searchsorted(nodes, parents)
        has_local_parent = nodes[parent_idx] == parents
        if not has_local_parent.any():
            return links.assign(parent=parents, steps=steps)
        steps[has_local_parent] += steps[parent_idx[has_local_parent]]
        parents[has_local_parent] = parents[parent_idx[has_local_parent]]


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_IN_MEMORY:
            yield _to_star_edges(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pd.concat(buffer))


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoint_idx = np.unique(
        np.concatenate([edges["node"], edges["hub"]]), return_inverse=True
    )
    hub = merge_components(np.arange(len(nodes)), *np.split(endpoint_idx, 2))
    stars = pd.DataFrame({"node": nodes, "hub": nodes[hub]})
    return stars[stars["node"] != stars["hub"]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a hub has exactly one and is not itself a hub."""
    endpoints = edges.select(posexplode(array("hub", "node")).alias("has_hub", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("has_hub").alias("has_hub"), count("*").alias("edges")
    )
    return degrees.where("has_hub = 1 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest neighbour of its hub."""
    min_neighbours = edges.groupBy(col("node").alias("hub")).agg(
        F.min("hub").alias("least")
    )
    return edges.join(min_neighbours, "hub", "left").select(
        "node", coalesce("least", "hub").alias("hub")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its hubs to the smallest of those hubs."""
    min_hubs = edges.groupBy("node").agg(F.min("hub").alias("least"))
    return (
        edges.join(min_hubs, "node")
        .select(explode(array("node", "hub")).alias("node"), col("least").alias("hub"))
        .where(col("node") != col("hub"))
        .distinct()
    )
