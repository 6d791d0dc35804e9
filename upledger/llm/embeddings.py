"""Detect near-duplicate embeddings by collision counting.

Vectors are deduplicated and then partitioned into cells. Each task counts collisions between two
blocks of one cell and verifies the candidate pairs. It returns each vector's link count and a
spanning forest of the linked vectors, never the full list of pairs.

Hot cells are split into blocks to keep task size bounded. If the skew comes from a clique of
near-duplicates, the links within the clique are guaranteed and are counted without comparisons.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ArrowUDFType,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from upledger.llm.collisions import Search
from upledger.llm.columns import with_non_inlined_columns, indices
from upledger.llm.groups import salted_left_join, with_component_id
from upledger.operators.frames import union_by_name
from upledger.operators.graphs import merge_components
from upledger.sources.scratch import materialize

NO_CLIQUE = -1
# Number of vectors sampled from hot cells to detect cliques, which are only an optimization.
HOT_CELL_SAMPLE_SIZE = 2048
MIN_CLIQUE_IN_SAMPLE = 8

_CELL_KEY = ["layout", "dimension", "cell"]


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair at
    the threshold is found with probability ``recall``, more similar pairs with higher probability,
    and exact duplicates always. ``n_links`` counts the other directly linked rows, including
    duplicates. ``component_id`` is the minimum id in the connected component, and rows with that id
    are ``kept``; it is null only if all the ids are null. A vector that is null, empty or zero, or
    has a null or non-finite element, is never linked, nor are vectors of different dimensions.
    """
    hashed = _with_digest(vectors.select("vec_id", col("embedding").alias("vector")))
    distinct_vectors = materialize(
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    # Cell sizes vary, so target an average of half a block per cell.
    search = Search.calibrate(
        threshold, recall, 2 * distinct_vectors.count() / block_size
    )
    matches = materialize(_find_links(distinct_vectors, search, block_size))
    edges = matches.filter(col("node") != col("hub")).select("node", "hub")
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        with_component_id(distinct_vectors.drop("vector"), edges)
        .join(degrees, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .select("digest", "n_links", "component_id")
    )
    row_digests = materialize(hashed.select("vec_id", "digest"))
    component_id = coalesce("component_id", "vec_id")
    return salted_left_join(row_digests, linked, "digest", spread_by="vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a ``digest`` column: a 128-bit hash for valid vectors, null otherwise."""
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    digest = struct(*(xxhash64(lit(seed), "vector") for seed in range(2)))
    return with_non_inlined_columns(df, digest=when(is_valid, digest))


def _find_links(
    distinct_vectors: DataFrame, search: Search, block_size: int
) -> DataFrame:
    """Return rows of a ``node``, a ``hub`` it is connected to, and a partial ``links`` count."""
    cells_udf = arrow_udf(
        lambda batch: _assign_cells(search, batch), "array<bigint>", ArrowUDFType.SCALAR
    )
    assigned = materialize(
        distinct_vectors.select("node", "copies", "vector").withColumns(
            {
                "dimension": size("vector"),
                "cells": cells_udf("vector"),
                "clique": lit(NO_CLIQUE),
            }
        )
    )
    centres = _clique_centres(assigned, search, block_size)
    if not centres:
        return _search_tiles(assigned, search, block_size)
    clique_udf = arrow_udf(
        lambda batch: _assign_cliques(search, centres, batch),
        "int",
        ArrowUDFType.SCALAR,
    )
    assigned = materialize(assigned.withColumn("clique", clique_udf("vector")))
    return union_by_name(
        _search_tiles(assigned, search, block_size), _links_within_cliques(assigned)
    )


def _clique_centres(
    assigned: DataFrame, search: Search, block_size: int
) -> dict[int, np.ndarray]:
    """Return the centres of cliques in the first layout's hot cells, keyed by dimension."""
    first_layout = assigned.withColumn("cell", col("cells")[0])
    hot_cells = (
        first_layout.groupBy("dimension", "cell")
        .count()
        .filter(col("count") > 2 * block_size)
    )
    hot_vectors = first_layout.join(
        hot_cells, ["dimension", "cell"], "left_semi"
    ).select("vector")
    sample = (
        hot_vectors.orderBy(xxhash64("vector"))
        .limit(HOT_CELL_SAMPLE_SIZE)
        .toArrow()["vector"]
    )
    return {
        matrix.shape[1]: np.array(centres)
        for _, matrix in _group_by_dimension(sample.combine_chunks())
        if (centres := search.clique_centres(matrix, MIN_CLIQUE_IN_SAMPLE))
    }


def _links_within_cliques(assigned: DataFrame) -> DataFrame:
    members = assigned.filter(col("clique") != NO_CLIQUE)
    cliques = members.groupBy("dimension", "clique").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("all_copies")
    )
    # Safe to broadcast: the number of cliques is bounded by the sample size.
    return members.join(broadcast(cliques), ["dimension", "clique"]).select(
        "node", "hub", (col("all_copies") - col("copies")).alias("links")
    )


def _search_tiles(assigned: DataFrame, search: Search, block_size: int) -> DataFrame:
    """Search each pair of blocks (a tile) within a cell, unless both belong to the same clique."""

    def block_key(block_index: Column) -> Column:
        return struct("clique", block_index.cast("int").alias("number"))

    members = assigned.select("*", posexplode("cells").alias("layout", "cell"))
    num_blocks = ceil(count("*") / block_size).cast("int").alias("blocks")
    block_counts = materialize(members.groupBy(*_CELL_KEY, "clique").agg(num_blocks))
    blocks = block_counts.withColumn("number", explode(indices(col("blocks"))))
    left, right = (
        blocks.select(*_CELL_KEY, block_key(col("number")).alias(side))
        for side in ("a", "b")
    )
    needs_comparison = (col("a.clique") != col("b.clique")) | (
        col("a.clique") == NO_CLIQUE
    )
    block_pairs = (
        left.join(right, _CELL_KEY)
        .filter((col("a") <= col("b")) & needs_comparison)
        .withColumn("block", explode(array_distinct(array("a", "b"))))
    )
    tiles = (
        members.join(block_counts, [*_CELL_KEY, "clique"])
        .withColumn("block", block_key(pmod(xxhash64("node"), "blocks")))
        .join(block_pairs, [*_CELL_KEY, "block"])
        .select(
            struct(*_CELL_KEY, "a", "b").alias("tile"),
            (col("block") == col("a")).alias("is_query"),
            (col("block") == col("b")).alias("is_point"),
            "node",
            "copies",
            "vector",
            F.slice("cells", 1, col("layout")).alias("earlier_cells"),
        )
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _search_tile(search, tile), "node bigint, hub bigint, links bigint"
    )


def _search_tile(search: Search, tile: pa.Table) -> pa.Table:
    """Find links in a tile, counting each pair only in the first layout where it shares a cell."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    earlier_cells = _to_matrix(tile["earlier_cells"])
    is_query = tile["is_query"].to_numpy()
    query_rows = np.flatnonzero(is_query)
    point_rows = np.flatnonzero(tile["is_point"].to_numpy())
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for query_idx, point_idx in search.close_pairs(
        vectors[query_rows], vectors[point_rows]
    ):
        src = query_rows[query_idx]
        dst = point_rows[point_idx]
        is_new = (src < dst) | ~is_query[dst]
        for cells in earlier_cells.T:
            is_new &= cells[src] != cells[dst]
        src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = merge_components(roots, src, dst)
    return pa.table({"node": nodes, "hub": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _assign_cells(search: Search, vectors: pa.Array) -> pa.Array:
    cells = np.zeros((len(vectors), search.layouts), np.int64)
    for rows, matrix in _group_by_dimension(vectors):
        cells[rows] = search.cells(matrix)
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * search.layouts, cells.ravel()
    )


def _assign_cliques(
    search: Search, centres: Mapping[int, np.ndarray], vectors: pa.Array
) -> pa.Array:
    cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
    for rows, matrix in _group_by_dimension(vectors):
        if matrix.shape[1] in centres:
            cliques[rows] = search.cliques(matrix, centres[matrix.shape[1]])
    return pa.array(cliques)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, _to_matrix(vectors.take(rows))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
