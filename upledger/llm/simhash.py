"""SimHash near-duplicate detection using a byte-position index and count filtering.

Fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` positions. An
inverted index buckets fingerprints by position and byte value. Shared buckets are counted for each
pair, and candidates that reach the minimum are verified by exact Hamming distance.

A single index would put 1/256 of the corpus in each bucket, so it is sharded by anchor bytes. Near
duplicates match on at least ``4 - d`` of their four byte pairs. Each combination of that many pairs
anchors a shard family, and each shard indexes the remaining positions. At distance 2, fingerprints
in a bucket therefore share 40 bits, so random collisions stay rare at 10^10 documents.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    inline,
    min_by,
    struct,
    xxhash64,
)

from upledger.llm.batches import map_slices
from upledger.llm.columns import nested_literal, document_key, null_to_empty
from upledger.llm.groups import salted_left_join, with_component_id
from upledger.operators.frames import union_by_name
from upledger.sources.scratch import materialize

HASH_SEED = 42
BYTE_POSITIONS = range(8)
BYTE_PAIRS = ((0, 1), (2, 3), (4, 5), (6, 7))
SHINGLE_BATCH_SIZE = 65_536


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a bigint.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so ties give 0. A text shorter than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    kernel = partial(_fingerprints, shingle_words=shingle_words)
    return map_slices(null_to_empty(text).cast("binary"), lambda: kernel, "bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate ``component_id`` for each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, so all texts with no
    words share a component. ``component_id`` is the minimum ``doc_id`` in the connected component,
    and is null only if every id in the component is null.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, col("key.doc_id"))
    return grouped.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id (nulls last).

    Ties on the id are broken by a content hash.
    """
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    grouped = _assign_components(docs, shingle_words, max_distance, sort_key)
    keys_to_keep = (
        grouped.filter(col("component_id.key") == col("key")).select("key").distinct()
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    deduplicated = rows.groupBy("key").agg(min_by("row", tiebreaker).alias("row"))
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 2, bucket_limit: int = 32
) -> DataFrame:
    """Build edges connecting all distinct ``node`` fingerprints within ``max_distance`` bits.

    Candidate pairs are generated only in buckets of at most ``bucket_limit`` members. If two
    fingerprints share no larger bucket, their match count is complete. Otherwise they are handled
    by ``_link_large_buckets``. The connected components do not depend on ``bucket_limit``.
    """
    if not 0 <= max_distance < len(BYTE_PAIRS):
        raise ValueError(f"max_distance must be from 0 to {len(BYTE_PAIRS) - 1}")
    postings = nodes.select("node", inline(_index_layout(max_distance))).select(
        "node", "family", "position", col("node").bitwiseAND(col("mask")).alias("bytes")
    )
    bucket_keys = ["family", "position", "bytes"]
    sizes = (
        postings.groupBy(*bucket_keys)
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    collisions = materialize(postings.join(sizes, bucket_keys))

    small_buckets = collisions.filter(col("members") <= bucket_limit).drop("members")
    candidates = (
        small_buckets.join(
            small_buckets.withColumnRenamed("node", "other"), bucket_keys
        )
        .filter(col("node") < col("other"))
        .groupBy("node", "other", "family")
        .agg((count("*") + 2 * (len(BYTE_PAIRS) - max_distance)).alias("shared_bytes"))
    )
    edges = candidates.filter(
        col("shared_bytes") >= len(BYTE_POSITIONS) - max_distance
    ).filter(bit_count(col("node").bitwiseXOR(col("other"))) <= max_distance)
    large_bucket_nodes = (
        collisions.filter(col("members") > bucket_limit).select("node").distinct()
    )
    return union_by_name(
        edges.select("node", "other"),
        _link_large_buckets(large_bucket_nodes, max_distance),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, sort_key: Column
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and ``component_id``.

    ``component_id`` is the minimum ``sort_key`` in the row's connected component.
    """
    node = fingerprint("text", shingle_words)
    rows = materialize(docs.select(document_key().alias("key"), node.alias("node")))
    nodes = materialize(
        rows.groupBy("node").agg(
            F.min(sort_key).alias("first_id"), count("*").alias("copies")
        )
    )
    components = with_component_id(nodes, link_fingerprints(nodes, max_distance))
    duplicates = components.filter("copies > 1 OR NOT component_id <=> first_id")
    joined = salted_left_join(
        rows, duplicates.select("node", "component_id"), "node", spread_by="key"
    )
    return joined.withColumn("component_id", coalesce("component_id", sort_key))


def _index_layout(max_distance: int) -> Column:
    """Build the bucket key bitmask for each shard family and indexed byte position."""
    layout = []
    for family, pairs in enumerate(
        combinations(BYTE_PAIRS, len(BYTE_PAIRS) - max_distance)
    ):
        anchors = {position for pair in pairs for position in pair}
        for position in sorted(set(BYTE_POSITIONS) - anchors):
            mask = sum(0xFF << 8 * byte_index for byte_index in anchors | {position})
            layout.append(
                {"family": family, "position": position, "mask": _to_signed_int64(mask)}
            )
    return nested_literal(
        layout, "array<struct<family tinyint, position tinyint, mask bigint>>"
    )


def _link_large_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints through their Hamming midpoints to avoid an all-pairs join.

    Each fingerprint probes every value within ``ceil(max_distance / 2)`` bits and is linked to the
    smallest fingerprint within ``floor(max_distance / 2)`` bits of that value.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for n_bits in range(outer_radius + 1)
        for bits in combinations(range(64), n_bits)
    ]
    probes = nodes.select(
        "node", explode(nested_literal(masks, "array<bigint>")).alias("flip")
    )
    probes = probes.withColumn("halfway", col("node").bitwiseXOR(col("flip")))
    by_midpoint = probes.filter(bit_count("flip") <= inner_radius).groupBy("halfway")
    matches = probes.join(by_midpoint.agg(F.min("node").alias("other")), "halfway")
    return matches.filter(col("node") != col("other")).select("node", "other")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value
