import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from upledger.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def close_pairs(fingerprints, max_distance: int):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_groups_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in corpora.read_rows(corpus_dir)
    ]
    fingerprints = [fp for _, fp in rows]
    components = reference_components(fingerprints, close_pairs(fingerprints, 2))

    def get_min_doc_id(fp: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in rows
            if other in components[fp] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [(doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in rows]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    "distance, crowd", [(0, 32), (1, 3), (2, 1000), (2, 4), (2, 1), (3, 30)]
)
def test_edges_are_within_distance_and_preserve_connected_components(
    spark, distance, crowd
):
    rng, fingerprints = random.Random(distance), []
    for _ in range(12):
        cluster = [rng.getrandbits(64)]
        for _ in range(rng.choice([3, 50])):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            cluster.append(rng.choice(cluster[:6]) ^ flip_mask)
        fingerprints += cluster
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    nodes_df = spark.createDataFrame([(fp,) for fp in fingerprints], "node bigint")
    edges = collect_sorted_rows(simhash.link_fingerprints(nodes_df, distance, crowd))
    true_pairs = close_pairs(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, true_pairs))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, true_pairs
    )


def test_rejects_max_distance_above_index_limit(spark):
    with pytest.raises(ValueError):
        simhash.link_fingerprints(spark.range(1).toDF("node"), max_distance=4)


def test_keeps_exactly_one_row_per_group(spark):
    long_text = corpora.prose(1, 20_000)
    edited = long_text + " Postscript."
    assert (
        reference_fingerprint(long_text) ^ reference_fingerprint(edited)
    ).bit_count() <= 2
    repeated, null_id_text, text_a, text_b = map(corpora.prose, range(2, 6))
    expected = [
        (3, edited),
        (5, repeated),
        (None, null_id_text),
        (6, text_a),
        (6, text_b),
        (8, None),
    ]
    duplicates = [
        (4, long_text),
        (None, long_text),
        (3, edited),
        (5, repeated),
        (None, null_id_text),
        (7, text_a.upper()),
    ]
    deduplicated_df = simhash.keep_one_per_group(
        corpora.documents(spark, [*duplicates, (9, " "), *expected])
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        corpora.documents(spark, expected)
    )
