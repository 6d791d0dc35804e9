import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import corpora
from upledger.llm import packing, queries
from upledger.llm.bin_slack import best_subset_sum, plan_bins


def ids_to_bytes(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def count_gapless_sequences(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(n_tokens <= capacity for n_tokens in sequence_lengths.values())
    return len(sequence_lengths)


def test_pieces_match_reference_tokenizer_and_pack_tightly(
    spark, corpus_dir, library_ids
):
    encode = library_ids("byte_bpe_50k.json")
    expected = []
    for doc_id, text in corpora.read_rows(corpus_dir):
        token_ids = [*encode(text), 0]
        ends = range(len(token_ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(ids_to_bytes(token_ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_gapless_sequences(pieces, 2048)
        < sum(row[3] for row in expected) / 2048 + 2
    )


@given(st.lists(st.integers(1, 30), max_size=10), st.integers(0, 60))
def test_best_subset_sum_is_optimal(items, capacity):
    selected = best_subset_sum(Counter(sorted(items, reverse=True)), capacity)
    totals = (
        sum(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    )
    assert Counter(selected) <= Counter(items)
    assert sum(selected) == max(total for total in totals if total <= capacity)


def test_uses_fewer_bins_than_best_fit_decreasing():
    assert (
        sum(pattern.bins for pattern in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2
    )


def test_plan_size_is_bounded_for_large_item_counts():
    rng = random.Random(5)
    counts = {length: rng.randrange(10**9) for length in range(1, 257)}
    plan = list(plan_bins(counts, 256))
    packed_counts = Counter()
    for pattern in plan:
        assert sum(pattern.items.elements()) <= 256
        packed_counts.update(
            {length: count * pattern.bins for length, count in pattern.items.items()}
        )
    assert packed_counts == counts and len(plan) <= 256 * 9


def test_duplicate_pieces_are_each_packed_once(spark):
    pieces_df = spark.range(9000).selectExpr(
        "7 doc_id", "0 piece", "if(id < 6000, 3, 4) length"
    )
    packed_rows = packing.pack(pieces_df, 10).collect()
    assert len(packed_rows) == 9000 and count_gapless_sequences(packed_rows, 10) == 3000


def test_sequences_concatenate_piece_token_ids(spark):
    rows = [
        (1, ids_to_bytes(range(5))),
        (2, ids_to_bytes([7, 8, 9])),
        (3, b""),
        (4, None),
    ]
    pieces_df = packing.split_into_pieces(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"), 4
    )
    sequences = packing.assemble_sequences(packing.pack(pieces_df, 4)).collect()
    assert_same_rows(
        [(bytes(row.ids), row.doc_ids, row.offsets) for row in sequences],
        [
            (ids_to_bytes([1, 2, 3, 4]), [1], [0]),
            (ids_to_bytes([7, 8, 9, 0]), [2, 1], [0, 3]),
        ],
    )


def test_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 5)]
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            spark.createDataFrame(rows, "doc_id int, piece int, length int"), 10
        )
