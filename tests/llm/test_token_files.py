import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import corpora
from upledger.llm import queries, token_store
from upledger.llm.elias_fano import EliasFano
from upledger.llm.task_files import arrow_uri, publish_file
from upledger.llm.token_counts import count_tokens
from upledger.llm.tokenizing import TextEncoder


def to_file_bytes(values) -> bytes:
    file = io.BytesIO()
    EliasFano.encode(np.array(values, np.uint64)).write(file)
    return file.getvalue()


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=80).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.read(io.BytesIO(to_file_bytes(values)))
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_handles_large_gaps():
    lengths = np.random.default_rng(6).geometric(1 / 900, 50_000)
    lengths[777] = 20_000_000
    offsets = lengths.cumsum()
    data = to_file_bytes(offsets)
    assert (EliasFano.read(io.BytesIO(data)).select(np.arange(50_000)) == offsets).all()
    assert 8 * len(data) / 50_000 < math.log2(lengths.mean()) + 2.3


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError):
        to_file_bytes([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode(np.arange(3)).select([3])


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_dir, library_ids
):
    encode = library_ids("word_bpe_49k.json")
    encoded = [
        (doc_id, [*encode(text), 2]) for doc_id, text in corpora.read_rows(corpus_dir)
    ]
    rows = sorted(
        queries.stored_tokens(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [
            (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for doc_id, ids in encoded
        ],
    )
    sort_keys = [math.inf if row.doc_id is None else row.doc_id for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_range_read_returns_uint32_ids_across_shards(spark, tmp_path, library_ids):
    rows = [(i * 3, corpora.prose(i, 20)) for i in range(40)]
    encoder = TextEncoder.from_file(
        queries.vocabulary_file("byte_bpe_50k.json"), end_id=70_000
    )
    docs = corpora.documents(spark, rows[::-1])
    path = str(tmp_path / "a store")
    token_store.write_store(docs, path, encoder, docs_per_shard=8)
    expected_ids = [
        [*library_ids("byte_bpe_50k.json")(text), 70_000] for _, text in rows[6:19]
    ]
    actual = (
        token_store.read_store(spark, path, first=6, stop=19).orderBy("start").collect()
    )
    assert [row.doc_id for row in actual] == list(range(18, 57, 3))
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids

    scanned = (
        count_tokens(spark, f"{path}/*.ids", 70_000, "<u4")
        .orderBy("document")
        .collect()
    )
    assert [row.start for row in scanned[6:19]] == [row.start for row in actual]
    with pytest.raises(FileExistsError):
        token_store.write_store(docs, path, encoder)


def test_failed_write_leaves_published_file_unchanged(tmp_path):
    uri = f"file:{tmp_path}/part.ids"
    with publish_file(uri) as file:
        file.write(b"whole")
    with pytest.raises(ConnectionError), publish_file(uri) as file:
        file.write(b"ha")
        raise ConnectionError
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]


def reference_scan(ids: list[int], separator: int) -> list[tuple]:
    rows, start = [], 0
    for pos in (pos for pos, token in enumerate(ids) if token == separator):
        rows.append((len(rows), start, pos - start, True))
        start = pos + 1
    return rows + [(len(rows), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize("block_tokens, tail", [(1, []), (7, [5, 5]), (10_000, [])])
def test_count_tokens_merges_documents_across_blocks_and_files(
    spark, tmp_path, block_tokens, tail
):
    # Token 256 followed by 0 contains the bytes of separator 1 at an unaligned offset.
    random_ids = np.random.default_rng(7).choice([0, 1, 256, 257], 6000).tolist()
    ids = [1, 1, *random_ids, *[9] * 300, 1, *tail]
    for index, part in enumerate(
        np.split(np.array(ids, "<u2"), [1, 50, 50, 6100, 6150])
    ):
        part.tofile(tmp_path / f"{index}.bin")
    counts_df = count_tokens(spark, str(tmp_path), 1, block_tokens=block_tokens)
    assert_same_rows(counts_df.collect(), reference_scan(ids, 1))


def test_count_tokens_handles_empty_directory_and_rejects_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 1).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x01")
    with pytest.raises(Exception, match="ends within a token id"):
        count_tokens(spark, str(tmp_path), 1)


def test_long_documents_are_sharded_by_byte_size(spark, tmp_path):
    encoder = TextEncoder.from_file(
        queries.vocabulary_file("word_bpe_49k.json"), end_id=2
    )
    docs = corpora.documents(spark, [(doc_id, "word " * 1000) for doc_id in range(12)])
    token_store.write_store(docs, f"{tmp_path}/store", encoder, bytes_per_shard=10_000)
    manifest = spark.read.parquet(f"{tmp_path}/store/manifest").collect()
    assert [(shard.documents, shard.tokens) for shard in manifest] == [(2, 2002)] * 6


def test_converts_hadoop_paths_to_arrow_uris():
    assert arrow_uri("s3a://made-up/a b/100%") == "s3://made-up/a%20b/100%25"
    assert arrow_uri("hdfs://host:8020/s3a") == "hdfs://host:8020/s3a"
