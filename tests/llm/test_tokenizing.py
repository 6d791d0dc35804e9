import hashlib
import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import corpora
from upledger.llm import bpe, queries, word_cache
from upledger.llm.tokenizing import TextEncoder
from upledger.llm.word_cache import WordCache

# Characters that could expose bugs in splitting, normalization or BPE merges.
EDGE_CASE_CHARS = "ab st'.,0 1\n\t\r\x1c\x85\xa0\u2003éÉ×İΣ\u0301\u1100\u1161日😀<|"
TEXTS = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30), max_size=6
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.vocabulary_file("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def run(kernel, texts: list[str]) -> list[list[int]]:
    encoded = kernel(pa.array(["skipped", *texts], pa.string())[1:])
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(
    name, library_ids, monkeypatch
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 400)
    kernel = TextEncoder.from_file(queries.vocabulary_file(name), end_id=9).start()
    encode = library_ids(name)

    @settings(max_examples=500, deadline=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert run(kernel, texts) == [[*encode(text), 9] for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(change):
    base_encoder = TextEncoder.from_file(
        queries.vocabulary_file("byte_bpe_50k.json"), end_id=0
    )
    definition = json.loads(base_encoder.definition)
    definition["pre_tokenizer"] |= change
    text = "First, second.\n\nThird"
    definition = json.dumps(definition)
    expected = Tokenizer.from_str(definition).encode(text).ids
    assert run(TextEncoder(definition, end_id=0).start(), [text]) == [[*expected, 0]]


def test_round_trip_matches_tiktoken(spark, corpus_dir, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in corpora.read_rows(corpus_dir):
        ids = np.array(encode(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir).collect(), expected)


def test_tree_encoding_matches_tiktoken_on_arbitrary_text(ranks):
    kernel = WordCache(bpe.TreeEncoder(ranks).encode_all)
    encode = make_tiktoken_encoder(ranks)

    @settings(max_examples=500, deadline=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert run(kernel, texts) == [encode(text) for text in texts]

    assert_matches_reference()


@settings(max_examples=200, deadline=None)
@given(st.randoms(), st.lists(st.text("ab", max_size=60), min_size=3, max_size=3))
def test_join_is_associative_for_any_merge_order(rng, parts):
    merged = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, 30)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = bpe.TreeEncoder(ranks, ".+")
    a, b, c = (encoder.reduce(part.encode()) for part in parts)
    expected = encoder.reduce("".join(parts).encode())
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == expected
    )
    assert encoder.encode("".join(parts)) == make_tiktoken_encoder(ranks, ".+")(
        "".join(parts)
    )


@pytest.mark.parametrize("unit", ["a", "=", "abc", "é", "7"])
def test_tree_encoding_matches_tiktoken_on_long_repeated_runs(ranks, unit):
    text = " " + unit * 20_001
    assert bpe.TreeEncoder(ranks).encode(text) == make_tiktoken_encoder(ranks)(text)


def test_decode_handles_null_empty_and_invalid_utf8(spark, ranks):
    # The text contains bytes that are not valid UTF-8.
    malformed_df = spark.sql("SELECT 1 doc_id, CAST(X'61FF62' AS string) text")
    ids = bpe.encode_documents(malformed_df, ranks).union(
        spark.sql("VALUES (2, NULL), (3, X'')")
    )
    decoded = ids.select("doc_id", bpe.decode(col("ids"), ranks).cast("string"))
    assert dict(decoded.collect()) == {1: "a�b", 2: None, 3: ""}


def test_decode_rejects_unknown_token_id(ranks):
    with pytest.raises(IndexError):
        bpe.TreeDecoder(ranks).decode(np.array([len(ranks)], "<u4"))
