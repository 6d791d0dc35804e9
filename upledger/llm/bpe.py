"""Byte-level BPE as a tree reduction over a monoid of encodings.

BPE merges the adjacent tokens whose concatenation has the lowest rank, leftmost first. A token
sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when encoded
in isolation: the first merge across their boundary would also happen in the isolated pair.
Two encodings can therefore be joined by re-encoding a window around their boundary. Once the
window's outer tokens are unchanged, all pairs meet that condition and nothing outside can change.

This join is associative with the empty encoding as its identity, so a text is encoded by splitting
it in half and joining the encoded halves. Decoding is the same reduction, using concatenation.
"""

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from upledger.llm.batches import Kernel, map_slices, unpack_binary_array
from upledger.llm.word_cache import ID_TYPE, WordCache, encode_texts, pack_ids

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

LEAF_BYTES = 6
LEAF_IDS = 1024
MAX_CACHED_BYTES = 32
MAX_CACHE_ENTRIES = 2**17
RUN_ALIGNMENT = 64

Ranks = Mapping[bytes, int]
Ids = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line has a base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` (empty for null or empty text).

    There are no special tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return encode_texts(docs, _encoder_factory(ranks, pattern))


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes, preserving nulls. An unknown id fails the job."""
    return map_slices(ids, lambda: TreeDecoder(ranks).decode_all, "binary")


def round_trip(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode like ``encode_documents`` and add ``decoded``, using one Python worker per task."""
    create_encoder = _encoder_factory(ranks, pattern)

    def create_kernel() -> Kernel:
        encode = create_encoder()
        decoder = TreeDecoder(ranks)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode_all(ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    return encode_texts(
        docs, create_kernel, "struct<ids binary, decoded binary>"
    ).select("doc_id", "ids.*")


def _encoder_factory(ranks: Ranks, pattern: str) -> Callable[[], Kernel]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte needs a rank")

    def create_encoder() -> Kernel:
        encode = TreeEncoder(ranks, pattern).encode_all
        return WordCache(encode) if pattern == SPLIT_PATTERN else encode

    return create_encoder


class TreeEncoder:
    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._token_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._pattern = regex.compile(pattern)
        self._reduce_short = lru_cache(MAX_CACHE_ENTRIES)(self.reduce)
        self._merge_short = lru_cache(MAX_CACHE_ENTRIES)(self._merge)

    def encode_all(self, texts: pa.Array) -> pa.BinaryArray:
        return pack_ids(map(self.encode, texts.to_numpy(zero_copy_only=False)))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for match in self._pattern.finditer(text):
            data = match[0].encode()
            ids += (self._ranks[data],) if data in self._ranks else self.reduce(data)
        return ids

    def reduce(self, data: bytes) -> Ids:
        """Recursively encode ``data``, allowing merges at any position."""
        if len(data) <= LEAF_BYTES:
            return self._merge_short(data)
        middle = len(data) // 2
        if middle > RUN_ALIGNMENT:
            # Split long runs of a repeated byte on a token boundary to keep the window small.
            middle -= middle % RUN_ALIGNMENT
        encode_half = (
            self._reduce_short if len(data) <= MAX_CACHED_BYTES else self.reduce
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Ids, right: Ids) -> Ids:
        """Join two encodings by re-encoding a boundary window, doubling each side until stable."""
        if not left or not right:
            return left + right
        left_size = right_size = 1
        while True:
            data = b"".join(map(self._token_of, left[-left_size:] + right[:right_size]))
            window = (
                self._merge_short(data)
                if len(data) <= MAX_CACHED_BYTES
                else self._merge(data)
            )
            left_stable = left_size >= len(left) or window[0] == left[-left_size]
            right_stable = (
                right_size >= len(right) or window[-1] == right[right_size - 1]
            )
            if left_stable and right_stable:
                return left[:-left_size] + window + right[right_size:]
            left_size *= 1 if left_stable else 2
            right_size *= 1 if right_stable else 2

    def _merge(self, data: bytes) -> Ids:
        """Run standard BPE on a leaf or window, using a doubly linked list of token boundaries."""
        ranks, size = self._ranks, len(data)
        next_boundary = [*range(1, size + 1), None]
        prev_boundary = list(range(-1, size))
        pairs = ((ranks.get(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if next_boundary[start] != middle or next_boundary[middle] != end:
                continue
            next_boundary[start], next_boundary[middle], prev_boundary[end] = (
                end,
                None,
                start,
            )
            prev_start = prev_boundary[start]
            next_end = next_boundary[end]
            if start and (rank := ranks.get(data[prev_start:end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_start, start, end))
            if next_end and (rank := ranks.get(data[start:next_end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, next_end))
        return tuple(
            [ranks[data[start:end]] for start, end in enumerate(next_boundary) if end]
        )


class TreeDecoder:
    def __init__(self, ranks: Ranks):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def decode_all(self, sequences: pa.Array) -> pa.BinaryArray:
        texts = (
            ids and self.decode(np.frombuffer(ids, ID_TYPE))
            for ids in sequences.to_pylist()
        )
        return pa.array(texts, pa.binary())

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > LEAF_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id has no token")
        return unpack_binary_array(tokens)[1].tobytes()
