"""Cached tokenization that encodes each distinct word once per task.

For tokenizers that split at word boundaries, a text's token ids are the concatenated ids of its
words. Texts are therefore split at guaranteed boundaries, and only cache misses are tokenized.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from upledger.llm.batches import (
    Kernel,
    map_slices,
    pack_binary_array,
    unpack_binary_array,
)
from upledger.llm.columns import with_non_inlined_columns, sanitize_utf8
from upledger.operators.frames import coalesce_by_size

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20

_UNKNOWN, _VISIBLE, _LETTER = 0, 1, 2


class WordCache:
    """Kernel that maps texts to token ids, calling the wrapped kernel only for uncached words."""

    def __init__(self, encode_words: Kernel):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._needs, self._kinds = _build_word_boundary_tables()

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        # Otherwise the allocator retains the last call's scratch memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        offsets, data = unpack_binary_array(texts)
        boundaries = self._cuts(offsets, data)
        words = pack_binary_array(boundaries, data).dictionary_encode()
        word_offsets, id_bytes = unpack_binary_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return pack_binary_array(
            word_offsets[np.searchsorted(boundaries, offsets)], id_bytes
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any misses.

        The lookup hashes ``words`` and probes with the cache, which keeps the hash table smaller.
        """
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(misses.cast(pa.string()))]
        )
        self._remember(pa.concat_arrays([self._words, misses]), ids)
        return ids.take(indices)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Update the cache, trimming it to three quarters of its capacity on overflow.

        The newest entries are evicted because frequent words tend to appear early.
        """
        offsets = unpack_binary_array(words)[0]
        num_retained = (
            len(words)
            if offsets[-1] <= CACHE_BYTES
            else np.sum(offsets[1:] <= CACHE_BYTES * 3 // 4)
        )
        self._words, self._ids = words[:num_retained], ids[:num_retained]

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
        preceding_classes = self._kinds[data[candidates - 2], data[candidates - 1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = preceding_classes >= self._needs[data[candidates]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def encode_texts(
    docs: DataFrame, start: Callable[[], Kernel], ids_type: str = "binary"
) -> DataFrame:
    """Tokenize each document with a per-task kernel and return ``doc_id`` and ``ids``."""
    texts = coalesce_for_cache(docs).select(
        "doc_id", sanitize_utf8("text").alias("text")
    )
    return with_non_inlined_columns(
        texts, ids=map_slices(col("text"), start, ids_type)
    ).drop("text")


def coalesce_for_cache(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions to improve the cache hit rate while keeping all cores busy."""
    return coalesce_by_size(
        docs, TASK_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )


def pack_ids(sequences: Iterable[Sequence[int]]) -> pa.BinaryArray:
    sequences = list(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    return pack_binary_array(
        offsets, np.fromiter(chain.from_iterable(sequences), ID_TYPE)
    )


def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the two lookup tables used to detect word boundaries.

    The first maps a byte to the minimum character class that must precede it for a split. The
    second maps the two preceding bytes to their character class.

    The splits are safe because no word pattern matches across a visible character followed by
    whitespace, or a letter followed by a full stop or comma.
    """
    required_classes = np.full(256, _LETTER + 1, np.uint8)
    required_classes[list(b" \n")] = _VISIBLE
    required_classes[list(b".,")] = _LETTER
    char_classes = np.full((256, 256), _UNKNOWN, np.uint8)
    for code in range(0x21, 0x7F):
        char_classes[:, code] = _LETTER if chr(code).isalpha() else _VISIBLE
    for code in range(0xC0, 0x800):
        is_latin_letter = code <= 0xFF and chr(code).isalpha()
        char_classes[tuple(chr(code).encode())] = (
            _LETTER if is_latin_letter else _VISIBLE
        )
    return required_classes, char_classes
