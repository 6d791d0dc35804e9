"""Encode text to token ids using a ``tokenizers`` vocabulary file."""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from upledger.llm.batches import Kernel, pack_binary_array, unpack_binary_array
from upledger.llm.word_cache import ID_TYPE, WordCache, encode_texts, pack_ids

# Tokenizer steps known to split on word boundaries, and those that need no context beyond a word.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
LOCAL_STEPS = (
    *SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

WORDS_PER_CALL = 64
WORD_SEPARATOR = "0"


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer definition and end-of-document token id, serialized to executors with the job.

    The tokenizer adds no special tokens and encodes special token strings as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def narrowest_type(self) -> np.dtype:
        """Return the smallest unsigned dtype (16 or 32 bits) that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2") if max_id < 2**16 else ID_TYPE

    def start(self) -> Kernel:
        """Create a task-local kernel that encodes non-null texts to token ids."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _supports_word_caching(tokenizer):
            encode = WordCache(partial(_encode_words, tokenizer))
        else:
            encode = partial(_encode_each, tokenizer)
        end_token = np.array(self.end_id, ID_TYPE).tobytes()
        return lambda texts: pc.binary_join_element_wise(encode(texts), end_token, b"")


def encode_documents(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``. Null or empty text has only the end token."""
    return encode_texts(docs, encoder.start)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    """Encode one text per call so that ``tokenizers`` does not spawn threads inside the task."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)
        for text in texts.to_pylist()
    )
    return pack_ids(encoding.ids for [encoding] in encodings)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    """Encode like ``_encode_each``, but batch short inputs to amortize per-call overhead.

    A digit never merges with adjacent letters, so alphabetic words are concatenated with a digit
    after each, encoded together, and then split on the digit's token id.
    """
    is_alpha = pc.match_substring_regex(words, r"^[ \n]?\pL+$")
    delimited_words = pc.binary_join_element_wise(
        words.filter(is_alpha), WORD_SEPARATOR, ""
    )
    offsets, data = unpack_binary_array(delimited_words)
    batches = pack_binary_array(
        np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1]), data
    ).cast(pa.string())
    ids = unpack_binary_array(_encode_each(tokenizer, batches))[1].view(ID_TYPE)
    [separator_id] = tokenizer.encode(WORD_SEPARATOR, add_special_tokens=False).ids
    end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(delimited_words))
    alpha_ids = pack_binary_array(np.append(0, end_offsets), ids[ids != separator_id])
    other_ids = _encode_each(tokenizer, words.filter(pc.invert(is_alpha)))
    alpha_first_order = pc.array_sort_indices(is_alpha, order="descending")
    return pa.concat_arrays([alpha_ids, other_ids]).take(
        pc.array_sort_indices(alpha_first_order)
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(all(step.get(key) == spec[key] for key in spec) for spec in specs)

    pre_tokenizers = list(_flatten_steps(tokenizer.pre_tokenizer))
    return (
        any(matches_any(step, SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(
            matches_any(step, LOCAL_STEPS)
            for step in [*_flatten_steps(tokenizer.normalizer), *pre_tokenizers]
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and getattr(tokenizer.model, "unk_token", "") is None
        and len(tokenizer.encode(WORD_SEPARATOR, add_special_tokens=False).ids) == 1
    )


def _flatten_steps(component: object) -> Iterator[dict]:
    """Yield the config of a normalizer or pre-tokenizer, or of each step if it is a sequence."""
    if component is not None:
        config = json.loads(component.__getstate__())
        yield from config.get("normalizers") or config.get("pretokenizers") or [config]
