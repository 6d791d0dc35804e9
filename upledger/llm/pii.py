"""Replacing personal data with format-preserving pseudonyms.

Card numbers, bank accounts, social security numbers, phone numbers, IPv4 and e-mail addresses and
dates are validated and then permuted under a secret, among the valid values of the same format.
Equal values get equal pseudonyms in every document and every run, and different values different
ones, with no table of replacements and no shuffle. Names and credentials are not looked for.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from upledger.llm.batches import map_slices
from upledger.llm.columns import well_formed
from upledger.llm.feistel import Permutation
from upledger.llm.pii_formats import FORMATS

CANDIDATE = re.compile(
    "|".join(f"(?P<{kind}>{form.pattern})" for kind, form in FORMATS.items()), re.ASCII
)

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
_RESULT = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN)})
_RESULT_TYPE = (
    "struct<text string, spans array<struct<kind string, start int, length int>>>"
)


def pseudonymise(docs: DataFrame, secret: bytes, spans: str | None = None) -> DataFrame:
    """All rows, with the personal data in ``text`` replaced. A null text stays null.

    A candidate that fails its validation stays as it is. If ``spans`` names a column, it is set to
    the ``kind``, ``start`` and ``length`` of every pseudonym, in characters of the new text from 0.
    Only a date without fixed-width fields can change its length.
    """
    return _substitute(docs, Permutation(secret), spans)


def restore(docs: DataFrame, secret: bytes) -> DataFrame:
    """Undo ``pseudonymise``. A date may come back padded or abbreviated differently."""
    return _substitute(docs, Permutation(secret).inverse(), None)


def substitute_text(text: str, permutation: Permutation) -> tuple[str, list[dict]]:
    """One text with its valid values permuted, and the spans of the new ones."""
    parts, spans = [], []
    searched = copied = growth = 0
    while candidate := CANDIDATE.search(text, searched):
        start = candidate.start()
        end, image = _longest_value(candidate, permutation)
        if image is None:
            # A valid value may begin within an invalid one.
            searched = start + 1
            continue
        parts += [text[copied:start], image]
        spans.append(
            {"kind": candidate.lastgroup, "start": start + growth, "length": len(image)}
        )
        growth += len(image) - (end - start)
        searched = copied = end
    return "".join([*parts, text[copied:]]), spans


def _longest_value(
    candidate: re.Match, permutation: Permutation
) -> tuple[int, str | None]:
    """The end and pseudonym of the valid value that a candidate begins with; else no pseudonym.

    A pattern can run on into the words after a value, so these are given up one at a time.
    """
    text, start = candidate.string, candidate.start()
    while candidate:
        if image := FORMATS[candidate.lastgroup].permute(candidate[0], permutation):
            return candidate.end(), image
        candidate = CANDIDATE.match(
            text, start, max(start, text.rfind(" ", *candidate.span()))
        )
    return start, None


def _substitute(
    docs: DataFrame, permutation: Permutation, spans: str | None
) -> DataFrame:
    """Only texts that may hold a candidate go to Python, and only changed ones come back."""
    if not permutation.secret:
        raise ValueError("the secret is empty")
    suspect = when(col("text").rlike("[0-9@]"), well_formed("text")).otherwise("")
    result = map_slices(
        suspect, lambda: partial(_substitute_all, permutation), _RESULT_TYPE
    )
    columns = {"text": coalesce(result["text"], "text")}
    return docs.withColumns({**columns, spans: result["spans"]} if spans else columns)


def _substitute_all(permutation: Permutation, texts: pa.Array) -> pa.Array:
    results = (substitute_text(text, permutation) for text in texts.to_pylist())
    return pa.array(
        [(text if spans else None, spans) for text, spans in results], _RESULT
    )
