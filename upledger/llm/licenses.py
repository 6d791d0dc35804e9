"""Licence notices, found by an exact set-similarity join in built-in functions only.

A text is cut into overlapping blocks of words. A block matches a template if it contains a given
share of the template's distinct words, so a notice is found even if it was rewrapped, reordered or
slightly reworded. Words are ordered by their frequency in the corpus, rarest first, and the
prefix, length and positional filters of Xiao et al. (2008) leave few pairs to verify without
losing a match. A word that is in no template adds to no overlap and is set aside at once.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from upledger.llm.columns import (
    with_non_inlined_columns,
    nested_literal,
    create_literal_df,
    indices,
    lower_ascii,
    extract_matches,
    null_to_empty,
)
from upledger.llm.license_notices import PHRASES, TEMPLATES
from upledger.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_FIELDS = (
    "token int, template_at int, label string, template array<int>, needed int"
)

Template = tuple[str, frozenset[str]]


def detect_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    stride: int = 48,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words`` and two sorted arrays, which are empty if nothing is found.

    ``places`` has the first ``word``, from 0, and the ``label`` of every verbatim phrase.
    ``matches`` has the first ``word`` of every block that holds at least ``threshold`` of a
    template, with its ``label`` and that ``containment``. A block starts every ``stride`` words and
    is twice as long, so any passage of up to ``stride`` words lies wholly in one.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets = {
        (label, frozenset(_words(text)))
        for label in templates
        for text in templates[label]
    }
    vocabulary = sorted({word for _, words in sets for word in words})
    texts = materialize(_extract_text_features(docs, vocabulary, phrases, stride))
    ranks = _rank_words_by_rarity(texts, vocabulary)
    index = create_literal_df(
        docs.sparkSession, _build_prefix_index(sets, ranks, threshold), _INDEX_FIELDS
    )
    match = struct((col("block") * stride).alias("word"), "label", "containment")
    found = _containment_join(_build_token_blocks(texts, ranks), index).groupBy("row")
    matches = found.agg(sort_array(collect_set(match)).alias("matches"))
    return texts.join(matches, "row", "left").select(
        "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
    )


def _extract_text_features(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str], stride: int
) -> DataFrame:
    """The only pass over the texts: their phrases, and the template words in each stride."""

    def known_words(number: Column) -> Column:
        places = sequence(number * stride, number * stride + (stride - 1))
        words = transform(places, lambda place: get("words", place))
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    words = extract_matches(lower_ascii(null_to_empty("text")), WORD_PATTERN)
    strides = ceil(size("words") / stride).cast("int")
    none = array().cast("array<struct<word int, label string>>")
    places = concat(
        none, *(_places(_words(phrase), label) for phrase, label in phrases.items())
    )
    return with_non_inlined_columns(docs.select("doc_id", "text"), words=words).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        sort_array(places).alias("places"),
        transform(indices(strides), known_words).alias("strides"),
    )


def _places(phrase: Sequence[str], label: str) -> Column:
    def stands_at(start: Column) -> Column:
        same = lit(True)
        for step, word in enumerate(phrase):
            same &= get("words", start + step) == word
        return same

    worth_a_search = array_contains("words", phrase[0])
    starts = F.filter(indices(when(worth_a_search, size("words"))), stands_at)
    return transform(
        starts, lambda at: struct(at.alias("word"), lit(label).alias("label"))
    )


def _rank_words_by_rarity(
    texts: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Number the template words by how many strides of the whole corpus hold them."""
    words = texts.select(explode(flatten("strides")).alias("word"))
    frequency = dict(words.groupBy("word").count().collect())
    ordered = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    return {word: rank for rank, word in enumerate(ordered)}


def _build_token_blocks(texts: DataFrame, ranks: Mapping[str, int]) -> DataFrame:
    """Every ``block`` of every ``row`` as the ascending ranks of its template words, ``tokens``."""
    # A map is searched from its start, so the common words go first.
    rank_of = nested_literal(dict(reversed(ranks.items())), "map<string, int>")

    def with_next(words: Column, number: Column) -> Column:
        both = array_union(words, coalesce(get("strides", number + 1), array()))
        return sort_array(transform(both, lambda word: rank_of[word]))

    blocks = posexplode(transform("strides", with_next))
    return texts.select("row", blocks.alias("block", "tokens"))


def _build_prefix_index(
    templates: set[Template], ranks: Mapping[str, int], threshold: float
) -> list[dict]:
    """The index: so many of each template's rarest words that a match cannot lack them all."""
    entries = []
    for label, words in templates:
        tokens = sorted(ranks[word] for word in words)
        needed = math.ceil(Fraction(str(threshold)) * len(tokens))
        template = {"label": label, "template": tokens, "needed": needed}
        for at, token in enumerate(tokens[: len(tokens) - needed + 1]):
            entries.append({"token": token, "template_at": at, **template})
    return entries


def _containment_join(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """The pairs of block and template that share the ``needed`` words.

    The index is broadcast: it has fewer rows than the templates have words.
    """
    block_size = size("tokens")
    template_size = size("template")
    needed = col("needed")
    long_enough = block_size >= needed
    in_prefix = col("block_at") <= block_size - needed
    still_to_come = least(
        block_size - col("block_at"), template_size - col("template_at")
    )
    overlap = size(array_intersect("tokens", "template"))
    return (
        blocks.select("*", posexplode("tokens").alias("block_at", "token"))
        .join(broadcast(index), "token")
        .filter(long_enough & in_prefix)
        .groupBy("row", "block", "tokens", "label", "template", "needed")
        .agg((count("*") + F.min(still_to_come) - 1).alias("overlap_bound"))
        .filter(when(col("overlap_bound") >= needed, overlap >= needed))
        .select("row", "block", "label", (overlap / template_size).alias("containment"))
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
