"""Document quality by weak supervision, in built-in functions only.

Each rule votes good or bad where its measure is clear, and abstains otherwise. The rules'
accuracies are estimated from how they agree over the whole corpus, and a document is judged by
the posterior probability that it is good, so the other votes can outweigh an objection.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from upledger.llm import label_model
from upledger.llm.columns import (
    with_non_inlined_columns,
    document_key,
    indices,
    extract_matches,
    null_to_empty,
)
from upledger.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from upledger.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\S)"
SENTENCE_END = r"[.!?\"»”。][\x20\t\r]*+(?:\n|\z)"

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The most common function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on are as with be this from by",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur",
    "es": "de la que el en y a los del se las por un para con no una su al",
}


@dataclass(frozen=True)
class Rule:
    """Votes good if ``part / whole`` is within ``good``, and bad if it is outside ``tolerable``.

    It abstains in between, and on documents whose ``whole`` is less than ``min_whole``.
    """

    part: str
    whole: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_whole: int

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        return (
            when(col(self.whole) < self.min_whole, ABSTAIN)
            .when(ratio.between(*self.good), GOOD)
            .when(ratio.between(*self.tolerable), ABSTAIN)
            .otherwise(BAD)
        )


RULES = {
    "word_length": Rule("word_chars", "n_words", (3, 7), (2.5, 10), 5),
    "symbols": Rule("n_symbols", "n_words", (0, 0.02), (0, 0.1), 5),
    "punctuation": Rule("n_punctuation", "word_chars", (0, 0.1), (0, 0.3), 100),
    "letterless_words": Rule("n_letterless_words", "n_words", (0, 0.1), (0, 0.3), 20),
    "capitals": Rule("n_capitals", "word_chars", (0, 0.15), (0, 0.5), 50),
    "stop_words": Rule("n_stop_words", "n_words", (0.1, 0.7), (0.03, 0.9), 30),
    "vocabulary": Rule("n_distinct_words", "n_words", (0.4, 1), (0.1, 1), 30),
    "repeated_words": Rule("n_repeat_words", "n_words", (0, 0.05), (0, 0.2), 10),
    "repeated_lines": Rule("n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), 4),
    "line_ends": Rule("n_ended_lines", "n_lines", (0.9, 1), (0.2, 1), 1),
    "line_length": Rule("n_words", "n_lines", (10, math.inf), (4, math.inf), 4),
}


def score_quality(
    docs: DataFrame, min_quality: float = 0.5, model: LabelModel | None = None
) -> DataFrame:
    """Per row: ``doc_id``, the counts of ``measure`` and the verdict.

    ``objections`` names the rules that voted bad, and ``quality`` is the posterior probability.
    ``base_failed`` marks texts that are too short or repetitive to be worth a vote, null and empty
    ones among them. The others are ``kept`` if their quality is at least ``min_quality``.
    Without a ``model``, one is fitted to ``docs``.
    """
    return (
        _compute_verdicts(docs, min_quality, model)
        .select("key.doc_id", "*")
        .drop("key")
    )


def filter_by_quality(
    docs: DataFrame, min_quality: float = 0.5, model: LabelModel | None = None
) -> DataFrame:
    """The rows that ``assess`` keeps."""
    rejected = (
        _compute_verdicts(docs, min_quality, model).filter(~col("kept")).select("key")
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return rows.join(rejected, "key", "left_anti").select("row.*")


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Each document's ``key`` and the counts that the rules look at. This needs no shuffle.

    Lines count only if they have a word. ``n_dup_lines`` are those equal to an earlier line, and
    ``n_repeat_words`` are the words inside any five-word window that the text has more than once.
    """
    rows = docs.select(document_key().alias("key"), null_to_empty("text").alias("text"))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    rows = _with_repeated_ngrams(
        with_non_inlined_columns(rows, words=extract_matches("text", WORD), lines=lines)
    )
    stop_words = sorted(
        {word for words in STOP_WORDS.values() for word in words.split()}
    )
    newly_covered = transform(
        "repeats",
        lambda start, k: least(start - get("repeats", k - 1), lit(WINDOW_WORDS)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(
            newly_covered, lit(0), lambda total, more: total + more
        ),
        "n_lines": size("lines"),
        "n_ended_lines": regexp_count("text", lit(SENTENCE_END)),
        "n_distinct_words": size(array_distinct("words")),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(stop_words))),
        "n_letterless_words": regexp_count("text", lit(LETTERLESS_WORD)),
        "n_punctuation": regexp_count("text", lit(r"[^\p{L}\p{M}\p{N}\s]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return rows.select(
        "key", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def fit_label_model(measures: DataFrame) -> LabelModel:
    """Estimate the accuracies of ``RULES``. Copies of a text count once, so they cannot sway it."""
    patterns = measures.groupBy(_rule_votes().alias("votes")).agg(
        count_distinct("key.text_hash")
    )
    return label_model.fit(
        {tuple(votes): n for votes, n in patterns.collect()}, len(RULES)
    )


def _compute_verdicts(
    docs: DataFrame, min_quality: float, model: LabelModel | None
) -> DataFrame:
    measures = materialize(compute_metrics(docs))
    model = model or fit_label_model(measures)
    votes, words = col("votes"), col("n_words")
    objections = (when(votes[index] == BAD, name) for index, name in enumerate(RULES))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    return (
        with_non_inlined_columns(measures, votes=_rule_votes())
        .withColumn("objections", concat_ws(",", *objections))
        .withColumn("quality", model.posterior(votes))
        .withColumn("base_failed", (words < MIN_WORDS) | repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
        .drop("votes")
    )


def _rule_votes() -> Column:
    return array(*(rule.vote() for rule in RULES.values()))


def _with_repeated_ngrams(rows: DataFrame) -> DataFrame:
    """Add the ascending starts of the windows that occur more than once, ``repeats``.

    Windows are compared by 64-bit hash. Only a text that has a repeat is sorted to find it.
    """

    def window_hash(start: Column) -> Column:
        return xxhash64(*(get("words", start + step) for step in range(WINDOW_WORDS)))

    def has_twin(window: Column, rank: Column) -> Column:
        before, after = (get("ordered", rank + step)["hash"] for step in (-1, 1))
        return (window["hash"] == before) | (window["hash"] == after)

    starts = indices(size("words") - (WINDOW_WORDS - 1))
    rows = with_non_inlined_columns(rows, hashes=transform(starts, window_hash))
    windows = transform(
        "hashes", lambda h, at: struct(h.alias("hash"), at.alias("start"))
    )
    any_repeat = size(array_distinct("hashes")) < size("hashes")
    rows = with_non_inlined_columns(rows, ordered=when(any_repeat, sort_array(windows)))
    repeats = sort_array(F.filter("ordered", has_twin)["start"])
    return with_non_inlined_columns(rows, repeats=coalesce(repeats, array()))
