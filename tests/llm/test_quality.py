import random
import re
from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from upledger.llm import label_model, quality, queries
from upledger.llm.label_model import ABSTAIN, BAD, GOOD


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in corpora.read_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        0 <= row.quality <= 1 and not (row.kept and row.base_failed) for row in actual
    )


def test_predictions_agree_with_held_out_labels(spark, small_dir):
    labels = dict(corpora.read_rows(small_dir, "labels", "quality"))
    predictions = (
        queries.quality_verdicts(spark, small_dir).filter("NOT base_failed").collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False] and confusion[0, False] > 10


def test_label_model_recovers_accuracies_from_votes_alone():
    true_accuracies = [(0.98, 0.9), (0.9, 0.8), (0.95, 0.4), (0.7, 0.7), (0.85, 0.95)]
    rng = random.Random(0)

    def sample_votes(label: int) -> tuple:
        outcomes = (
            rng.random() < accuracy[label == BAD] for accuracy in true_accuracies
        )
        return tuple(
            ABSTAIN if rng.random() < 0.3 else label if correct else -label
            for correct in outcomes
        )

    pattern_counts = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(60_000)
    )
    model = label_model.fit(pattern_counts, len(true_accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for estimated, (on_good, on_bad) in zip(model.accuracies, true_accuracies):
        expected = (on_good, min(on_bad, label_model.MAX_ON_BAD))
        assert (estimated.on_good, estimated.on_bad) == pytest.approx(
            expected, abs=0.03
        )


@pytest.mark.parametrize("documents", [10**3, 10**10])
def test_no_single_rule_dominates_in_large_corpus(documents):
    pattern_counts = {(GOOD,) * 4: 8 * documents, (BAD, BAD, BAD, GOOD): documents}
    model = label_model.fit(
        pattern_counts | {(GOOD, BAD, BAD, BAD): documents}, rules=4
    )
    assert model.chance_good((GOOD, BAD, GOOD, GOOD)) > 0.5
    assert model.chance_good((GOOD, BAD, BAD, ABSTAIN)) < 0.5


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean = [(doc_id, corpora.prose(doc_id)) for doc_id in range(60)]
    clean += [
        (60, corpora.prose(60).replace(".", "")),
        (None, corpora.prose(61)),
        clean[0],
    ]
    # Deliberately corrupted texts; the last shares its id with a clean document.
    low_quality = [
        (100 + n, corpora.prose(100 + n).replace(" ", "### ")) for n in range(10)
    ]
    low_quality += [(200, None), (201, ""), (202, "buy now " * 50), (1, "too short")]
    docs = corpora.documents(spark, clean + low_quality)
    assert (
        quality.score_quality(docs).filter("doc_id = 60").first().objections
        == "line_ends"
    )
    assert collect_sorted_rows(quality.filter_by_quality(docs)) == collect_sorted_rows(
        corpora.documents(spark, clean)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = corpora.documents(
        spark, [(n, corpora.prose(n, 20 + n % 7 * 40)) for n in range(200)]
    )
    assert quality.filter_by_quality(docs).count() == 200


def test_metrics_plan_splits_once_without_shuffle_or_python_udf(spark, small_dir):
    metrics_df = quality.compute_metrics(
        queries.read_table(spark, small_dir, "documents")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(") == 1
