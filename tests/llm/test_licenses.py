import random
import re
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows
from tests.llm import corpora
from upledger.llm import licenses, queries
from upledger.llm.license_notices import PHRASES, TEMPLATES


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def reference_phrase_matches(words: list[str]) -> list[tuple]:
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def reference_template_matches(
    words: list[str], templates=TEMPLATES, threshold="0.9", stride=48
) -> list[tuple]:
    word_sets = [
        (label, set(split_words(text)))
        for label in templates
        for text in templates[label]
    ]
    matches = set()
    for start in range(0, len(words), stride):
        block = set(words[start : start + 2 * stride])
        for label, template in word_sets:
            if Fraction(len(block & template), len(template)) >= Fraction(threshold):
                matches.add((start, label, len(block & template) / len(template)))
    return sorted(matches)


def test_license_detection_matches_brute_force(spark, corpus_dir):
    actual = licenses.detect_licenses(
        queries.read_table(spark, corpus_dir, "documents")
    ).collect()
    tokenized_docs = [
        (doc_id, split_words(text)) for doc_id, text in corpora.read_rows(corpus_dir)
    ]
    assert_same_rows(
        [
            (*row[:2], [*map(tuple, row.places)], [*map(tuple, row.matches)])
            for row in actual
        ],
        [
            (
                doc_id,
                len(words),
                reference_phrase_matches(words),
                reference_template_matches(words),
            )
            for doc_id, words in tokenized_docs
        ],
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_candidate_filters_keep_all_matches_among_near_misses(spark, threshold):
    rng = random.Random(4)

    def make_text(n_words: int) -> str:
        return " ".join(f"w{int(rng.expovariate(0.12))}" for _ in range(n_words))

    templates = {f"t{i}": [make_text(rng.randint(1, 14))] for i in range(25)}
    rows = [(doc_id, make_text(rng.randint(0, 70))) for doc_id in range(150)]
    result_df = licenses.detect_licenses(
        corpora.documents(spark, rows), templates, {}, float(threshold), stride=8
    )
    expected = {
        doc_id: reference_template_matches(split_words(text), templates, threshold, 8)
        for doc_id, text in rows
    }
    assert any(expected.values())
    assert {
        row.doc_id: [*map(tuple, row.matches)] for row in result_df.collect()
    } == expected


def test_labels_verbatim_and_reworded_notices(spark, tmp_path):
    reworded = (
        " * Redistribution and use in binary and source forms, with or\n"
        " * without modification, are allowed provided that the following conditions are met:"
    )
    rows = [
        (1, "See the MIT-License, or CC_BY; cc by."),
        (2, reworded),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "mit einer license, accby, ccé by"),
        (5, None),
    ]
    assert_same_rows(
        queries.license_labels(spark, corpora.write_data_dir(tmp_path, rows)).collect(),
        [
            (1, 9, 3, 2, 7, "cc-by,mit", "cc-by,mit", 0.0),
            (2, 21, 0, None, None, "", "bsd", 18 / 19),
            (3, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
            (4, 6, 0, None, None, "", "", 0.0),
            (5, 0, 0, None, None, "", "", 0.0),
        ],
    )
