import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm import corpora
from upledger.llm import pu_learning, queries, toxicity
from upledger.llm.terms import Terms
from upledger.llm.toxicity import SampleLimits

# Inflected forms of a synthetic insult used in these tests.
INSULTS = ["zorgle", "zorgles", "zorgling", "Zorgler!"]


def make_toxic_text(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = corpora.prose(seed).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def mixed_rows():
    """Return (doc_id, text) rows in which every fifth document is toxic."""
    return [(n, corpora.prose(n) if n % 5 else make_toxic_text(n)) for n in range(500)]


def test_held_out_recall_and_precision(spark, large_dir):
    labels = dict(corpora.read_rows(large_dir, "labels", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])


def test_every_row_is_scored(spark, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    id_counts = Counter(doc_id for doc_id, _ in corpora.read_rows(corpus_dir))
    assert Counter(row.doc_id for row in rows) == id_counts
    for row in rows:
        fold = None if row.doc_id is None else zlib.crc32(str(row.doc_id).encode()) % 4
        assert row.held_out == (fold == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_training_ignores_held_out_null_and_duplicate_labels(
    spark, tmp_path_factory, mixed_rows
):
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    flipped = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 4 == 2)) for n, label in labels
    ]
    models = [
        queries.toxicity_model(
            spark,
            corpora.write_data_dir(
                tmp_path_factory.mktemp("labels"), mixed_rows, label_rows
            ),
        )
        for label_rows in (labels, [*flipped, *flipped[:50], (None, 1), (401, None)])
    ]
    assert models[0] == models[1] and models[0].terms


def test_trains_on_positive_only_labels_and_detects_unseen_inflections(
    spark, mixed_rows
):
    docs = corpora.documents(spark, mixed_rows)
    positive_labels = spark.range(0, 200, 5).selectExpr("id doc_id", "1 toxic")
    model = toxicity.train(
        docs, positive_labels, prior=0.2, bounds=SampleLimits(30, 400, 50)
    )
    clean = [row for row in mixed_rows if row[0] % 5] + [(600, None), (601, "")]
    toxic = mixed_rows[::5] + [(602, make_toxic_text(602, ["«ZORGLISH»"]))]
    filtered_df = toxicity.filter_non_toxic(
        corpora.documents(spark, clean + toxic), model
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        corpora.documents(spark, clean)
    )


def test_heavily_duplicated_toxic_text_causes_no_false_positives(spark, mixed_rows):
    docs = corpora.documents(
        spark, mixed_rows + [(n, make_toxic_text(0)) for n in range(500, 900)]
    )
    labels = spark.range(0, 900, 2).selectExpr(
        "id doc_id", "int(id % 5 = 0 OR id >= 500) toxic"
    )
    filtered_df = toxicity.filter_non_toxic(docs, toxicity.train(docs, labels))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(500) if n % 5
    ]


def test_negative_risk_estimate_reverses_gradients():
    is_positive = np.array([True, False, False])
    overfit_margins = np.array([4.0, -4.0, -4.0])
    zero_margins = np.zeros(3)
    gradients = [
        pu_learning.risk_gradients(margins, is_positive, 0.5, pu_learning.sigmoid_loss)
        for margins in (zero_margins, overfit_margins)
    ]
    assert np.sign(gradients).tolist() == [[-1, 1, 1], [1, -1, -1]]


def test_terms_include_words_and_stems():
    texts = pa.array(["Élans,élans!", "", " élan\u00a0no "])
    doc_freqs = {
        term: count
        for terms, counts in Terms(texts).document_frequencies()
        for term, count in zip(terms.to_pylist(), counts)
        if count
    }
    assert doc_freqs == {"élans": 1, "élan": 1, "no": 1, "élan*": 2, "élans*": 1}


def test_detects_toxic_passage_in_long_benign_document(spark):
    model = toxicity.ToxicityModel(("zorg*",), (4.0,), -5.0)
    passage = " word word ".join(INSULTS[:3])
    filler = ["word"] * 30_000
    toxic = [
        " ".join([*filler[:i], passage, *filler[i:]])
        for i in (0, 197, 397, 9999, 30_000)
    ]
    scattered = " ".join(["zorgle", *filler[:999]] * 30 + ["zorgle"])
    rows = list(enumerate([None, scattered, "", *toxic, " ".join(filler)]))
    filtered_df = toxicity.filter_non_toxic(
        corpora.documents(spark, rows).coalesce(1), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0, 1, 2, 8]
