import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpora
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_toxicity import make_toxic_text
from upledger.llm import pii, queries
from upledger.llm.feistel import Permutation
from upledger.sources.scratch import materialize

# Synthetic test values.
SECRET = "pipeline secret"
EMAIL_ADDRESS = "ann.lee@example.org"


@pytest.fixture(autouse=True)
def secret(spark):
    spark.conf.set(queries.PII_SECRET_SETTING, SECRET)
    yield
    spark.conf.unset(queries.PII_SECRET_SETTING)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: corpora.prose(doc_id) for doc_id in range(300) if doc_id % 5}
    clean |= {
        301: corpora.prose(301, 3000),
        302: f"{corpora.prose(302)} Write to {EMAIL_ADDRESS}.",
    }
    toxic = {doc_id: make_toxic_text(doc_id) for doc_id in range(0, 300, 5)}
    # Deliberately corrupted texts.
    low_quality = {
        400: None,
        401: "too short",
        402: corpora.prose(402).replace(" ", "$$$ "),
    }
    duplicates = [(500, clean[1]), (501, clean[2].replace(" ", "  ")), (3, clean[3])]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(200)]
    data_dir = corpora.write_data_dir(
        tmp_path, [*(clean | toxic | low_quality).items(), *duplicates], labels
    )

    pieces = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()

    count_gapless_sequences(pieces, 2048)
    token_ids = {piece.doc_id: [] for piece in pieces}
    for piece in pieces:
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(queries.vocabulary_file("byte_bpe_50k.json"))
    pseudonymised, _ = pii.substitute_text(clean[302], Permutation(SECRET.encode()))
    assert EMAIL_ADDRESS not in pseudonymised
    assert {
        doc_id: tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in token_ids
    } == clean | {302: pseudonymised}


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_each_stage_accepts_raw_input(spark, tmp_path, rows):
    data_dir = corpora.write_data_dir(
        tmp_path, rows, [(101, 1), (102, 0), (0, 1), (None, None)]
    )
    docs = queries.read_table(spark, data_dir, "documents")
    stage_outputs = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    *filtered_dfs, pieces_df = map(materialize, stage_outputs)
    for filtered_df in filtered_dfs:
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
    assert pieces_df.filter("piece = 0").count() == len(rows)


def test_n_chars_matches_pseudonymised_text_length(spark):
    docs = spark.range(1, 29).selectExpr(
        "id doc_id", "concat('Born ', id, ' May 1980') text"
    )
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    rows = corpus_pipeline.replace_personal_data(spark, docs, "").collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    assert max(row.n_chars for row in rows) > 16
