"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data directory. Its result is
checkpointed to the shared scratch directory, so executor loss recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from upledger.llm import packing, pii, quality, queries, simhash, toxicity
from upledger.session import cluster_session
from upledger.sources.scratch import IterationCheckpoints


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the weighted quality rules. Null and empty texts are dropped."""
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled examples in ``sf_dir``."""
    return toxicity.filter_non_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest document id."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in all documents and adjust ``n_chars`` by the change in text length."""
    secret = queries.pii_secret(spark)
    if "n_chars" not in docs.columns:
        return pii.pseudonymise(docs, secret)
    n_chars = col("n_chars")
    text_length = coalesce(length("text"), lit(0))
    pseudonymised_df = pii.pseudonymise(
        docs.withColumn("n_chars", n_chars - text_length), secret
    )
    return pseudonymised_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, ``sequence_id`` and ``offset``."""
    return packing.pack(queries.sequence_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    pieces_df = run(cluster_session("corpus-pipeline"), args.data)
    packing.assemble_sequences(pieces_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
