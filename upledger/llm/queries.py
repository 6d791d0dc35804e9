"""Named queries that each run one operator on a data directory with its production settings.

The directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Vocabulary
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from upledger.functions.numbers import quotient
from upledger.llm import (
    bpe,
    embeddings,
    licenses,
    packing,
    pii,
    quality,
    simhash,
    token_store,
    toxicity,
)
from upledger.llm.tokenizing import TextEncoder, encode_documents
from upledger.llm.word_cache import ID_TYPE
from upledger.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
PII_SECRET_SETTING = "spark.upledger.pii.secret"
TRIAL_SECRET = "for trials only"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter decision, quality probability and objections."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine threshold of 0.95."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences by name (``base_labels``) and by name or notice (``labels``).

    ``score`` is the containment of the best matching template, or 0 if none matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.detect_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").cast("bigint").alias("first_word"),
        array_max("places.word").cast("bigint").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces = sequence_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, length and checksum."""
    encoder = TextEncoder.from_file(
        vocabulary_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    path = f"{create_scratch_folder(spark, 'tokens')}/store"
    token_store.write_store(read_table(spark, data_dir, "documents"), path, encoder)
    return token_store.read_store(spark, path).select(
        "doc_id",
        "start",
        _token_count().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    ranks = bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        _token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether it is in the 25% holdout."""
    score = toxicity_model(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, plus the replacement count and spans."""
    docs = read_table(spark, data_dir, "documents")
    return pii.pseudonymise(docs, pii_secret(spark), spans="spans").select(
        "doc_id", "text", size("spans").cast("bigint").alias("n_pseudonyms"), "spans"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with end token 0 and split into checksummed pieces that fit a sequence."""
    encoder = TextEncoder.from_file(
        vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    pieces = packing.split_into_pieces(encode_documents(docs, encoder), SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, holding out 25% of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels)


def pii_secret(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation secret, or warn and use a public default if unset."""
    secret = spark.conf.get(PII_SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{PII_SECRET_SETTING} is not set: anyone can reverse these pseudonyms"
        )
    return (secret or TRIAL_SECRET).encode()


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _token_count() -> Column:
    return quotient(octet_length("ids"), ID_TYPE.itemsize)
