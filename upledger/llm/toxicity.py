"""Toxicity scoring with a model trained on confirmed toxic documents and unlabelled text.

No negative labels are required: the rest of the corpus is treated as negative, and ``pu_learning``
corrects for its toxic fraction. Spark draws a bounded sample, selects the terms overrepresented in
confirmed documents and converts the sample to sparse features. Only these features are collected
to the driver for fitting. Scoring is a single pass with no shuffle and uses only the text column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from upledger.llm import pu_learning
from upledger.llm.batches import map_slices, iter_slices, unpack_binary_array
from upledger.llm.columns import with_non_inlined_columns, indices, sanitize_utf8
from upledger.llm.pu_learning import SparseRows
from upledger.llm.terms import Terms
from upledger.operators.frames import union_by_name
from upledger.sources.scratch import materialize

THRESHOLD = 0.3
SHINGLE_WORDS = 5
# Minimum log-likelihood ratio for a term to be significantly overrepresented in toxic documents.
MIN_SURPRISE = 5.0
# Pseudo-count used to smooth the sample's toxic rate towards the rate across all labels.
OVERALL_SHARE_WEIGHT = 50
PRIOR_RANGE = (1e-4, 1 - 1e-4)


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the training data collected to the driver, regardless of corpus size."""

    confirmed: int = 5_000
    unlabelled: int = 20_000
    terms: int = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity score (0 to 1) over the full text and its passages.

        Surrounding benign text therefore cannot dilute a toxic passage. Null text and text with no
        vocabulary terms get the model's minimum score.
        """
        return map_slices(sanitize_utf8(text), lambda: self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        vocabulary = pa.array(self.terms, pa.string())
        weights = np.array([*self.weights, self.intercept])
        margins = np.full(len(texts), -np.inf)
        for text_ids, features in Terms(texts).passage_features(vocabulary):
            np.maximum.at(margins, text_ids, features.margins(weights))
        return pa.array(pu_learning.sigmoid(margins))


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    bounds: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model, treating documents with any ``toxic`` = 1 row in ``labels`` as positives.

    ``prior`` is the fraction of distinct documents that are toxic. By default it is estimated from
    the labelled documents, which is the only use of negative labels; pass it explicitly if only
    toxic documents are labelled. Label rows with nulls are ignored. Exact duplicates and most near
    duplicates count once. With no positives, the model has no terms and scores every text near 0.
    """
    non_null = labels.select("doc_id", "toxic").dropna()
    doc_labels = non_null.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )
    sample = materialize(_draw_sample(docs, doc_labels, bounds))
    counts = dict(sample.groupBy("confirmed").count().collect())
    if len(counts) < 2:
        return ToxicityModel((), (), float(np.log(PRIOR_RANGE[0])))
    prior = np.clip(
        _estimate_prior(sample, doc_labels) if prior is None else prior, *PRIOR_RANGE
    )
    terms = _select_overrepresented_terms(
        sample, counts[True] / counts[False], bounds.terms
    )
    examples, is_positive = _collect_examples(sample, terms, bounds)
    *weights, intercept = pu_learning.fit(
        examples, is_positive, len(terms), prior
    ).tolist()
    term_weights = {term: weight for term, weight in zip(terms, weights) if weight > 0}
    return ToxicityModel(tuple(term_weights), tuple(term_weights.values()), intercept)


def filter_non_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    return docs.filter(model.score("text") < threshold)


def _draw_sample(
    docs: DataFrame, doc_labels: DataFrame, bounds: SampleLimits
) -> DataFrame:
    """Sample positives and the full corpus deterministically by hash, deduplicating by MinHash."""
    rows = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    positive_ids = (
        doc_labels.filter("toxic").orderBy(xxhash64("doc_id")).limit(bounds.confirmed)
    )
    positives = rows.join(broadcast(positive_ids), "doc_id", "left_semi")
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    unlabelled = rows.filter(uniform_hash * docs.count() < bounds.unlabelled)
    sample = union_by_name(
        positives.withColumn("confirmed", lit(True)),
        unlabelled.withColumn("confirmed", lit(False)),
    )

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            *(get("words", start + offset) for offset in range(SHINGLE_WORDS))
        )

    starts = indices(greatest(size("words") - (SHINGLE_WORDS - 1), lit(1)))
    return (
        with_non_inlined_columns(sample, words=split("text", " "))
        .groupBy(
            "confirmed", array_min(transform(starts, hash_shingle)).alias("min_hash")
        )
        .agg(F.min(struct("text", "doc_id")).alias("first"))
        .select("confirmed", "min_hash", "first.*")
    )


def _estimate_prior(sample: DataFrame, doc_labels: DataFrame) -> float:
    """Estimate the smoothed toxic rate from the labelled rows of the deduplicated corpus sample."""
    overall_rate = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0]
    labelled = sample.filter(~col("confirmed")).join(doc_labels, "doc_id")
    n_toxic, n_labelled = labelled.agg(count_if("toxic"), count("*")).first()
    return (n_toxic + OVERALL_SHARE_WEIGHT * overall_rate) / (
        n_labelled + OVERALL_SHARE_WEIGHT
    )


def _select_overrepresented_terms(
    sample: DataFrame, size_ratio: float, limit: int
) -> list[str]:
    """Return the terms most overrepresented in positives, ranked by log-likelihood ratio."""
    counts = sample.select("confirmed", "text").mapInArrow(
        _count_terms, "term string, confirmed bigint, unlabelled bigint"
    )
    observed = F.sum("confirmed")
    expected = greatest(F.sum("unlabelled"), lit(1)) * size_ratio
    llr = when(
        observed > expected, observed * log(observed / expected) - (observed - expected)
    )
    ranked = (
        counts.groupBy("term")
        .agg(llr.alias("surprise"))
        .filter(col("surprise") >= MIN_SURPRISE)
        .orderBy(desc("surprise"), "term")
    )
    return [row.term for row in ranked.take(limit)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_positive in (True, False):
            texts = batch["text"].filter(pc.equal(batch["confirmed"], is_positive))
            for row_slice in iter_slices(unpack_binary_array(texts)[0]):
                for terms, counts in Terms(texts[row_slice]).document_frequencies():
                    count_cols = [counts * is_positive, counts * (not is_positive)]
                    yield pa.record_batch(
                        [terms, *count_cols], ["term", "confirmed", "unlabelled"]
                    )


def _collect_examples(
    sample: DataFrame, terms: list[str], bounds: SampleLimits
) -> tuple[SparseRows, np.ndarray]:
    kernel = partial(_feature_lists, pa.array(terms, pa.string()))
    features = map_slices(
        col("text"), lambda: kernel, "array<struct<term int, value float>>"
    )
    rows = materialize(
        sample.select("confirmed", "min_hash", features.alias("features"))
    )
    table = pa.concat_tables(
        rows.filter(col("confirmed") == is_positive)
        .orderBy("min_hash")
        .limit(limit)
        .toArrow()
        for is_positive, limit in ((True, bounds.confirmed), (False, bounds.unlabelled))
    )
    vectors = table["features"].combine_chunks()
    fields = (array.to_numpy() for array in vectors.flatten().flatten())
    examples = SparseRows(
        len(vectors), vectors.value_parent_indices().to_numpy(), *fields
    )
    return examples, table["confirmed"].to_numpy()


def _feature_lists(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    features = Terms(texts).features(vocabulary)
    fields = [features.columns.astype(np.int32), features.values.astype(np.float32)]
    offsets = np.searchsorted(features.rows, np.arange(features.count + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "value"])
    )
