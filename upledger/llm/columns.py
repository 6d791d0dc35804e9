"""Shared column expressions and DataFrame helpers. None of them needs a Python worker."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(null_to_empty(text))


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, empty if ``count`` is 0 or less."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def document_key() -> Column:
    """Return a key for joining results back to documents, even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer cannot inline into downstream expressions.

    The optimizer inlines a regular column's expression into filters and lambdas, where it is
    re-evaluated for every array element. Generator output is never inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal with one JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
