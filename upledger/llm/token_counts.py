"""Compute document lengths in unindexed flat token files delimited by end-of-document ids.

Files are split into blocks that are scanned for separators independently. A prefix sum over the
per-block separator counts then assigns document numbers. Only the first and last fragments of each
block are shuffled, to be merged with those of adjacent blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    when,
)

from upledger.functions.numbers import floor_quotient
from upledger.llm.task_files import open_file, read_ids
from upledger.operators.frames import union_by_name
from upledger.operators.ranking import cumulative_window, with_running_total
from upledger.sources.scratch import materialize

TOKENS_PER_TASK = 2**27
BLOCKS_PER_SECTION = 4096


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return each document's zero-based ``document`` index and ``start`` offset, and ``n_tokens``.

    ``path`` is a file, directory or glob. Files are read as one stream in path order, so a document
    may span blocks and files. ``n_tokens`` excludes the separator, and consecutive separators
    produce an empty document. Tokens after the last separator form a document with ``terminated``
    set to false. Empty files are skipped, and a file truncated partway through an id raises.
    """
    id_type = np.dtype(id_type)
    if not 0 <= separator <= np.iinfo(id_type).max:
        raise ValueError(f"{separator} is no id of type {id_type}")
    split_fn = partial(_split_blocks, id_type, separator)
    blocks = materialize(
        _plan_blocks(spark, path, id_type.itemsize, block_tokens).mapInArrow(
            split_fn,
            "block_start bigint, separators int, fragments array<struct<at int, size int>>",
        )
    )
    section = floor_quotient("block_start", block_tokens * BLOCKS_PER_SECTION)
    separator_totals = with_running_total(
        blocks.select("block_start", "separators"),
        [],
        section,
        ["block_start"],
        "separators",
    )
    fragments = (
        blocks.join(
            separator_totals.select("block_start", "running_total"), "block_start"
        )
        .select("*", posexplode("fragments").alias("number", "fragment"))
        .select(
            (col("running_total") - col("separators") + col("number")).alias(
                "document"
            ),
            (col("block_start") + col("fragment.at")).alias("start"),
            col("fragment.size").cast("bigint").alias("n_tokens"),
            (col("number") < col("separators")).alias("terminated"),
            col("number").between(1, col("separators") - 1).alias("whole"),
        )
    )
    boundary_docs = (
        fragments.filter(~col("whole"))
        .groupBy("document")
        .agg(
            F.min("start").alias("start"),
            F.sum("n_tokens").alias("n_tokens"),
            F.max("terminated").alias("terminated"),
        )
        .filter("terminated OR n_tokens > 0")
    )
    return union_by_name(fragments.filter("whole").drop("whole"), boundary_docs)


def _plan_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's path, plus its file offset, size and stream offset in tokens."""
    truncation_error = raise_error(concat("path", lit(" ends within a token id")))
    token_count = when(
        col("length") % id_bytes == 0, floor_quotient("length", id_bytes)
    )
    listing = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = listing.select(
        "path", token_count.otherwise(truncation_error).alias("tokens")
    )
    total_tokens = files.agg(F.sum("tokens")).first()[0] or 0
    # A single-partition window is safe: it has one row per file, no more than the file listing.
    path_window = Window.partitionBy(lit(0)).orderBy("path")
    block_offsets = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    blocks = (
        files.withColumn(
            "running_total", F.sum("tokens").over(cumulative_window(path_window))
        )
        .withColumn("first", explode(block_offsets))
        .select(
            "path",
            "first",
            least(col("tokens") - col("first"), lit(block_tokens)).alias("size"),
            (col("running_total") - col("tokens") + col("first")).alias("block_start"),
        )
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // TOKENS_PER_TASK
    )
    return blocks.repartition(n_partitions, "block_start")


def _split_blocks(
    id_type: np.dtype, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block on ``separator``. A block with n separators yields n + 1 fragments."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        with open_file(block["path"]) as file:
            ids = read_ids(file, id_type, block["first"], block["size"])
        ends = np.append(np.flatnonzero(ids == separator), len(ids)).astype(np.int32)
        starts = np.insert(ends[:-1] + 1, 0, 0)
        fragments = pa.StructArray.from_arrays([starts, ends - starts], ["at", "size"])
        yield pa.record_batch(
            {
                "block_start": pa.array([block["block_start"]], pa.int64()),
                "separators": pa.array([len(ends) - 1], pa.int32()),
                "fragments": pa.ListArray.from_arrays([0, len(ends)], fragments),
            }
        )
