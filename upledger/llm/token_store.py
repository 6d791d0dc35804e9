"""Store a tokenized corpus as flat token id files with Elias-Fano encoded document boundaries.

A store is a directory of shards covering consecutive ``doc_id`` ranges:

- ``part-N.ids``: the documents' concatenated token ids, as 16- or 32-bit little-endian integers;
- ``part-N.idx``: ``MAGIC``, then two Elias-Fano sequences: the document boundaries, and each
  ``doc_id`` relative to the shard's first. Together they take about two bytes per document;
- ``manifest``: a Parquet table with one row per shard. It is committed last.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from upledger.functions.numbers import sum_or_zero
from upledger.llm.batches import (
    SLICE_BYTES,
    pack_binary_array,
    iter_slices,
    unpack_binary_array,
)
from upledger.llm.columns import sanitize_utf8
from upledger.llm.elias_fano import EliasFano
from upledger.llm.task_files import open_file, publish_file, read_ids
from upledger.llm.tokenizing import TextEncoder
from upledger.llm.word_cache import ID_TYPE, TASK_BYTES
from upledger.operators.ranking import cumulative_window
from upledger.sources.folders import Folder

MAGIC = b"UPLTOK01"

_MANIFEST_COLUMNS = ("shard", "documents", "tokens", "first_doc_id", "id_bytes")
_MANIFEST_SCHEMA = ", ".join(f"{name} bigint" for name in _MANIFEST_COLUMNS)


def write_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    docs_per_shard: int = 100_000,
    bytes_per_shard: int = TASK_BYTES,
) -> None:
    """Tokenize all rows into a new store, in ascending order of ``doc_id``.

    Null ids sort last, and ties are broken by a hash of the text. Null or empty text is stored as
    just the end token. Empty input produces a store with no shards, and an existing ``path`` raises
    an error. Texts are sorted before encoding, so token ids are never shuffled.
    The shard count keeps the average shard within ``docs_per_shard`` documents and
    ``bytes_per_shard`` bytes of text, so long documents do not lead to oversized tasks.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    folder.require_absent()
    folder.create()
    by_documents = ceil(count("*") / docs_per_shard)
    by_bytes = ceil(sum_or_zero(octet_length("text")) / bytes_per_shard)
    n_shards = max(
        spark.sparkContext.defaultParallelism, *docs.agg(by_documents, by_bytes).first()
    )
    rows = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_utf8("text").alias("text"),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    # Include the source partition id so that identical rows can be split across range partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_rows = rows.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_fn = partial(
        _write_shard, folder.qualified(), encoder, encoder.narrowest_type()
    )
    sorted_rows.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def read_store(
    spark: SparkSession, path: str, first: int = 0, stop: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset (``start``).

    ``first`` (inclusive) and ``stop`` (exclusive) select documents by zero-based position in the
    store. Only the selected byte ranges are read from the token id files.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    shard_window = cumulative_window(Window.partitionBy("id_bytes").orderBy("shard"))
    doc_offset = F.sum("documents").over(shard_window) - col("documents")
    splits = manifest.withColumns(
        {
            "tokens_before": F.sum("tokens").over(shard_window) - col("tokens"),
            "first": greatest(lit(first) - doc_offset, lit(0)),
            "stop": least(lit(stop).cast("bigint") - doc_offset, "documents"),
        }
    ).filter("first < stop")
    read_fn = partial(_read_shards, Folder(spark, path).qualified())
    partitioned_splits = splits.repartitionByRange(max(1, splits.count()), "shard")
    return partitioned_splits.mapInArrow(
        read_fn, "doc_id bigint, start bigint, ids binary"
    )


def _write_shard(
    folder: str,
    encoder: TextEncoder,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    encode = encoder.start()
    doc_ids, lengths = [], [[0]]
    with publish_file(f"{_shard_path_prefix(folder, shard_id)}.ids") as file:
        for batch in chain([first_batch], batches):
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            for row_slice in iter_slices(unpack_binary_array(batch["text"])[0]):
                offsets, data = unpack_binary_array(encode(batch["text"][row_slice]))
                lengths.append(np.diff(offsets) // ID_TYPE.itemsize)
                file.write(data.view(ID_TYPE).astype(id_type))
    doc_ids = np.concatenate(doc_ids)
    doc_offsets = np.cumsum(np.concatenate(lengths))
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    with publish_file(f"{_shard_path_prefix(folder, shard_id)}.idx") as file:
        file.write(MAGIC)
        EliasFano.encode(doc_offsets).write(file)
        # A delta that overflows int64 wraps around to the correct uint64 value.
        EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).write(file)
    entry = (
        shard_id,
        len(doc_offsets) - 1,
        doc_offsets[-1],
        first_doc_id,
        id_type.itemsize,
    )
    yield pa.record_batch(
        [pa.array([value], pa.int64()) for value in entry], _MANIFEST_COLUMNS
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            yield from _read_shard(_shard_path_prefix(folder, split["shard"]), split)


def _read_shard(path_prefix: str, split: dict) -> Iterator[pa.RecordBatch]:
    with open_file(f"{path_prefix}.idx") as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path_prefix}.idx is no index of a token store")
        boundaries = EliasFano.read(file)
        id_deltas = EliasFano.read(file)
    first, stop = split["first"], split["stop"]
    doc_offsets = boundaries.select(np.arange(first, stop + 1)).astype(np.int64)
    selected_deltas = id_deltas.select(
        np.arange(first, min(stop, id_deltas.count))
    ).view(np.int64)
    null_doc_ids = pa.nulls(stop - first - len(selected_deltas), pa.int64())
    doc_ids = pa.concat_arrays(
        [pa.array(selected_deltas + split["first_doc_id"]), null_doc_ids]
    )
    with open_file(f"{path_prefix}.ids") as file:
        for row_slice in iter_slices(doc_offsets, SLICE_BYTES // ID_TYPE.itemsize):
            offsets = doc_offsets[row_slice.start : row_slice.stop + 1]
            ids = read_ids(
                file,
                np.dtype(f"<u{split['id_bytes']}"),
                offsets[0],
                offsets[-1] - offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": offsets[:-1] + split["tokens_before"],
                    "ids": pack_binary_array(offsets - offsets[0], ids.astype(ID_TYPE)),
                }
            )


def _shard_path_prefix(folder: str, shard_id: int) -> str:
    return f"{folder}/part-{shard_id:07d}"
