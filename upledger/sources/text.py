"""Read text logs and write sharded ``key<TAB>value`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    split,
    struct,
)

from upledger.functions.numbers import as_column
from upledger.operators.ranking import with_running_total
from upledger.sources.scratch import materialize

SEPARATOR = "\t"
BYTE_ORDER_MARK = "\ufeff"


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob pattern into ``file_name`` and ``line`` columns.

    Lines may end in LF, CR or CRLF. Compression is inferred from the file extension, and files
    whose names start with ``_`` or ``.`` are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    return visible_lines(spark.read.text(path))


def visible_lines(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``file_name`` and ``line`` from batch or streaming text, skipping hidden files."""
    name = col("_metadata.file_name")
    df = text_df.filter(~name.startswith("_") & ~name.startswith("."))
    return df.select(
        name.alias("file_name"), make_valid_utf8("value").alias("line"), *extra_cols
    )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read a log into the audit input schema: ``file_name``, ``byte_offset`` and ``line``.

    ``file_name`` is the full path. Offsets refer to the uncompressed file with LF line endings.
    """
    line_bytes = octet_length("line") + 1
    return _with_file_running_total(
        _read_lines_with_metadata(spark, path), line_bytes
    ).select(
        col("path").alias("file_name"),
        (col("running_total") - line_bytes).alias("byte_offset"),
        "line",
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files, without a shuffle."""
    lines.select("line").write.text(path)


def repartition_by_key(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Hash-partition rows for at most ``num_shards`` files, with each key in exactly one."""
    return df.repartition(num_shards, key)


def repartition_and_sort_by_key(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Apply ``repartition_by_key`` and sort each partition by ascending key.

    Numbers sort by value and strings by their UTF-8 bytes.
    """
    return repartition_by_key(df, key, num_shards).sortWithinPartitions(key)


def format_pair(key: str, value: Column | str) -> Column:
    """Format a ``key<TAB>value`` line, without quoting."""
    return concat_ws(
        SEPARATOR, col(key).cast("string"), as_column(value).cast("string")
    )


def write_pairs(df: DataFrame, key: str, value: Column | str, path: str) -> None:
    """Write one ``key<TAB>value`` line per row, with no header. Fails if ``path`` exists."""
    df.select(format_pair(key, value)).write.text(path)


def split_pairs(lines: DataFrame) -> DataFrame:
    """Add ``key`` and ``value`` columns parsed from lines written by ``write_pairs``."""
    parts = split("line", SEPARATOR, 2)
    return lines.withColumns({"key": get(parts, 0), "value": get(parts, 1)})


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_pairs`` into ``key`` and ``value`` columns."""
    return split_pairs(written_lines(spark, path)).select("key", "value")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each output ``line`` with its ``shard`` and 1-based ``line_no`` within that file."""
    return _with_file_running_total(written_lines(spark, path), lit(1)).select(
        "line",
        regexp_extract("file_name", r"^part-(\d+)", 1).cast("int").alias("shard"),
        col("running_total").alias("line_no"),
    )


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by this module like ``text_scan``, but preserve a leading U+FEFF.

    Spark's text reader strips that character as a byte-order mark (BOM). It is restored when the
    file size exceeds the bytes read by exactly the length of a BOM.
    """
    lines = _read_lines_with_metadata(spark, path)
    unread_bytes = F.max("file_size") - F.sum(octet_length("line") + 1)
    stripped_boms = materialize(
        lines.groupBy("path")
        .agg(
            F.min(struct("split", "read_order")).alias("first"),
            unread_bytes.alias("unread"),
        )
        .filter(col("unread") == len(BYTE_ORDER_MARK.encode()))
        .select("first.read_order", lit(BYTE_ORDER_MARK).alias("mark"))
    )
    joined_df = lines.join(stripped_boms, "read_order", "left")
    return joined_df.withColumn("line", concat_ws("", "mark", "line")).drop("mark")


def _read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    return visible_lines(
        spark.read.text(path),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("read_order"),
    )


def _with_file_running_total(lines: DataFrame, weight: Column) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` from the start of each file.

    Large files are read in several splits. Totals are computed within each split and offset by
    the totals of the preceding splits, so no task has to process a whole file.
    """
    return with_running_total(lines, ["path"], col("split"), ["read_order"], weight)
