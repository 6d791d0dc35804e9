"""Read file streams and apply each micro-batch to a store exactly once.

Records can arrive months late and must not be dropped, so these jobs do not set a watermark. State
is kept in stored tables instead of Spark's state store, and each batch reads back only the
affected days or machines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from upledger.sources.store import Batch, Store
from upledger.sources.tables import FEED_SCHEMA
from upledger.sources.text import visible_lines

LAST_MICRO_BATCH_KEY = "micro_batch"


def log_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files in ``inbox`` and its subdirectories."""
    return visible_lines(_create_stream_reader(spark, files_per_batch).text(inbox))


def feed_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed rows from Parquet files in ``inbox`` and its subdirectories."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(FEED_SCHEMA).parquet(inbox)
    )


def start_foreach_batch_query(
    stream: DataFrame, store: Store, process_batch: Callable[[Batch, DataFrame], None]
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for every micro-batch.

    The checkpoint is kept in the store. On restart, Spark retries the unfinished micro-batch
    with the same batch ID, and it is skipped if it was already applied.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def process_if_new(batch: Batch) -> None:
            if batch_id > batch.notes.get(LAST_MICRO_BATCH_KEY, -1):
                batch.notes[LAST_MICRO_BATCH_KEY] = batch_id
                process_batch(batch, batch_df)

        store.apply(process_if_new)

    writer = stream.writeStream.option("checkpointLocation", f"{store.path}/checkpoint")
    return writer.foreachBatch(write_batch).start()


def process_available_and_stop(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores a file whose modification time is a week behind the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
