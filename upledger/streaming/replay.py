"""Replay historical data through a streaming job to backfill its tables or test a change."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.numbers import quotient
from upledger.sources.folders import Folder
from upledger.sources.scratch import create_scratch_folder
from upledger.sources.store import Store
from upledger.streaming.runner import feed_stream, log_stream

StreamJob = Callable[[DataFrame, Store], StreamingQuery]

DEFAULT_NUM_BATCHES = 3


def replay_log(
    lines: DataFrame, job: StreamJob, deliveries: int = DEFAULT_NUM_BATCHES
) -> Store:
    """Replay archived lines as text, keeping each file in one batch; return the job's store."""
    batch_index = pmod(xxhash64("file_name"), lit(deliveries)).alias("delivery")
    return _replay(lines.select("line", batch_index), "text", log_stream, job)


def replay_feed(
    feed: DataFrame, job: StreamJob, deliveries: int = DEFAULT_NUM_BATCHES
) -> Store:
    """Replay a feed in equal ``received_at`` ranges, oldest first; return the job's store."""
    received_s = unix_seconds("received_at")
    min_s, max_s = feed.agg(F.min(received_s), F.max(received_s)).fillna(0).first()
    batch_index = quotient((received_s - min_s) * deliveries, max_s - min_s + 1)
    return _replay(
        feed.withColumn("delivery", batch_index), "parquet", feed_stream, job
    )


def _replay(
    df: DataFrame,
    file_format: str,
    open_stream: Callable[[SparkSession, str], DataFrame],
    job: StreamJob,
) -> Store:
    spark = df.sparkSession
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    staging_dir = root / "waiting"
    input_dir = root / "inbox"
    df.write.partitionBy("delivery").format(file_format).save(staging_dir.path)
    input_dir.create()
    store = Store(spark, (root / "store").path)
    query = job(open_stream(spark, input_dir.path), store)
    try:
        for batch_index in sorted(
            int(name.removeprefix("delivery=")) for name in staging_dir.names()
        ):
            (staging_dir / f"delivery={batch_index}").move_to(
                input_dir / str(batch_index)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    return store
