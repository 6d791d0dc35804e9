"""DataFrame union, join and partitioning helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

SALT_BUCKETS = 16

_PARTITION_COUNT_UPPER_BOUND = 2**30


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Use this instead of ``union``. Spark 4.1 can assume that a union of co-partitioned inputs keeps
    their partitioning but then only concatenate them, so a downstream aggregate or join sees a key
    in two partitions and returns incorrect results. The ``coalesce`` merges no partitions and
    moves no data; it only makes the planner discard that output partitioning.
    """
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a many-to-one join without sending a hot key to a single task.

    A lookup table within the session's broadcast threshold is broadcast. A larger one is
    replicated ``SALT_BUCKETS`` times, and ``df`` is salted by partition id, which spreads even
    exact duplicates. Adaptive query execution splits any partitions that are still too large.
    ``how`` must be ``inner`` or one of the left join types.
    """
    if _within_broadcast_threshold(lookup_df):
        return df.join(lookup_df, list(keys), how)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def coalesce_by_size(
    df: DataFrame, task_bytes: int, min_partitions: int = 1
) -> DataFrame:
    """Coalesce partitions, without a shuffle, so that each task reads about ``task_bytes``."""
    num_partitions = max(min_partitions, -(-_estimated_bytes(df) // task_bytes))
    return df.coalesce(min(num_partitions, _PARTITION_COUNT_UPPER_BOUND))


def _within_broadcast_threshold(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (very large if unknown) without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
