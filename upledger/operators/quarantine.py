"""Quarantine fatal lines in the same pass that aggregates the valid ones.

``tag_fatal`` assigns each fatal line a unique grouping key. An aggregation over
``("machine", QUARANTINE_KEY)`` then contains both results, so the log is read and parsed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

QUARANTINE_KEY = "set_aside"
QUARANTINE_COLUMNS = ("file_name", "reason", "line")
QUARANTINE_SCHEMA = ", ".join(f"{name} string" for name in QUARANTINE_COLUMNS)


def tag_fatal(records: DataFrame) -> DataFrame:
    """Add ``QUARANTINE_KEY``: null for valid lines, unique for each fatal line, even duplicates."""
    row_id = monotonically_increasing_id().alias("place")
    unique_key = struct("file_name", col("fatal").alias("reason"), "line", row_id)
    return records.withColumn(
        QUARANTINE_KEY, when(col("fatal").isNotNull(), unique_key)
    )


def valid_groups(aggregated: DataFrame) -> DataFrame:
    """Return the valid per-machine rows from an aggregation of tagged records."""
    return aggregated.filter(col(QUARANTINE_KEY).isNull()).drop(QUARANTINE_KEY)


def quarantined_lines(aggregated: DataFrame) -> DataFrame:
    """Return the fatal lines from an aggregation of tagged records."""
    quarantined = aggregated.filter(col(QUARANTINE_KEY).isNotNull())
    return quarantined.select(
        *(f"{QUARANTINE_KEY}.{name}" for name in QUARANTINE_COLUMNS)
    )
