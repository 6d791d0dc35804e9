"""Load a named log into a typed table and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from upledger.functions.clock import epoch_day
from upledger.operators import parsing
from upledger.sources.store import Batch, Store, Table

INTERVALS = Table(
    "intervals",
    "file_name string, byte_offset bigint, rec string, machine string, event_type string, "
    "start_s double, end_s double, start_day bigint",
    key=("file_name", "byte_offset"),
    cluster_by="file_name",
    arrive_clustered=True,
)
QUARANTINE = Table(
    "quarantine",
    "file_name string, byte_offset bigint, reason string, line string",
    key=("file_name", "byte_offset"),
    cluster_by="file_name",
    arrive_clustered=True,
)


def load_lines(store: Store, lines: DataFrame) -> None:
    """Load records of every type, skip short lines and comments, and quarantine malformed lines.

    Lines are keyed by file name and byte offset. Reloading a file appends only its new lines, and
    reads only that file's stored rows to identify them. The log is parsed once.
    """
    records = parsing.drop_comments(
        parsing.drop_short_records(parsing.parse_space_runs(lines))
    )
    validated = parsing.parse_times_checked(records).drop("start_raw", "end_raw")
    fatal_line = when(col("fatal").isNotNull(), col("line"))

    def load(batch: Batch) -> None:
        parsed = batch.stage(validated.withColumn("line", fatal_line))
        valid_records = parsing.drop_fatal(parsed)
        batch.append_new(
            INTERVALS, valid_records.withColumn("start_day", epoch_day("start_s"))
        )
        batch.append_new(QUARANTINE, parsing.filter_fatal(parsed))

    store.apply(load)
