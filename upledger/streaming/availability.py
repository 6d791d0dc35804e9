"""Update the availability report and its out-of-range count as named log files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.numbers import WIDE_INTEGER, sum_or_zero
from upledger.operators import parsing, profiles, quarantine
from upledger.operators.frames import union_by_name
from upledger.operators.profiles import DEFAULT_THRESHOLDS, Thresholds
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.runner import start_foreach_batch_query

STATUS = Table(
    "status",
    f"machine string, total_seconds {WIDE_INTEGER}, active_days bigint, qualified boolean, "
    "first_start bigint, last_end bigint, intervals bigint, calendar map<bigint, bigint>",
    key=("machine",),
)
COUNT = "out_of_range_machines"
OUT_OF_RANGE = Table("out_of_range", f"{COUNT} bigint")
QUARANTINE = Table("quarantine", quarantine.QUARANTINE_SCHEMA)


def start(
    lines: DataFrame, store: Store, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> StreamingQuery:
    """Start a query that updates ``STATUS`` and ``OUT_OF_RANGE`` and quarantines fatal lines.

    All three tables are committed atomically. The count is adjusted for the machines in each
    micro-batch, and later lines can disqualify a machine. Bad lines never fail the stream: those
    whose interval length overflows bigint also go to ``QUARANTINE``, and sums use a wider type.
    """

    def get_deltas(status_df: DataFrame, sign: int) -> DataFrame:
        return status_df.filter(~col("qualified")).select(lit(sign).alias(COUNT))

    def process_batch(batch: Batch, intervals: DataFrame) -> None:
        tagged_df = quarantine.tag_fatal(intervals)
        keys = ("machine", quarantine.QUARANTINE_KEY)
        groups = batch.stage(
            profiles.mergeable_profiles(tagged_df, *keys, sum_type=WIDE_INTEGER)
        )
        batch.append(QUARANTINE, quarantine.quarantined_lines(groups))
        valid_df = quarantine.valid_groups(groups)
        old_df = store.read_keys(STATUS, valid_df)
        new_df = profiles.merge_with_stored(valid_df, old_df, "machine")
        new_df = new_df.withColumn(
            "qualified", thresholds.met(col("total_seconds").cast("double"))
        )
        batch.upsert(STATUS, new_df)
        counts = union_by_name(
            store.read(OUT_OF_RANGE), get_deltas(old_df, -1), get_deltas(new_df, 1)
        )
        batch.replace(OUT_OF_RANGE, counts.agg(sum_or_zero(COUNT).alias(COUNT)))

    return start_foreach_batch_query(
        parsing.flag_length_overflow(parsing.lenient_intervals(lines)),
        store,
        process_batch,
    )


def read(store: Store) -> DataFrame:
    """Return every machine with recorded uptime and whether it currently qualifies for the report.

    ``total_seconds`` is null if the total overflows bigint.
    """
    total = col("total_seconds").try_cast("bigint").alias("total_seconds")
    return store.read(STATUS).select("machine", total, "active_days", "qualified")
