"""Incrementally aggregate each machine's total uptime as numeric-id log files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from upledger.functions.numbers import WIDE_INTEGER
from upledger.operators import parsing, profiles, quarantine
from upledger.operators.frames import union_by_name
from upledger.sources.store import Batch, Store, Table
from upledger.streaming.runner import start_foreach_batch_query

TOTALS = Table(
    "totals",
    f"machine bigint, total_seconds {WIDE_INTEGER}, intervals bigint",
    key=("machine",),
)
QUARANTINE = Table("quarantine", quarantine.QUARANTINE_SCHEMA)


def start(lines: DataFrame, store: Store) -> StreamingQuery:
    """Maintain running uptime totals in ``TOTALS``. Invalid lines never fail the stream.

    Lines with fatal parse errors or a duration that overflows bigint go to ``QUARANTINE``. Sums
    use a wider type, so accumulating valid lines cannot overflow them.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        tagged_intervals = quarantine.tag_fatal(batch_df)
        groups = batch.stage(
            profiles.uptime_totals(
                tagged_intervals,
                "machine",
                quarantine.QUARANTINE_KEY,
                sum_type=WIDE_INTEGER,
            )
        )
        batch.append(QUARANTINE, quarantine.quarantined_lines(groups))
        batch_totals = quarantine.valid_groups(groups)
        partial_totals = union_by_name(
            batch_totals, store.read_keys(TOTALS, batch_totals)
        )
        sum_exprs = (F.sum(name).alias(name) for name in TOTALS.values)
        batch.upsert(TOTALS, partial_totals.groupBy("machine").agg(*sum_exprs))

    return start_foreach_batch_query(
        parsing.flag_length_overflow(parsing.strict_intervals(lines)),
        store,
        process_batch,
    )


def read(store: Store) -> DataFrame:
    """Return each machine's total and interval count. Totals that overflow bigint are null."""
    return store.read(TOTALS).withColumn(
        "total_seconds", col("total_seconds").try_cast("bigint")
    )
