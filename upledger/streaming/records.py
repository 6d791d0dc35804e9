"""Deduplicate live feed records across micro-batches, however late the duplicates arrive."""

from pyspark.sql import DataFrame

from upledger.functions.clock import utc_day
from upledger.sources.store import Batch, Table

SPAN_SCHEMA = (
    "rec bigint, machine_id bigint, start_s bigint, end_s bigint, received_at timestamp"
)
SEEN_RECORDS = Table(
    "records",
    f"{SPAN_SCHEMA}, received_day bigint",
    key=("rec",),
    cluster_by="received_day",
)


def store_new_records(batch: Batch, spans: DataFrame) -> DataFrame:
    """Store and return the records not seen in an earlier batch.

    Duplicates share their ``received_at``, so only stored records from the same days are read.
    """
    records = spans.withColumn("received_day", utc_day("received_at"))
    return batch.append_new(
        SEEN_RECORDS, records.select(*SEEN_RECORDS.columns).distinct()
    )
