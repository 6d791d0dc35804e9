"""Select the latest accepted correction for each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from upledger.operators.feed import CONTENT_COLUMNS

UPSERT = "upsert"
DELETE = "delete"


def is_accepted() -> Column:
    """Check that ``fix_kind`` is exactly ``upsert`` or ``delete``. Never null."""
    return col("fix_kind").isNotNull() & col("fix_kind").isin(UPSERT, DELETE)


def fix_precedence() -> Column:
    """Return the sort key for a record's fixes: ``issued_at``, then ``fix_id``."""
    return struct("issued_at", "fix_id")


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the accepted fix with the highest precedence for each ``rec``."""
    fix = struct("fix_id", "fix_kind", "issued_at", *CONTENT_COLUMNS)
    latest_fix = max_by(fix, fix_precedence()).alias("fix")
    return (
        fixes.filter(is_accepted())
        .groupBy("rec")
        .agg(latest_fix)
        .select("rec", "fix.*")
    )
