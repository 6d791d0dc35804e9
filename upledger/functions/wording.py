"""Text format of the availability report. Downstream consumers parse it, so it must not change."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, format_string, regexp_extract

# The published format: the per-machine entry template, its fields, and the footer message.
REPORT_ENTRY_FORMAT = "%s | Tempo medio: %s horas/dia | Dias ativos: %s | Tempo de inicio: %s | Tempo de fim: %s"
REPORT_ENTRY_FIELDS = {
    "machine": "string",
    "avg_hours": "double",
    "active_days": "bigint",
    "first_start": "bigint",
    "last_end": "bigint",
}
OUT_OF_RANGE_MESSAGE = "Maquinas fora do intervalo: %s"


def format_report_entry() -> Column:
    """Format a report row as text. The hours round-trip to the same double."""
    return format_string(REPORT_ENTRY_FORMAT, *REPORT_ENTRY_FIELDS)


def parse_report_entry(entry: Column | str) -> list[Column]:
    """Parse an entry into typed fields; the inverse of ``format_report_entry``."""
    pattern = r"(\S+)".join(re.escape(text) for text in REPORT_ENTRY_FORMAT.split("%s"))
    return [
        regexp_extract(entry, pattern, group).cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(REPORT_ENTRY_FIELDS.items(), start=1)
    ]


def format_interval() -> Column:
    """Format a record's raw time tokens as ``start:end``, without validation."""
    return concat_ws(":", "start_raw", "end_raw")
