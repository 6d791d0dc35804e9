"""Input tables, each stored as a Parquet file or folder under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_name string, byte_offset bigint, line string"
FEED_SCHEMA = (
    "rec bigint, machine_id bigint, event_type string, start_s double, end_s double, "
    "received_at timestamp"
)
FIXES_SCHEMA = (
    "fix_id bigint, rec bigint, fix_kind string, machine_id bigint, event_type string, "
    "start_s double, end_s double, issued_at timestamp"
)
MACHINES_SCHEMA = (
    "machine_id bigint, machine_name string, site_id bigint, room_id bigint, kind string, "
    "cores int, registered_at timestamp, replaces_id bigint"
)
MAINTENANCE_SCHEMA = (
    "window_id bigint, room_id bigint, start_s bigint, end_s bigint, note string"
)
SITES_SCHEMA = "site_id bigint, site_name string, area string, utc_offset_min int, target_ratio double"


class Tables:
    """The input tables in a data directory. Schemas are explicit, so loading one reads no data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @property
    def id_lines(self) -> DataFrame:
        """The archived text log that identifies machines by numeric ID, one row per line."""
        return self._read("id_trace_lines", LINES_SCHEMA)

    @property
    def named_lines(self) -> DataFrame:
        """The archived text log that identifies machines by name, one row per line."""
        return self._read("named_trace_lines", LINES_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """The typed feed of up and down intervals. Rows with the same ``rec`` are duplicates."""
        return self._read("machine_intervals", FEED_SCHEMA)

    @property
    def fixes(self) -> DataFrame:
        """Corrections to previously received feed records."""
        return self._read("interval_fixes", FIXES_SCHEMA)

    @property
    def machines(self) -> DataFrame:
        """The machine inventory, one row per machine ID."""
        return self._read("machines", MACHINES_SCHEMA)

    @property
    def maintenance(self) -> DataFrame:
        """Planned maintenance windows by room."""
        return self._read("maintenance_windows", MAINTENANCE_SCHEMA)

    @property
    def sites(self) -> DataFrame:
        """The sites, with their UTC offsets and availability targets."""
        return self._read("sites", SITES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._data_dir}/{name}.parquet"
        )
