"""SparkSession factories for the CLI and for local mode.

Results do not depend on these settings: the library returns the same rows in any time zone and
with any number of partitions.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def cluster_session(app_name: str) -> SparkSession:
    """Return a session that leaves master, memory and partition counts to ``spark-submit``."""
    return _builder(app_name).getOrCreate()


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session that parallelizes even small inputs across all ``cores``."""
    defaults = {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    builder = _builder("upledger").master(f"local[{cores}]")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()


def _builder(app_name: str) -> SparkSession.Builder:
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
