"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results survive executor loss and are deleted when the application exits.
"""

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from upledger.sources.folders import Folder, WorkFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    return _new_folder(spark, purpose).path


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the caller's ``work_dir`` for persistent output, or a new scratch folder if unset."""
    return work_dir or create_scratch_folder(spark, "work")


def next_run_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the first unused output path (``run-1``, ``run-2``, ...) in the work folder."""
    root = Folder(spark, resolve_work_folder(spark, work_dir))
    existing = set(root.names())
    return (
        root / next(name for n in count(1) if (name := f"run-{n}") not in existing)
    ).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch storage and reading them back.

    This truncates the lineage of iterative jobs, and gives the optimizer accurate size statistics
    for a result that several downstream steps read.
    """
    spark = rows.sparkSession
    return write_table(rows, f"{create_scratch_folder(spark, 'step')}/rows")


class IterationCheckpoints:
    """Checkpoints for an iterative job. Only the latest is retained."""

    def __init__(self) -> None:
        self._latest: WorkFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, invalidating its DataFrame."""
        folder = _new_folder(rows.sparkSession, "pass")
        checkpoint = write_table(rows, f"{folder.path}/rows")
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return checkpoint


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    folder = WorkFolder(Folder(spark, _shared_root(spark)), purpose)
    folder.discard_at_exit()
    return folder


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="upledger-"))
    return sc.getCheckpointDir()
