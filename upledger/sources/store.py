"""Transactional Parquet tables that incremental jobs update batch by batch.

Each batch writes its changes to its own folder. They become visible when the next numbered commit
file, which lists the current parts of all tables, is published. An interrupted run therefore
leaves the tables unchanged, and the second of two concurrent writers fails because its commit
number already exists.

Only the latest commit is read, and small parts are compacted as they accumulate, so the number of
files a batch opens does not grow with the number of earlier batches.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from upledger.operators.frames import union_by_name
from upledger.sources.folders import Folder, WorkFolder

# Change sets are compacted once they reach the minimum count and are as large as the base data, so
# the rewrite costs no more than the changes did. At the maximum count they are always compacted.
MIN_CHANGE_SETS = 8
MAX_CHANGE_SETS = 256
# Appended parts are compacted at this count. Compacted parts over the size limit are not rewritten.
MAX_APPENDED_PARTS = 8
FINAL_PART_BYTES = 16 * 2**30
# Maximum number of values to collect for predicate pushdown.
MAX_PUSHED_VALUES = 1000

# Part kinds: one batch's appended rows, compacted appends, a keyed change set, or a full snapshot.
_ADDED = "added"
_MERGED = "merged"
_CHANGED = "changed"
_WHOLE = "whole"
_BOUNDS_FILE = "_bounds.json"
# Partition folders of a split change set: inserts of new keys, and updates or deletes.
_INSERTS = "_inserted=true"
_REVISIONS = "_inserted=false"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``key`` lists the non-null primary key columns. Rows with the same value in the non-null
    ``cluster_by`` column are co-located, so reads that filter on it can skip other files and row
    groups. Rows are sorted on write to achieve this, unless ``arrive_clustered`` is set.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    arrive_clustered: bool = False

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def needs_sorting(self) -> bool:
        return self.cluster_by is not None and not self.arrive_clustered


class _Part(NamedTuple):
    """A folder of Parquet files, range-partitioned on ``cluster_by`` if ``ranged`` is set.

    A ``split`` change set stores its inserts separately, so they can be read like base rows.
    """

    path: str
    kind: str
    size: int
    ranged: bool
    split: bool = False


@dataclass
class _Commit:
    """The store's state after ``batches`` commits. ``notes`` holds metadata about job inputs."""

    batches: int = 0
    notes: dict = field(default_factory=dict)
    tables: dict[str, list] = field(default_factory=dict)

    def parts(self, table: Table) -> tuple[list[_Part], list[_Part]]:
        """Return a table's base parts and the change sets to apply to them, each oldest first."""
        parts = [_Part(*part) for part in self.tables.get(table.name, [])]
        base_parts = [part for part in parts if part.kind != _CHANGED]
        return base_parts, parts[len(base_parts) :]


class Store:
    """A folder of tables whose changes are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/commits")
        self._known = _Commit()
        self._bounds: dict[str, list] = {}

    def batch_count(self) -> int:
        return self._last_commit().batches

    def notes(self) -> dict:
        """Return a copy of the metadata recorded by committed batches."""
        return deepcopy(self._last_commit().notes)

    def apply(self, write_batch: Callable[["Batch"], object]) -> None:
        """Run ``write_batch`` and atomically commit its writes and notes, if there are any.

        Raises ``FileExistsError`` if a concurrent writer has committed first.
        """
        last_commit = self._last_commit()
        next_commit = deepcopy(last_commit)
        folder = WorkFolder(Folder(self.spark, self.path), "batch")
        batch = Batch(self, folder, next_commit)
        try:
            write_batch(batch)
        except BaseException:
            folder.discard()
            raise
        if next_commit == last_commit:
            folder.discard()
            return
        for staging_folder in batch.staged:
            staging_folder.discard()
        next_commit.batches += 1
        self._commits.publish(
            _commit_name(next_commit.batches), json.dumps(asdict(next_commit))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. Only keyed change sets are aggregated."""
        base_parts, change_sets = self._last_commit().parts(table)
        return self._current(table, self._paths(base_parts), change_sets)

    def read_keys(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Read the rows that match ``lookup_df`` on whichever key columns it contains."""
        base_parts, change_sets = self._last_commit().parts(table)
        join_keys = [column for column in table.key if column in lookup_df.columns]
        versions = self._versions(table, self._paths(base_parts + change_sets))
        return _latest(table, versions.join(lookup_df, join_keys, "left_semi"))

    def read_clusters(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose ``cluster_by`` value occurs in ``lookup_df``.

        A short list of values is used to prune files and is pushed down to the scan. For a long
        list only the min and max are used this way, and a semi join does the remaining filtering.
        """
        base_parts, change_sets = self._last_commit().parts(table)
        if not base_parts:
            return self.read(table)
        distinct_df = lookup_df.select(table.cluster_by).distinct()
        values = sorted(row[0] for row in distinct_df.take(MAX_PUSHED_VALUES + 1))
        if len(values) > MAX_PUSHED_VALUES:
            lower, upper = lookup_df.agg(
                F.min(table.cluster_by), F.max(table.cluster_by)
            ).first()
            files = self._paths(
                base_parts, lambda low, high: low <= upper and lower <= high
            )
            df = self._current(table, files, change_sets)
            in_range_df = df.filter(col(table.cluster_by).between(lower, upper))
            return in_range_df.join(distinct_df, table.cluster_by, "left_semi")
        files = self._paths(
            base_parts,
            lambda low, high: bisect_left(values, low) < bisect_right(values, high),
        )
        return self._current(table, files, change_sets).filter(
            _is_in(table.cluster_by, values)
        )

    def _current(
        self, table: Table, base_paths: list[str], change_sets: list[_Part]
    ) -> DataFrame:
        if not change_sets:
            return _scan(self.spark, table.schema, base_paths)
        paths = self._paths(change_sets)
        insert_paths = [path for path in paths if path.endswith(_INSERTS)]
        base_df = self._versions(table, base_paths + insert_paths)
        changes = self._versions(
            table, [path for path in paths if path not in insert_paths]
        )
        join_conditions = [changes[column] == base_df[column] for column in table.key]
        if insert_paths:
            # A deleted key can be reinserted, so only later changes supersede a row.
            join_conditions.append(
                changes["_batch"] > coalesce(base_df["_batch"], lit(-1))
            )
        unchanged_df = base_df.join(changes, join_conditions, "left_anti").select(
            *table.columns
        )
        return union_by_name(_latest(table, changes), unchanged_df)

    def _versions(self, table: Table, paths: list[str]) -> DataFrame:
        return _scan(self.spark, f"{table.schema}, _batch int, _deleted boolean", paths)

    def _paths(
        self, parts: list[_Part], predicate: Callable[..., bool] | None = None
    ) -> list[str]:
        """Return paths to scan, pruning files of ranged parts whose bounds fail ``predicate``."""
        paths = []
        for part in parts:
            path = f"{self.path}/{part.path}"
            if not (predicate and part.ranged):
                paths += (
                    [f"{path}/{_INSERTS}", f"{path}/{_REVISIONS}"]
                    if part.split
                    else [path]
                )
                continue
            if path not in self._bounds:
                self._bounds[path] = json.loads(
                    Folder(self.spark, path).read_text(_BOUNDS_FILE)
                )
            paths += [
                f"{path}/{name}"
                for name, *bounds in self._bounds[path]
                if predicate(*bounds)
            ]
        return paths

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search. Gapless numbering avoids a folder listing."""

        def is_missing(version: int) -> bool:
            return not (self._commits / _commit_name(version)).exists()

        cached_version, step = self._known.batches, 1
        while not is_missing(cached_version + step):
            step *= 2
        if num_new := bisect_left(
            range(cached_version + 1, cached_version + step), True, key=is_missing
        ):
            commit_json = self._commits.read_text(
                _commit_name(cached_version + num_new)
            )
            self._known = _Commit(**json.loads(commit_json))
        return self._known


class Batch:
    """One batch's writes, at most one per table. They are invisible to readers until committed.

    Changes to ``notes`` must be JSON-serializable and are committed with the writes.
    """

    def __init__(self, store: Store, folder: WorkFolder, commit: _Commit):
        self.notes = commit.notes
        self.staged: list[WorkFolder] = []
        self._store = store
        self._folder = folder
        self._commit = commit

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse. The staged files are deleted when the batch ends."""
        self.staged.append(WorkFolder(self._folder, "staged"))
        path = f"{self.staged[-1].path}/rows"
        df.write.parquet(path)
        return _scan(self._store.spark, df.schema, [path])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to an append-only table and return the written rows."""
        self._merge_appended(table)
        return self._write(table, _ADDED, df.select(*table.columns))

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Append and return the rows whose key is not already in the table.

        ``df`` must have unique keys, and the key must determine the ``cluster_by`` value.
        """
        existing_df = self._store.read_clusters(table, df)
        return self.append(table, df.join(existing_df, list(table.key), "left_anti"))

    def replace(self, table: Table, df: DataFrame, ranged: bool = False) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._commit.tables[table.name] = []
        return self._write(table, _WHOLE, df.select(*table.columns), ranged)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        self._change(table, df.select(*table.columns, lit(False).alias("_deleted")))

    def exchange(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences.

        ``old_df`` must contain every stored row whose key occurs in ``new_df``.
        """
        before, after = (
            df.select(*table.key, struct(*table.values).alias(name))
            for df, name in ((old_df, "old"), (new_df, "new"))
        )
        flags = [col("new").isNull().alias("_deleted")]
        if table.needs_sorting:
            # Writing inserts to their own partition requires a sort, which this table needs anyway.
            flags.append(col("old").isNull().alias("_inserted"))
        changes = (
            before.join(after, list(table.key), "full")
            .filter(~col("old").eqNullSafe(col("new")))
            .select(*table.key, "new.*", *flags)
        )
        self._change(table, changes)

    def _change(self, table: Table, changes: DataFrame) -> None:
        base_parts, change_sets = self._commit.parts(table)
        should_compact = len(change_sets) >= MIN_CHANGE_SETS and _size(
            change_sets
        ) >= _size(base_parts)
        upserts = changes.filter(~col("_deleted"))
        if not base_parts:
            # Skipping the union avoids re-sorting rows that are already in cluster order.
            self.replace(table, upserts)
        elif not should_compact and len(change_sets) < MAX_CHANGE_SETS:
            self._write(table, _CHANGED, changes)
        else:
            unchanged_df = self._store.read(table).join(
                changes, list(table.key), "left_anti"
            )
            self.replace(table, union_by_name(unchanged_df, upserts), ranged=True)

    def _merge_appended(self, table: Table) -> None:
        """Compact appended parts once enough have accumulated.

        Older parts are included only while they are no larger than the data being compacted,
        which limits write amplification.
        """
        parts, _ = self._commit.parts(table)
        start = sum(part.kind != _ADDED for part in parts)
        if len(parts) - start < MAX_APPENDED_PARTS:
            return
        while start and parts[start - 1].size <= min(
            _size(parts[start:]), FINAL_PART_BYTES
        ):
            start -= 1
        df = _scan(self._store.spark, table.schema, self._store._paths(parts[start:]))
        self._commit.tables[table.name] = parts[:start]
        self._write(table, _MERGED, df, ranged=True)

    def _write(
        self, table: Table, kind: str, df: DataFrame, ranged: bool = False
    ) -> DataFrame:
        ranged = ranged and table.cluster_by is not None
        if ranged:
            # Salt with a hash so that a skewed value can span several files.
            salt = xxhash64(*(table.key or table.columns))
            df = df.repartitionByRange(table.cluster_by, salt)
        partition_cols = ["_inserted"] if "_inserted" in df.columns else []
        if ranged or table.needs_sorting:
            df = df.sortWithinPartitions(*partition_cols, table.cluster_by)
        if kind == _CHANGED:
            df = df.withColumn("_batch", lit(self._commit.batches))
        name = f"{table.name}.{kind}"
        folder = self._folder / name
        df.write.partitionBy(partition_cols).parquet(folder.path)
        if partition_cols:
            # Readers expect both partition folders, but Spark only creates non-empty ones.
            (folder / _INSERTS).create()
            (folder / _REVISIONS).create()
        written_df = _scan(self._store.spark, table.schema, [folder.path])
        if ranged:
            by_file = written_df.groupBy("_metadata.file_name")
            bounds = by_file.agg(
                F.min(table.cluster_by), F.max(table.cluster_by)
            ).collect()
            folder.publish(_BOUNDS_FILE, json.dumps(bounds))
        part = _Part(
            f"{self._folder.name}/{name}",
            kind,
            folder.size(),
            ranged,
            bool(partition_cols),
        )
        self._commit.tables.setdefault(table.name, []).append(part)
        return written_df


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _size(parts: Sequence[_Part]) -> int:
    return sum(part.size for part in parts)


def _scan(spark: SparkSession, schema: str | StructType, paths: list[str]) -> DataFrame:
    if not paths:
        # limit(0) lets the optimizer eliminate joins with this DataFrame.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def _latest(table: Table, versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, unless that version is a delete.

    Base rows have no batch number and are treated as the oldest version.
    """
    latest_row = max_by(struct(*table.values, "_deleted"), coalesce("_batch", lit(-1)))
    df = (
        versions.groupBy(*table.key)
        .agg(latest_row.alias("row"))
        .select(*table.key, "row.*")
    )
    return df.filter("_deleted IS NOT TRUE").select(*table.columns)


def _is_in(column: str, values: list) -> Column:
    if values and all(isinstance(value, int) for value in values):
        # A SQL expression takes one JVM call, whereas ``isin`` makes several per value.
        return expr(f"{column} IN ({', '.join(map(str, values))})")
    return col(column).isin(values)
