"""Tests for the table store and its batch jobs: reruns, crashes and out-of-order batches."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_seconds

from tests import fleets
from tests.compare import assert_matches_sql, collect_sorted_rows
from upledger.functions.clock import DAY
from upledger.jobs import corrections, daily_summary, ingest, monthly_profiles
from upledger.plans import loads
from upledger.plans.catalog import QUERIES, get_reference_sql
from upledger.sources import store as store_module
from upledger.sources.folders import Folder
from upledger.sources.store import Store, Table
from upledger.sources.tables import Tables

PAIRS = Table("pairs", "id bigint, label string", key=("id",), cluster_by="id")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def create_pairs_df(spark, *rows):
    return spark.createDataFrame(list(rows), PAIRS.schema)


def test_changes_and_deletes_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MIN_CHANGE_SETS", 2)
    versions = [
        [(1, "a"), (2, "b")],
        [(1, "a"), (3, None)],
        [(2, "back"), (3, None)],
        [(3, "c")],
        [(1, "again"), (3, "c")],
    ]
    for version, rows in enumerate(versions):
        new_df = create_pairs_df(spark, *rows)
        store.apply(lambda batch: batch.exchange(PAIRS, store.read(PAIRS), new_df))
        assert collect_sorted_rows(Store(spark, store.path).read(PAIRS)) == rows
    assert len(list(Path(store.path).glob("*/pairs.whole"))) == 2
    assert Store(spark, store.path).batch_count() == 5


def test_inserts_and_upserts_for_same_key_apply_in_order(spark, store):
    def replace_rows(*rows):
        store.apply(
            lambda batch: batch.exchange(
                PAIRS, store.read(PAIRS), create_pairs_df(spark, *rows)
            )
        )

    def assert_stored_rows(*rows):
        reader = Store(spark, store.path)
        keys_df = spark.range(9)
        assert collect_sorted_rows(reader.read(PAIRS)) == list(rows)
        assert collect_sorted_rows(reader.read_keys(PAIRS, keys_df)) == list(rows)
        assert collect_sorted_rows(reader.read_clusters(PAIRS, keys_df)) == list(rows)

    replace_rows((1, "a"))
    store.apply(lambda batch: batch.upsert(PAIRS, create_pairs_df(spark, (2, "b"))))
    # The store must remain readable when its part metadata has no split flag.
    commit_file = max(Path(store.path).glob("commits/*.json"))
    commit = json.loads(commit_file.read_text())
    commit["tables"]["pairs"] = [part[:4] for part in commit["tables"]["pairs"]]
    commit["batches"] = 3
    Folder(spark, str(commit_file.parent)).publish(
        "0000000003.json", json.dumps(commit)
    )
    replace_rows((3, "c"))
    replace_rows((1, "back"), (2, None), (3, "c"))
    assert_stored_rows((1, "back"), (2, None), (3, "c"))
    store.apply(
        lambda batch: batch.upsert(PAIRS, create_pairs_df(spark, (2, "new"), (3, None)))
    )
    assert_stored_rows((1, "back"), (2, "new"), (3, None))


def test_failed_batch_rolls_back_and_can_be_retried(spark, store):
    def write_then_crash(batch):
        batch.upsert(PAIRS, create_pairs_df(spark, (1, "lost")))
        batch.notes["lost"] = True
        stop()

    with pytest.raises(SimulatedCrash):
        store.apply(write_then_crash)
    assert not list(Path(store.path).iterdir())
    store.apply(lambda batch: batch.upsert(PAIRS, create_pairs_df(spark, (1, "kept"))))
    store.apply(lambda batch: None)
    assert collect_sorted_rows(store.read(PAIRS)) == [(1, "kept")]
    assert (store.batch_count(), store.notes()) == (1, {})


def test_second_concurrent_commit_fails(spark, store):
    def write_with_concurrent_commit(batch):
        batch.append(PAIRS, create_pairs_df(spark, (1, "slow")))
        Store(spark, store.path).apply(
            lambda other: other.append(PAIRS, create_pairs_df(spark, (1, "fast")))
        )

    with pytest.raises(FileExistsError):
        store.apply(write_with_concurrent_commit)
    assert collect_sorted_rows(store.read(PAIRS)) == [(1, "fast")]


def test_input_file_count_does_not_grow_with_batch_count(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_PARTS", 3)
    monkeypatch.setattr(Folder, "names", stop)
    file_counts = []
    for day in range(20):
        batch_df = spark.range(max(day - 1, 0), day + 1, numPartitions=1).selectExpr(
            "id", "'x' label"
        )
        file_counts.append(len(store.read_clusters(PAIRS, batch_df).inputFiles()))
        store.apply(lambda batch: batch.append_new(PAIRS, batch_df))
    assert max(file_counts) <= 4 and len(store.read(PAIRS).inputFiles()) <= 6
    assert sorted(collect_sorted_rows(store.read(PAIRS))) == [
        (day, "x") for day in range(20)
    ]
    assert collect_sorted_rows(
        Store(spark, store.path).read_clusters(PAIRS, spark.range(2, 3))
    ) == [(2, "x")]


@pytest.mark.parametrize("pushed_values", [1, 1000])
def test_append_new_with_few_and_many_cluster_values(
    spark, store, monkeypatch, pushed_values
):
    monkeypatch.setattr(store_module, "MAX_PUSHED_VALUES", pushed_values)
    store.apply(
        lambda batch: batch.append_new(
            PAIRS, create_pairs_df(spark, (1, "a"), (2, "a"))
        )
    )
    store.apply(
        lambda batch: batch.append_new(
            PAIRS, create_pairs_df(spark, (2, "b"), (3, "b"))
        )
    )
    assert collect_sorted_rows(store.read(PAIRS)) == [(1, "a"), (2, "a"), (3, "b")]


def test_ingest_processes_each_line_exactly_once(spark, store, odd_dir, monkeypatch):
    lines_df = Tables(spark, odd_dir).named_lines
    ingest.load_lines(
        store, lines_df.filter("byte_offset < 300 AND file_name != 'b.log'")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", stop)
        ingest.load_lines(store, lines_df)
    ingest.load_lines(store, lines_df)
    ingest.load_lines(store, lines_df)

    assert_matches_sql(store.read(ingest.INTERVALS), odd_dir, loads.TRACE_INGEST_SQL)
    quarantined_rows = store.read(ingest.QUARANTINE).collect()
    assert {row.reason for row in quarantined_rows} == {"indented", "bad_time"}
    skipped_count = sum(
        row.line.startswith("#") or len(f"x{row.line}".encode().split()) < 5
        for row in lines_df.collect()
    )
    assert (
        store.read(ingest.INTERVALS).count() + len(quarantined_rows) + skipped_count
        == lines_df.count()
    )


def test_profiles_resume_from_first_uncommitted_month(spark, store, monkeypatch):
    feed_df = fleets.feed(
        spark,
        [
            (1, 0, 10),
            (1, 20, 25, "1", 30 * DAY),
            (1, 70 * DAY, 70 * DAY + 1),
            (2, 30 * DAY, 30 * DAY + 7),
        ],
    )
    original_publish = Folder.publish

    def crash_on_march_commit(folder, name, text):
        (stop if "2023-03-01" in text else original_publish)(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", crash_on_march_commit)
        monthly_profiles.load_months(store, feed_df)
    assert list(store.notes()) == ["2023-01-01", "2023-02-01"]

    monthly_profiles.load_months(store, feed_df.filter("rec = 2"))
    monthly_profiles.load_months(store, feed_df)
    t0 = fleets.T0
    assert collect_sorted_rows(monthly_profiles.read_profiles(store)) == [
        (1, 16, 2, t0, t0 + 70 * DAY + 1, False, date(2023, 3, 1)),
        (2, 7, 1, t0 + 30 * DAY, t0 + 30 * DAY + 7, False, date(2023, 2, 1)),
    ]


def test_months_can_be_loaded_out_of_order(spark, store):
    monthly_profiles.load_months(
        store, fleets.feed(spark, [(1, 30 * DAY, 30 * DAY + 7)])
    )
    monthly_profiles.load_months(store, fleets.feed(spark, [(1, 0, 10)]))
    profile_df = monthly_profiles.read_profiles(store).select(
        "total_seconds", "last_batch"
    )
    assert collect_sorted_rows(profile_df) == [(17, date(2023, 2, 1))]


def test_merge_fixes_is_idempotent_and_order_independent(
    spark, store, odd_dir, monkeypatch
):
    tables = Tables(spark, odd_dir)
    corrections.load_records(store, tables.feed)
    original_count = corrections.read_records(store).count()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", stop)
        corrections.merge_fixes(store, tables.fixes)
    assert (
        corrections.read_records(store).filter("origin = 'original'").count()
        == original_count
    )

    is_recent = unix_seconds("issued_at") > fleets.T0 + DAY
    corrections.merge_fixes(store, tables.fixes.filter(is_recent))
    corrections.merge_fixes(store, tables.fixes.filter("fix_id < 70"))
    corrections.merge_fixes(store, tables.fixes.filter(~is_recent))
    assert_matches_sql(
        corrections.read_records(store), odd_dir, loads.CORRECTED_INTERVALS_SQL
    )
    invalid_fix_ids = {
        f.fix_id
        for f in tables.fixes.collect()
        if f.fix_kind not in ("upsert", "delete")
    }
    rejected_rows = store.read(corrections.REJECTED_FIXES).collect()
    assert sorted(row.fix_id for row in rejected_rows) == sorted(invalid_fix_ids)


def test_backfill_writes_only_affected_days(spark, store):
    first_df = fleets.feed(spark, [(1, 0, 10), (1, DAY, DAY + 10)])
    second_df = fleets.feed(
        spark, [(1, DAY, DAY + 5), (2, DAY, DAY + 1), (2, 2 * DAY, 2 * DAY + 3)]
    )
    daily_summary.load_batch(store, "first", first_df)
    daily_summary.load_batch(store, "second", second_df)
    daily_summary.load_batch(store, "second", second_df)

    day = fleets.T0 // DAY
    assert collect_sorted_rows(daily_summary.read_summary(store)) == [
        (day, 1, 1, 10, 0, "kept"),
        (day + 1, 3, 2, 16, 2, "rewritten"),
        (day + 2, 1, 1, 3, 1, "new"),
    ]
    rewritten_df = spark.read.parquet(f"{store.path}/*/summary.changed").select(
        "day_no"
    )
    assert collect_sorted_rows(rewritten_df) == [(day + 1,), (day + 2,)]


@pytest.mark.parametrize(
    "name", ["incremental_profiles", "late_day_backfill", "corrected_intervals"]
)
def test_incremental_rerun_matches_full_recompute(spark, tmp_path_factory, name):
    late_arrival = 500 * DAY
    initial_rows = [
        fleets.make_feed_row(1, 1, 0, 10),
        fleets.make_feed_row(2, 1, 40 * DAY, 40 * DAY + 5),
        fleets.make_feed_row(3, 3, 0, 7, received=late_arrival),
    ]
    new_rows = [
        fleets.make_feed_row(4, 1, DAY, DAY + 100),
        fleets.make_feed_row(5, 2, 20, 30),
        fleets.make_feed_row(6, 3, 0, 9, received=late_arrival + 1),
        fleets.make_feed_row(2**40, 1, 3 * DAY, 3 * DAY + 1, received=late_arrival + 2),
    ]
    fixes = [
        (1, 4, "upsert", 9, "1", 1.0, 2.0, fleets.utc_datetime(fleets.T0)),
        (2, 5, "delete", None, None, None, None, fleets.utc_datetime(fleets.T0)),
    ]
    query = QUERIES[name]
    work_dir = str(tmp_path_factory.mktemp("work"))
    for feed_rows in (initial_rows, initial_rows + new_rows, initial_rows + new_rows):
        folder = tmp_path_factory.mktemp("data")
        data_dir = fleets.write_tables(
            folder, machine_intervals=feed_rows, interval_fixes=fixes
        )
        assert_matches_sql(
            query(spark, data_dir, work_dir), data_dir, get_reference_sql(query)
        )


def test_reload_with_missing_rows_is_rejected(spark, tmp_path):
    feed_df = fleets.feed(spark, [(1, 0, 10), (1, 20, 30)])
    profile_store, summary_store = (
        Store(spark, str(tmp_path / name)) for name in ("profiles", "summary")
    )
    monthly_profiles.load_months(profile_store, feed_df)
    daily_summary.load_batch(summary_store, "first", feed_df)
    with pytest.raises(ValueError, match="lacks rows"):
        monthly_profiles.load_months(profile_store, feed_df.filter("rec = 1"))
    with pytest.raises(ValueError, match="fewer rows"):
        daily_summary.load_batch(summary_store, "first", feed_df.filter("rec = 1"))
