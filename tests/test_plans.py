"""Physical plan tests: scans, shuffles and skew handling."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tests import fleets
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.fleets import T0, make_feed_row
from upledger.jobs import consolidation, corrections
from upledger.operators import frames
from upledger.plans.catalog import QUERIES, get_reference_sql
from upledger.sources import scratch
from upledger.sources.store import Store
from upledger.sources.tables import Tables
from upledger.streaming import periods, restarts, totals
from upledger.streaming.replay import replay_feed
from upledger.streaming.runner import process_available_and_stop, log_stream


def executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("strict_times", 0),
        ("uptime_sum_by_id", 1),
        ("machine_profiles", 2),
        ("trace_file_audit", 2),
        ("rolling_year_report", 2),
        ("daily_uptime", 3),
        ("time_accounting", 3),
        ("machine_reliability", 4),
        ("feed_quality", 4),
        ("shared_id_check", 5),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, small_dir, name, shuffles
):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange") == shuffles
    assert not any(
        node in plan for node in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("name", ["uptime_sum_by_id", "machine_profiles"])
def test_splits_lines_and_parses_times_once(spark, small_dir, name):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("split(") == 1
    assert plan.count("try_cast(start_raw") == 1
    assert "ReadSchema: struct<line:string>" in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet or text write during a test."""
    plans = []

    def capture_plan(write):
        def wrapper(writer, *args):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args)

        return wrapper

    for name in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return plans


def test_export_with_quarantine_parses_log_once(spark, odd_dir, written_plans):
    QUERIES["interval_export_by_id"](spark, odd_dir)
    assert "".join(written_plans).count("split(rtrim") == 1


def test_trace_ingest_parses_log_once_per_run(spark, odd_dir, tmp_path, written_plans):
    for _ in range(2):
        QUERIES["trace_ingest"](spark, odd_dir, str(tmp_path))
    assert "".join(written_plans).count("split(rtrim") == 2


def test_totals_stream_reads_each_micro_batch_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "made-up.log").write_text("r 1 1 0 5\nr x 1 0 5\n")
    store = Store(spark, str(tmp_path / "store"))
    query = totals.start(log_stream(spark, str(tmp_path / "inbox")), store)
    process_available_and_stop(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_restart_matching_reads_down_records_once(spark, settings, written_plans):
    settings("spark.sql.maxMetadataStringLength", "1000")
    rows = [make_feed_row(1, 1, 0, 10, "0"), make_feed_row(2, 1, 10, 900)]
    replay_feed(
        fleets.create_df(spark, "machine_intervals", rows), restarts.start, deliveries=2
    )
    plans = "".join(written_plans)
    assert plans.count("/matches.whole") == 1
    # Each micro-batch is scanned for up records and for down records. Batches after the first
    # are also scanned for their affected days.
    assert plans.count("Scan ExistingRDD") == 2 + 3


def test_new_periods_are_scanned_once_and_not_aggregated(
    spark, settings, written_plans
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    rows = [
        make_feed_row(1, 1, 0, 10),
        make_feed_row(2, 1, 20, 900),
        make_feed_row(3, 2, 20, 900),
    ]
    store = replay_feed(
        fleets.create_df(spark, "machine_intervals", rows), periods.start, deliveries=2
    )
    lookup_plans = [
        plan for plan in written_plans if "Window" not in plan and "after#" in plan
    ]
    assert "".join(lookup_plans).count("/records.added") == 1
    scans = re.findall(r"FileScan .*", executed_plan(periods.read(store)))
    (bulk_scan,) = [scan for scan in scans if "_inserted=false" not in scan]
    assert "/periods.whole" in bulk_scan and "_inserted=true" in bulk_scan
    assert collect_sorted_rows(periods.read(store)) == [
        (1, T0, T0 + 900, 2),
        (2, T0 + 20, T0 + 900, 1),
    ]


@pytest.mark.parametrize(
    "name", ["machine_reliability", "task_completion_odds", "outages"]
)
def test_session_time_buckets_are_sorted_once(spark, small_dir, name):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert (
        len(re.findall(r"Window \[nth_value\(start_s.*?definition\(machine_id", plan))
        == 1
    )


def test_iteration_checkpoints_retain_only_latest(spark):
    checkpoints = scratch.IterationCheckpoints()
    first_df = checkpoints.advance(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert checkpoints.advance(first_df.where("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "name", ["up_sessions", "approx_active_machines", "machine_sample"]
)
def test_rerun_writes_to_separate_directory(spark, odd_dir, tmp_path, name):
    first_df, second_df = (
        QUERIES[name](spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_df.count() == second_df.count() > 0
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["run-1", "run-2"]


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, settings
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(QUERIES["daily_uptime"](spark, small_dir))
    assert (
        "EqualTo(event_type,1)" in plan and "GreaterThanOrEqual(start_s,1.0E9)" in plan
    )
    assert (
        "struct<machine_id:bigint,event_type:string,start_s:double,end_s:double>"
        in plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_with_broadcast_disabled(spark, settings, how):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3200, numPartitions=16).select(
        least("id", lit(5)).alias("key")
    )
    lookup_df = spark.range(3, 8).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = frames.skew_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) <= 1600


@pytest.mark.parametrize(
    "name",
    [
        "outages",
        "monthly_service_level",
        "repeated_trace_files",
        "co_failure_pairs",
        "standby_partners",
        "room_cover_sets",
        "machine_lineage",
        "corrected_intervals",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, odd_dir, settings, name):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(QUERIES[name])
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    root = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        str(Path(root.removeprefix("file:"))) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_directory_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.upledger.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "step")


def max_buffering_operators(plan: str) -> int:
    """Return the maximum number of sorts and hash aggregates a row passes through in one task."""
    max_count, count_by_depth = 0, {}
    for line in plan.splitlines():
        indent, node = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        depth = len(indent) // 3
        is_buffering = node == "Sort" or node.endswith("HashAggregate")
        count_by_depth[depth] = (
            0 if "Exchange" in node else count_by_depth.get(depth - 1, 0) + is_buffering
        )
        max_count = max(max_count, count_by_depth[depth])
    return max_count


def test_load_records_buffers_once_per_task(spark, odd_dir, tmp_path, written_plans):
    feed = Tables(spark, odd_dir).feed
    store = Store(spark, str(tmp_path))
    corrections.load_records(store, feed.union(feed))
    assert [max_buffering_operators(plan) for plan in written_plans] == [1]
    stored_df = corrections.read_records(store).drop("fix_id", "origin")
    assert_same_rows(stored_df.collect(), feed.drop("received_at").distinct().collect())


def test_reconciliation_aggregates_and_shuffles_once(spark, odd_dir, settings):
    query = QUERIES["log_feed_reconciliation"]
    plan = executed_plan(query(spark, odd_dir))
    assert max_buffering_operators(plan) == 1
    assert plan.count("- Exchange") == 1
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, odd_dir), odd_dir, get_reference_sql(query))


def test_daily_uptime_buffers_once_per_task(spark, odd_dir):
    assert (
        max_buffering_operators(executed_plan(QUERIES["daily_uptime"](spark, odd_dir)))
        == 1
    )


def test_change_point_detection_sorts_once(spark, odd_dir):
    assert (
        max_buffering_operators(
            executed_plan(QUERIES["habit_change_points"](spark, odd_dir))
        )
        == 1
    )


def test_anomaly_detection_medians_share_one_sort(spark, odd_dir):
    assert (
        max_buffering_operators(
            executed_plan(QUERIES["unusual_machine_days"](spark, odd_dir))
        )
        == 1
    )
