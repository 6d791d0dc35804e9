"""Test streaming jobs across restarts and with out-of-order records. All input is synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_seconds

from tests import fleets
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleets import T0, make_feed_row
from upledger import cli
from upledger.functions.clock import DAY, HOUR, WEEK
from upledger.operators.feed import CONTENT_COLUMNS
from upledger.operators.profiles import Thresholds
from upledger.plans import streams
from upledger.sources import store as store_module
from upledger.sources.folders import Folder
from upledger.sources.store import Store
from upledger.sources.tables import Tables
from upledger.streaming import (
    availability,
    flapping,
    hourly,
    landing,
    periods,
    restarts,
    silence,
    totals,
)
from upledger.streaming.replay import replay_feed
from upledger.streaming.runner import (
    process_available_and_stop,
    feed_stream,
    log_stream,
)


class StreamingHarness:
    """Run jobs against an input directory and a store, restarting the query for each new file."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.store = Store(spark, str(base_dir / "store"))

    def deliver_lines(self, job, *lines):
        self._new_file().write_text("\n".join(lines))
        process_available_and_stop(
            job(log_stream(self.spark, str(self.inbox)), self.store)
        )

    def deliver(self, job, *records):
        pq.write_table(
            fleets.arrow_table("machine_intervals", records), self._new_file()
        )
        process_available_and_stop(
            job(feed_stream(self.spark, str(self.inbox)), self.store)
        )

    def _new_file(self):
        return self.inbox / f"file-{len(list(self.inbox.iterdir()))}"


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.mark.parametrize("published", [False, True])
def test_totals_count_batch_exactly_once_after_failure(site, monkeypatch, published):
    site.deliver_lines(totals.start, "a 7 1 0 10", "b x 1 0 10")
    original_publish = Folder.publish

    def failing_publish(folder, name, text):
        if published:
            original_publish(folder, name, text)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish", failing_publish)
        site.deliver_lines(totals.start, "a 007 1 0 10", " a 1 1 0 10")
    site.deliver_lines(totals.start, "a +7 1 5 4", "a 8 1 0 2")

    assert collect_sorted_rows(totals.read(site.store)) == [(7, 19, 3), (8, 2, 1)]
    assert collect_sorted_rows(site.store.read(totals.QUARANTINE)) == [
        ("file-0", "bad_machine", "b x 1 0 10"),
        ("file-1", "indented", " a 1 1 0 10"),
    ]


@pytest.mark.parametrize("job", [totals, availability])
def test_log_stream_continues_after_overflow(site, job):
    def collect_total_seconds():
        return collect_sorted_rows(
            job.read(site.store).select(col("machine").cast("int"), "total_seconds")
        )

    site.deliver_lines(
        job.start, "r 7 1 -5e18 5e18", "r 7 1 0 4", *["r 8 1 0 5e18"] * 2
    )
    assert collect_total_seconds() == [(7, 4), (8, None)]
    site.deliver_lines(job.start, "r 8 1 5e18 0", f"r 9 1 {-(2**62)} {2**62}")
    assert collect_total_seconds() == [(7, 4), (8, 5 * 10**18)]
    assert (
        collect_sorted_rows(site.store.read(job.QUARANTINE).select("reason"))
        == [("overflow",)] * 2
    )


def test_availability_reevaluates_thresholds_each_batch(site):
    job = partial(
        availability.start, thresholds=Thresholds(min_days=2, min_avg_seconds=10)
    )
    steps = [
        (["r a 1 0 10", "r b 1 x y", " r c 1 0 1"], ("a", 10, 1, False), 2),
        ([f"r a 1 {DAY} {DAY + 10}"], ("a", 20, 2, True), 1),
        (["r a 1 5 4"], ("a", 19, 2, False), 2),
    ]
    for lines, expected_status, expected_out_of_range in steps:
        site.deliver_lines(job, *lines)
        assert collect_sorted_rows(availability.read(site.store)) == [
            expected_status,
            ("b", 0, 0, False),
        ]
        assert collect_sorted_rows(site.store.read(availability.OUT_OF_RANGE)) == [
            (expected_out_of_range,)
        ]
    assert site.store.read(availability.QUARANTINE).count() == 1


def test_landing_drops_late_duplicates_and_quarantines_invalid_records(spark, site):
    job = partial(
        landing.start, machines=fleets.create_df(spark, "machines", [(1, "one", 5)])
    )
    site.deliver(
        job,
        make_feed_row(1, 1, 0, 10),
        make_feed_row(2, None, 0, 10),
        make_feed_row(3, 1, 10, 0),
    )
    site.deliver(
        job,
        make_feed_row(4, 1, 0, 10, received=300 * DAY),
        make_feed_row(5, 2, 0, 10),
        make_feed_row(6, 2, 0, 10, "up"),
        make_feed_row(7, 2, -T0, 10),
    )
    assert collect_sorted_rows(landing.read(site.store).select("rec", "site_id")) == [
        (1, 5),
        (5, None),
    ]
    reasons = site.store.read(landing.QUARANTINE).select("rec", "reason")
    assert dict(collect_sorted_rows(reasons)) == {
        2: "no_machine",
        3: "reversed",
        6: "odd_type",
        7: "bad_time",
    }


def test_feed_ingest_keeps_one_source_record_per_interval(spark, odd_dir):
    ingested_df = streams.stream_feed_ingest(spark, odd_dir)
    assert_matches_sql(ingested_df.drop("rec"), odd_dir, streams.LANDED_INTERVALS_SQL)
    assert ingested_df.join(
        Tables(spark, odd_dir).feed, ["rec", *CONTENT_COLUMNS], "left_anti"
    ).isEmpty()


def test_hourly_view_counts_distinct_machines_and_lists_late_records(site):
    site.deliver(hourly.start, make_feed_row(1, 1, 0, 10))
    site.deliver(
        hourly.start,
        make_feed_row(1, 1, 0, 10),
        make_feed_row(2, 1, 20, 25, received=25 + 2 * HOUR),
        make_feed_row(3, 2, 20, 25, received=26 + 2 * HOUR),
    )
    assert collect_sorted_rows(hourly.read(site.store)) == [(T0 // HOUR, 2, 1, 15, 1)]
    assert collect_sorted_rows(site.store.read(hourly.LATE).select("rec")) == [(3,)]


def test_late_interval_merges_periods(site):
    disjoint_rows = [
        make_feed_row(1, 1, 0, 10),
        make_feed_row(2, 1, 700, 710),
        make_feed_row(3, 1, 1010, 1020),
    ]
    site.deliver(periods.start, *disjoint_rows)
    assert periods.read(site.store).count() == 3
    site.deliver(
        periods.start,
        make_feed_row(4, 1, 309, 401, received=90 * DAY),
        make_feed_row(1, 1, 0, 10),
    )
    assert collect_sorted_rows(periods.read(site.store)) == [
        (1, T0, T0 + 710, 3),
        (1, T0 + 1010, T0 + 1020, 1),
    ]


def test_periods_with_duplicates_nulls_and_empty_batches(site):
    site.deliver(
        periods.start,
        make_feed_row(1, None, 0, 10),
        make_feed_row(2, 1, 5, 5),
        make_feed_row(3, 1, 0, 9, "0"),
    )
    site.deliver(
        periods.start,
        *[make_feed_row(4, 1, 100, 110)] * 2,
        make_feed_row(None, 2, 0, 10),
    )
    site.deliver(periods.start)
    site.deliver(
        periods.start,
        make_feed_row(4, 1, 100, 999),
        make_feed_row(5, 1, 0, 10),
        make_feed_row(None, 2, 0, 10),
    )
    site.deliver(
        periods.start, make_feed_row(6, 1, 409, 420), make_feed_row(7, 1, 720, 730)
    )
    assert collect_sorted_rows(periods.read(site.store)) == [
        (1, T0, T0 + 420, 3),
        (1, T0 + 720, T0 + 730, 1),
        (2, T0, T0 + 10, 2),
    ]


def test_silence_alert_is_opened_by_feed_time_then_closed_then_retracted(site):
    site.deliver(
        silence.start, make_feed_row(1, 1, 0, 0), make_feed_row(2, None, 0, WEEK)
    )
    assert collect_sorted_rows(silence.read(site.store)) == []
    site.deliver(silence.start, make_feed_row(3, None, 0, WEEK + 1))
    assert collect_sorted_rows(silence.read(site.store)) == [(1, T0, None, WEEK + 1)]
    site.deliver(silence.start, make_feed_row(4, 1, 0, 2 * WEEK, "odd"))
    assert collect_sorted_rows(silence.read(site.store)) == [
        (1, T0, T0 + 2 * WEEK, 2 * WEEK)
    ]
    site.deliver(silence.start, make_feed_row(5, 1, 0, WEEK))
    assert collect_sorted_rows(silence.read(site.store)) == []


def test_flapping_across_midnight_and_batches(site):
    starts = [-1700, -900, -1, 0, 900]
    site.deliver(
        flapping.start,
        *(
            make_feed_row(rec, 1, start, start + 5)
            for rec, start in enumerate(starts * 2)
        ),
    )
    assert collect_sorted_rows(flapping.read(site.store)) == []
    site.deliver(flapping.start, make_feed_row(20, 1, 1799, 1805, received=200 * DAY))
    assert collect_sorted_rows(flapping.read(site.store)) == [
        (1, T0 - 1800, 6, T0 - 1700, T0 + 1799)
    ]


def test_restart_matches_update_regardless_of_arrival_order(site):
    def collect_matches():
        return collect_sorted_rows(
            restarts.read(site.store).select("down_rec", "up_rec", "next_up_seconds")
        )

    site.deliver(
        restarts.start, make_feed_row(1, 1, -500, -100, "0"), make_feed_row(2, 2, 0, 9)
    )
    assert collect_matches() == [(1, None, None)]
    site.deliver(
        restarts.start,
        make_feed_row(9, 1, 500, 550),
        make_feed_row(3, 2, -700, -600, "0"),
    )
    assert collect_matches() == [(1, 9, 50), (3, 2, 9)]
    site.deliver(
        restarts.start,
        make_feed_row(8, 1, 500, 520),
        make_feed_row(4, 2, -700, -601, "0"),
    )
    assert collect_matches() == [(1, 8, 20), (3, 2, 9), (4, None, None)]


def test_restart_matches_with_duplicates_nulls_and_empty_batches(site):
    down_row = make_feed_row(1, 1, -50, -10, "0")
    invalid_rows = [
        make_feed_row(2, None, -50, -10, "0"),
        make_feed_row(3, 1, 5, 5),
        make_feed_row(4, 1, 0, 9, None),
    ]
    site.deliver(restarts.start, *invalid_rows)
    site.deliver(
        restarts.start,
        down_row,
        down_row,
        make_feed_row(None, 2, 0, 7, "0"),
        make_feed_row(5, 3, 0, 7, "0"),
    )
    site.deliver(restarts.start)
    site.deliver(
        restarts.start,
        *[make_feed_row(6, 1, 20, 50)] * 2,
        make_feed_row(5, 3, DAY, DAY + 7, "0"),
    )
    site.deliver(restarts.start, down_row, make_feed_row(6, 1, 20, 50))
    assert collect_sorted_rows(restarts.read(site.store)) == [
        (None, 2, T0 + 7, None, None),
        (1, 1, T0 - 10, 6, 30),
        (5, 3, T0 + DAY + 7, None, None),
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (flapping, streams.STREAM_FLAPPING_ALERTS_SQL),
        (restarts, streams.STREAM_RESTART_MATCHING_SQL),
    ],
    ids=["flapping", "restarts"],
)
def test_compaction_preserves_results(spark, odd_dir, monkeypatch, job, sql):
    monkeypatch.setattr(store_module, "MAX_APPENDED_PARTS", 1)
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 1)
    out_of_order_timestamp = timestamp_seconds(col("rec") % 4)
    feed = Tables(spark, odd_dir).feed.withColumn("received_at", out_of_order_timestamp)
    assert_matches_sql(
        job.read(replay_feed(feed, job.start, deliveries=4)), odd_dir, sql
    )


def test_cli_processes_backlog_one_file_per_batch(spark, site, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)
    for name in ("a.log", "b.log"):
        (site.inbox / name).write_text("r 1 1 0 5\n")
    options = ["--once", "--files-per-batch", "1"]
    cli.main(["stream", "totals", str(site.inbox), site.store.path, *options])
    assert collect_sorted_rows(totals.read(site.store)) == [(1, 10, 2)]
    assert site.store.batch_count() == 2
