"""Test outage classification, shared ID splitting and standby search on synthetic fleets."""

import itertools
from collections import defaultdict

import pytest

from tests import fleets
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.fleets import T0
from upledger.analytics import incidents, standby
from upledger.analytics.boxes import split_shared_ids
from upledger.functions.clock import DAY, HOUR, WEEK
from upledger.plans import relations, time_use
from upledger.plans.sql_terms import SPANS_CTES
from upledger.sources.tables import Tables


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_classifies_each_injected_outage_cause(spark):
    def make_outage(machine, start_s, duration_s):
        return [(machine, 0, start_s), (machine, start_s + duration_s, 60 * DAY)]

    intervals = [(1, day * DAY, day * DAY + 8 * HOUR) for day in range(6)]
    intervals += make_outage(2, 10 * DAY, 120)
    intervals += make_outage(3, 20 * DAY + 60, HOUR)
    intervals += make_outage(4, 30 * DAY, DAY) + [(4, 30 * DAY, 30 * DAY + 100, "0")]
    for machine in (5, 6, 7):
        intervals += make_outage(machine, 40 * DAY + machine, HOUR)
    causes = incidents.classify_outages(
        fleets.feed(spark, intervals),
        fleets.create_df(
            spark, "machines", [(machine, None, 1, machine) for machine in range(2, 8)]
        ),
        fleets.create_df(
            spark, "maintenance_windows", [(1, 3, T0 + 20 * DAY, T0 + 21 * DAY)]
        ),
    )
    assert collect_sorted_rows(
        causes.select("machine_id", "cause", "stopped_together")
    ) == [
        *[(1, "habit", 0)] * 5,
        (2, "crash", 0),
        (3, "maintenance", 0),
        (4, "lost_record", 0),
        *[(machine, "power_fault", 3) for machine in (5, 6, 7)],
    ]


def test_distinguishes_nightly_shutdown_in_window_from_weekly_maintenance(spark):
    kiosk = [(1, day * DAY + 8 * HOUR, day * DAY + 20 * HOUR) for day in range(10)]
    server = [(2, week * WEEK + HOUR, (week + 1) * WEEK) for week in range(4)]
    windows = [(0, 1, T0 + 3 * DAY + 19 * HOUR, T0 + 3 * DAY + 21 * HOUR)]
    windows += [(1, 1, T0 + 6 * DAY + 12 * HOUR, T0 + 7 * DAY + 12 * HOUR)]
    windows += [
        (1 + week, 2, T0 + week * WEEK, T0 + week * WEEK + HOUR) for week in (1, 2, 3)
    ]
    causes = incidents.classify_outages(
        fleets.feed(spark, kiosk + server),
        fleets.create_df(spark, "machines", [(1, None, 1, 1), (2, None, 1, 2)]),
        fleets.create_df(spark, "maintenance_windows", windows),
    )
    assert collect_sorted_rows(
        causes.groupBy("machine_id", "cause", "planned_start").count()
    ) == [
        (1, "habit", False, 7),
        (1, "habit", True, 2),
        (2, "maintenance", True, 3),
    ]


def test_every_outage_has_exactly_one_cause(spark, data_dir):
    causes = time_use.outage_cause_attribution(spark, data_dir).dropna()
    sql = f"SELECT machine_id, start_s, end_s FROM ({time_use.OUTAGES_SQL})"
    assert_matches_sql(causes.select("machine_id", "start_s", "end_s"), data_dir, sql)


def test_split_recovers_physical_hosts_from_down_records(spark):
    host_runs = [
        [(n * period + host, n * period + 700 + host) for n in range(20)]
        for host, period in enumerate([1000, 1300, 2900])
    ]
    intervals = [(7, *run) for runs in host_runs for run in runs]
    for runs in host_runs:
        intervals += [
            (7, prev[1], curr[0], "0") for prev, curr in itertools.pairwise(runs)
        ]
    intervals += [(8, 0, 100), (8, 90, 200)]
    split_df = split_shared_ids(fleets.feed(spark, intervals)).drop("link")
    assert sorted(collect_sorted_rows(split_df)) == [
        (7, box_no, run_no, T0 + start, T0 + end)
        for box_no, runs in enumerate(host_runs, start=1)
        for run_no, (start, end) in enumerate(runs, start=1)
    ]


def test_split_minimizes_host_count_without_down_records(spark):
    intervals = [(7, 10 * n, 10 * n + 40) for n in range(30)]
    rows = split_shared_ids(fleets.feed(spark, intervals * 2)).collect()
    assert sorted((row.start_s, row.box_no) for row in rows) == [
        (T0 + 10 * n, n % 4 + 1) for n in range(30)
    ]


def test_split_preserves_all_runs_with_no_overlap_per_host(spark, data_dir):
    rows = relations.shared_id_splitting(spark, data_dir).collect()
    shared_ids = {row.machine_id for row in rows}
    assert 7 in shared_ids
    runs = run_sql(
        data_dir, f"WITH {SPANS_CTES} SELECT machine_id, s, max(e) FROM up GROUP BY ALL"
    )
    assert sorted((row.machine_id, row.start_s, row.end_s) for row in rows) == sorted(
        run for run in runs if run[0] in shared_ids
    )
    histories = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start_s):
        histories[row.machine_id, row.box_no].append(row)
    for history in histories.values():
        assert [row.run_no for row in history] == list(range(1, len(history) + 1))
        assert all(
            prev.end_s <= curr.start_s for prev, curr in itertools.pairwise(history)
        )


def test_standby_search_is_exact_when_all_size_limits_are_exceeded(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(standby, "RESTLESS_PIECES", 50)
    tables = Tables(spark, data_dir)
    actual = standby.standby_partners(
        tables.feed, tables.machines, shortlist=1, block_pieces=400
    )
    assert_matches_sql(actual, data_dir, relations.STANDBY_PARTNERS_SQL)


def test_standby_blocks_are_paired_only_when_time_ranges_overlap(spark):
    ranges = [
        (1, machine, 10, machine // 2 * DAY, (machine // 2 + 1) * DAY)
        for machine in range(8)
    ]
    schema = "room_id int, machine_id int, pieces int, first_s bigint, last_s bigint"
    blocks = standby.assign_blocks(
        spark.createDataFrame(ranges, schema), block_pieces=20
    )
    block_pairs = standby.find_overlapping_blocks(blocks, blocks).select(
        "needy_block", "helper_block"
    )
    assert collect_sorted_rows(block_pairs) == [(block, block) for block in range(4)]
