"""Test the reports on small synthetic fleets against hand-computed expected rows.

Interval tuples are (machine, start, end), optionally followed by event type and received time.
Times are in seconds from ``T0`` (Thursday 2023-01-19 00:00 UTC). Machine tuples are
(id, name, site, room, kind, cores).
"""

import math
from datetime import date

import pytest

from tests import fleets
from tests.compare import assert_same_rows
from tests.fleets import T0, make_archive_rows, utc_datetime, make_feed_row
from upledger.functions.clock import DAY, HOUR, WEEK
from upledger.plans.catalog import QUERIES

D0 = T0 // DAY
JAN_19 = date(2023, 1, 19)
JAN_20 = date(2023, 1, 20)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, intervals=(), **tables) -> list:
        feed = [
            make_feed_row(record_id, *interval)
            for record_id, interval in enumerate(intervals)
        ]
        data_dir = fleets.write_tables(
            tmp_path, **{"machine_intervals": feed, **tables}
        )
        return QUERIES[name](spark, data_dir).collect()

    return run_query


def make_daily_intervals(machine: int, days, seconds: int) -> list[tuple]:
    return [(machine, day * DAY, day * DAY + seconds) for day in days]


def make_room_inventory(room: int | None, *machines: int) -> list[tuple]:
    return [(machine, None, 1, room, "server") for machine in machines]


def test_up_sessions(run):
    session = [
        make_feed_row(1, 1, -10, 0),
        make_feed_row(2, 1, 0, 10.9),
        make_feed_row(3, 1, 2, 3),
    ]
    feed = [
        *session,
        session[0],
        make_feed_row(4, 1, 11, 12),
        make_feed_row(5, 1, 10, 11, "0"),
    ]
    assert_same_rows(
        run("up_sessions", machine_intervals=feed),
        [(1, T0 - 10, T0 + 10, 20, 3), (1, T0 + 11, T0 + 12, 1, 1)],
    )


def test_time_accounting(run):
    intervals = [(1, 0, 10), (1, 5, 20), (1, 18, 30, "0"), (1, 40, 41)]
    assert_same_rows(run("time_accounting", intervals), [(1, 41, 19, 10, 2, 10, 5)])


def test_outages(run):
    intervals = [
        (1, 0, DAY - 50),
        (1, DAY + 50, DAY + 60),
        (2, 0, 1),
        (2, DAY, DAY + 1),
    ]
    windows = [(1, 5, T0 + DAY - 60, T0 + DAY + 10), (2, 5, T0 + DAY, T0 + DAY + 20)]
    assert_same_rows(
        run(
            "outages",
            intervals,
            machines=make_room_inventory(5, 1),
            maintenance_windows=windows,
        ),
        [(1, T0 + DAY - 50, T0 + DAY + 50, 70, 30), (2, T0 + 1, T0 + DAY, 0, DAY - 1)],
    )


def test_daily_uptime(run):
    intervals = [(1, DAY - 100, DAY + 50), (1, 31 * DAY - 10, 31 * DAY)]
    assert_same_rows(
        run("daily_uptime", intervals),
        [
            (1, D0, 100, 1, 100 / 2_592_000),
            (1, D0 + 1, 50, 0, 150 / 2_592_000),
            (1, D0 + 30, 10, 1, 60 / 2_592_000),
        ],
    )


def test_monthly_service_level(run):
    february = 13 * DAY
    rows = run(
        "monthly_service_level",
        [(1, february - 100, february), (1, february + 60, february + 100)],
        machines=make_room_inventory(5, 1),
        sites=[(1, "One", None, 0, 0.9)],
        maintenance_windows=[(1, 5, T0 + february + 50, T0 + february + 70)],
    )
    assert_same_rows(
        rows,
        [
            (1, date(2023, 1, 1), 1, 100, 100, 1.0, True),
            (1, date(2023, 2, 1), 1, 80, 30, 0.375, False),
        ],
    )


def test_hourly_capacity(run):
    intervals = [(1, 1800, 2 * HOUR), (2, 0, 10), (2, 20, 30), (3, 0, 5)]
    machines = [(1, None, 7, None, None, 4), (2, None, 7, None, None, -1)]
    hour = T0 // HOUR
    assert_same_rows(
        run("hourly_capacity", intervals, machines=machines),
        [
            (7, hour, 2, 0, 1820, 7200),
            (7, hour + 1, 1, 1, 3600, 14400),
            (None, hour, 1, 0, 5, 0),
        ],
    )


def test_daily_concurrency(run):
    handover = [(1, 0, 12 * HOUR), (1, 0, HOUR), (2, 12 * HOUR, 36 * HOUR)]
    intervals = [*handover, (3, 30 * HOUR, 36 * HOUR)]
    assert_same_rows(
        run("daily_concurrency", intervals),
        [(D0, 1, T0, 1, 1.0), (D0 + 1, 2, T0 + 30 * HOUR, 0, 0.75)],
    )


def test_weekly_rhythm(run):
    intervals = [(1, 0, HOUR), (1, WEEK, WEEK + 1200), (2, 4 * DAY, 4 * DAY + 9)]
    assert_same_rows(
        run(
            "weekly_rhythm",
            intervals,
            machines=make_room_inventory(1, 1),
            sites=[(1, "West", None, -30)],
        ),
        [
            ("server", 3, 23, 3000, 1, 0.625),
            ("server", 4, 0, 1800, 1, 0.375),
            (None, 1, 0, 9, 1, 1.0),
        ],
    )


def test_unusual_machine_days(run):
    baseline = make_daily_intervals(1, range(27), 2 * HOUR)
    boundary_cases = (
        make_daily_intervals(1, [27], 3 * HOUR)
        + make_daily_intervals(1, [28], 3 * HOUR + 1)
        + make_daily_intervals(1, [29], HOUR - 1)
    )
    too_few_days = make_daily_intervals(2, range(28), HOUR) + make_daily_intervals(
        2, [28], DAY
    )
    assert_same_rows(
        run("unusual_machine_days", baseline + boundary_cases + too_few_days),
        [(1, D0 + 28, 10801, 7200, 0, "high"), (1, D0 + 29, 3599, 7200, 0, "low")],
    )


def test_habit_change_points(run):
    shifted = make_daily_intervals(1, range(20), 100) + make_daily_intervals(
        1, range(20, 56), 400
    )
    assert_same_rows(
        run(
            "habit_change_points",
            shifted
            + make_daily_intervals(2, range(60), 50)
            + make_daily_intervals(3, [0, 54], 9),
        ),
        [(1, 56, D0 + 20, 100.0, 400.0), (2, 60, D0 + 14, 50.0, 50.0)],
    )


def test_machine_reliability(run):
    intervals = [(1, 0, 10), (1, 20, 30), (1, 30, 40), (1, 70, 100), (2, 0, 5)]
    assert_same_rows(
        run("machine_reliability", intervals),
        [(1, 3, 20.0, 10.0, 20.0, 30, 0.6), (2, 1, 5.0, None, None, None, 1.0)],
    )


def test_session_length_quantiles(run):
    intervals = [(1, 100 * n, 100 * n + n) for n in range(1, 11)]
    intervals += [(2, 0, 7), (3, 0, 7), (4, 0, 9)]
    assert_same_rows(
        run("session_length_quantiles", intervals, machines=make_room_inventory(1, 1)),
        [("server", 10, 1, 5, 9, 10, 10), (None, 3, 7, 7, 9, 9, 9)],
    )


def test_task_completion_odds(run):
    assert_same_rows(
        run("task_completion_odds", [(1, 0, 3600), (2, 0, 400)]),
        [
            (None, 600, 3001 / 4000, 6, 400, 1),
            (None, 3600, 1 / 4000, 1, 400, 1),
            *(
                (None, duration_s, 0.0, 0, 4000, 0)
                for duration_s in (14400, 43200, 86400, 604800)
            ),
        ],
    )


def make_stop_intervals(machine: int, *minutes: int) -> list[tuple]:
    return [(machine, minute * 60, minute * 60 + machine) for minute in minutes]


CHAINED_STOPS = (
    make_stop_intervals(1, 1, 2, 3, 9)
    + make_stop_intervals(2, 1, 2, 3, 4, 5, 6)
    + make_stop_intervals(3, 4, 5, 6)
    + make_stop_intervals(4, 4, 5, 6, 8)
)
UNLINKED_STOPS = (
    make_stop_intervals(5, 1, 2, 7)
    + make_stop_intervals(6, 1, 2, 3)
    + make_stop_intervals(7, 1, 2, 3)
    + make_stop_intervals(8, 1, 2, 3)
)
ROOMS = (
    make_room_inventory(1, 1, 2, 3, 4, 5)
    + make_room_inventory(2, 6)
    + make_room_inventory(None, 7, 8)
)


def test_co_failure_pairs(run):
    assert_same_rows(
        run("co_failure_pairs", CHAINED_STOPS + UNLINKED_STOPS, machines=ROOMS),
        [
            (1, 2, 1, 3, 3 / 7),
            (2, 3, 1, 3, 0.5),
            (2, 4, 1, 3, 3 / 7),
            (3, 4, 1, 3, 0.75),
        ],
    )


def test_failure_domains(run):
    assert_same_rows(
        run("failure_domains", CHAINED_STOPS + UNLINKED_STOPS, machines=ROOMS),
        [(1, 1, 1, 4), (2, 3, 1, 4), (3, 2, 1, 4), (4, 2, 1, 4)],
    )


def test_room_cover_sets(run):
    intervals = [(2, -50, 50), (1, 0, 100), (3, -60, 0), (4, 10, 20), (5, 0, 500)]
    assert_same_rows(
        run("room_cover_sets", intervals, machines=make_room_inventory(9, 1, 2, 3, 4)),
        [(9, 1, 1, 100, 100), (9, 2, 3, 60, 160)],
    )


def test_room_quorum_availability(run):
    intervals = [(1, 0, 50), (1, 0, 10), (2, 30, 60), (2, 90, 100)]
    assert_same_rows(
        run(
            "room_quorum_availability", intervals, machines=make_room_inventory(9, 1, 2)
        ),
        [
            (9, 1, 70, 0.7),
            (9, 2, 20, 0.2),
            (9, 3, 0, 0.0),
            (9, 4, 0, 0.0),
            (9, 5, 0, 0.0),
        ],
    )


def test_standby_partners(run):
    same_uptime = [
        (machine, start, start + 10) for machine in (1, 2) for start in (0, 30)
    ]
    others = [(3, 15, 20), (4, 15, 20), (5, 100, 101), (5, 102, 103)]
    assert_same_rows(
        run(
            "standby_partners",
            same_uptime + others,
            machines=make_room_inventory(9, 1, 2, 3, 4, 5),
        ),
        [(1, 3, 20, 5, 0.25), (2, 3, 20, 5, 0.25), (5, None, 1, 0, 0.0)],
    )


def test_maintenance_outcomes(run):
    def make_outage(machine: int, start_s: int, end_s: int) -> list[tuple]:
        return [(machine, -DAY, start_s), (machine, end_s, DAY)]

    quick_reboots = make_outage(1, 60, 120) + make_outage(2, -599, HOUR + 600)
    others = (
        make_outage(3, 60, HOUR + 601)
        + make_outage(4, HOUR + 1, 2 * HOUR)
        + make_outage(5, 0, 1)
    )
    machines = (
        make_room_inventory(1, 1, 2)
        + make_room_inventory(2, 3)
        + make_room_inventory(3, 4)
        + make_room_inventory(4, 5, 6)
    )
    windows = [(room, room, T0, T0 + HOUR) for room in range(1, 6)]
    windows += [(6, None, T0, T0 + HOUR), (7, 1, T0, None), (8, 1, T0 + HOUR, T0)]
    intervals = [*quick_reboots, *others, (6, -DAY, DAY)]
    assert_same_rows(
        run(
            "maintenance_outcomes",
            intervals,
            machines=machines,
            maintenance_windows=windows,
        ),
        [
            (1, 1, 2, 2, 0, "on_time"),
            (2, 2, 1, 1, 1, "overran"),
            (3, 3, 1, 0, 0, "not_done"),
            (4, 4, 2, 1, 0, "partly_done"),
            (5, 5, 0, 0, 0, "idle"),
            (6, None, None, None, None, "no_room"),
            (7, 1, None, None, None, "bad_times"),
            (8, 1, None, None, None, "bad_times"),
        ],
    )


def test_feed_quality(run):
    feed = [
        *[make_feed_row(1, 1, 0, 10)] * 2,
        make_feed_row(2, None, 5, 5, "up", received=4),
        (3, 1, "1", math.nan, T0, utc_datetime(T0)),
        make_feed_row(4, 1, 0, 10, received=DAY + 10),
        make_feed_row(5, 1, 0, 10, received=DAY + 11),
        (6, 1, "1", math.nan, T0, utc_datetime(T0 + DAY)),
    ]
    assert_same_rows(
        run("feed_quality", machine_intervals=feed),
        [(JAN_19, 4, 3, 0, 1, 1, 1, 1, 0, 1), (JAN_20, 3, 3, 3, 0, 0, 1, 0, 1, 0)],
    )


def test_clock_faults(run):
    feed = [
        *[make_feed_row(1, 1, 0, 100, received=39)] * 2,
        make_feed_row(2, 1, 0, 100, received=40),
        (3, 2, "1", 0.0, 7.0, utc_datetime(T0)),
        (4, 2, "0", 7.0, 50.0, utc_datetime(T0 + DAY)),
        (5, 2, "1", T0 * 1000.0, T0 * 1000.0 + 3000, utc_datetime(T0)),
    ]
    assert_same_rows(
        run("clock_faults", machine_intervals=feed),
        [
            (1, "ahead", 1, 200, JAN_19, JAN_19),
            (2, "reset", 2, 7, JAN_19, JAN_20),
            (2, "milliseconds", 1, 3000, JAN_19, JAN_19),
        ],
    )


def test_arrival_delays(run):
    redelivered = [(1, 0, 10, "1", 15), (1, 0, 10, "1", 999)]
    intervals = [*redelivered, (1, 20, 30, "1", 29), (2, 0, 1, "1", 61)]
    assert_same_rows(
        run("arrival_delays", intervals, machines=make_room_inventory(1, 1)),
        [(1, 2, 0, 5, 5, 5), (None, 1, 60, 60, 60, 60)],
    )


def test_shared_id_check(run):
    overlapping = [(7, 0, 5), (7, 0, 30), (7, 10, 20), (7, 15, 40), (7, 50, 60)]
    adjacent = [(8, 0, 9), (8, 9, 20)]
    assert_same_rows(
        run("shared_id_check", overlapping + adjacent), [(7, 4, 3, T0 + 15, 20)]
    )


def test_inventory_mismatches(run):
    feed = [
        make_feed_row(1, 1, 0, 1),
        *[make_feed_row(2, 3, 0, DAY, "01")] * 2,
        (3, 4, "1", T0, math.inf, utc_datetime(T0)),
        make_feed_row(4, 5, 0, 1),
        make_feed_row(5, None, 0, 1),
    ]
    assert_same_rows(
        run(
            "inventory_mismatches",
            machine_intervals=feed,
            machines=make_room_inventory(1, 1, 2, 3, 4),
        ),
        [
            (2, "silent", 1, 0, None),
            (3, "never_up", 1, 1, JAN_20),
            (4, "no_good_times", 1, 1, JAN_19),
            (5, "unlisted", None, 1, JAN_19),
        ],
    )


def test_fatal_lines(run):
    log = make_archive_rows(
        {"f": [" r 1 1 0", "r x 0 0 1", "r 1 1 0 y", "r 1 0 0 y", "#r x 1 0 1"]}
    )
    assert_same_rows(
        run("fatal_lines", id_trace_lines=log, named_trace_lines=log),
        [
            ("id", "f", 0, "indented", " r 1 1 0"),
            ("id", "f", 9, "bad_machine", "r x 0 0 1"),
            ("id", "f", 19, "bad_time", "r 1 1 0 y"),
            ("named", "f", 0, "indented", " r 1 1 0"),
        ],
    )


def test_trace_file_audit(run):
    dropped = ["", "# a b", " r a 1 0", "#r a 1 0 1", "r a 01 x y", "r a 1 0 NaN"]
    valid = ["r a 1 -1.9 0", "r A 1 7.9 8", "r A 1 7.9 8"]
    assert_same_rows(
        run(
            "trace_file_audit",
            named_trace_lines=make_archive_rows({"f": dropped + valid, "g": [""]}),
        ),
        [
            ("f", 9, 2, 1, 1, 1, 1, 3, 2, -1, 7),
            ("g", 1, 1, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_repeated_trace_files(run):
    files = {"a": ["x", "y"], "B": ["x", "y"], "c": ["y", "x"], "d": ["x", "y", ""]}
    rows = run(
        "repeated_trace_files",
        id_trace_lines=make_archive_rows(files),
        named_trace_lines=make_archive_rows({"A": ["x", "y"]}),
    )
    assert_same_rows(rows, [("id", "a", "B", 2)])


def test_rule_set_differences(run):
    lines = ["r 1 1 0 5", "r 2 1 10.9 20.1", "r 3  1 0 4", "r 7 1 0 1", "r 007 1 0 2"]
    assert_same_rows(
        run("rule_set_differences", id_trace_lines=make_archive_rows({"f": lines})),
        [(2, 10, 9, 1, 1), (3, None, 4, None, 1), (7, 3, 3, 0, 2)],
    )


def test_machine_name_variants(run):
    id_lines = ["r 007 1 -5e18 5e18", "r 7 1 0 1", "r 7 1 5 6"]
    name_lines = ["r Box 1 0 1", "r box 1 9 9", "r é 1 0 1", "r É 1 0 1", "r BOX 1 x y"]
    assert_same_rows(
        run(
            "machine_name_variants",
            named_trace_lines=make_archive_rows({"f": id_lines + name_lines}),
        ),
        [("7", 2, "7", 1, 2), ("box", 2, "Box", 1, 1)],
    )


def test_log_feed_reconciliation(run):
    lines = [
        f"r a 1 {T0} {T0 + 5}",
        f"r a 1 {T0} {T0 + 7}",
        f"r b 1 {T0} {T0 + 3}",
        "r c 1 0 2",
    ]
    rows = run(
        "log_feed_reconciliation",
        [(1, 0, 6), (2, 0, 6), (3, 0, 4), (3, DAY, DAY + 1), (4, 0, 1)],
        machines=[(1, "a"), (2, "a"), (3, "b")],
        named_trace_lines=make_archive_rows({"f": lines}),
    )
    assert_same_rows(
        rows,
        [
            ("b", D0, 1, 1, 3, 4, "differs"),
            ("b", D0 + 1, 0, 1, 0, 1, "feed_only"),
            ("c", 0, 1, 0, 2, 0, "log_only"),
        ],
    )


def test_uptime_concentration(run):
    assert_same_rows(
        run("uptime_concentration", [(1, 0, 60), (1, 0, 30), (2, 0, 20), (3, 0, 20)]),
        [(34, 1, 60, 60, 0.6), (67, 1, 20, 20, 0.8), (100, 1, 20, 20, 1.0)],
    )


def test_cohort_retention(run):
    february, march = 13 * DAY, 41 * DAY
    intervals = [
        (1, 0, february),
        (2, 0, 1),
        (2, march, march + 1),
        (3, february, march + 1),
    ]
    assert_same_rows(
        run("cohort_retention", intervals),
        [
            (date(2023, 1, 1), 0, 2, 2, 1.0),
            (date(2023, 1, 1), 2, 1, 2, 0.5),
            (date(2023, 2, 1), 0, 1, 1, 1.0),
            (date(2023, 2, 1), 1, 1, 1, 1.0),
        ],
    )


def test_weekly_churn(run):
    monday = 4 * DAY
    intervals = [
        (1, 0, monday),
        (1, monday + WEEK, monday + WEEK + 1),
        (2, 0, monday + 1),
    ]
    assert_same_rows(
        run("weekly_churn", intervals),
        [
            (date(2023, 1, 16), 2, 2, 0, 0, 0),
            (date(2023, 1, 23), 1, 0, 1, 0, 1),
            (date(2023, 1, 30), 1, 0, 0, 1, 1),
            (date(2023, 2, 6), 0, 0, 0, 0, 1),
        ],
    )


def test_machine_survival(run):
    recent = 1_717_200_000 - T0
    intervals = [
        (1, 0, DAY),
        (2, 0, DAY + 1),
        (3, recent - 2 * DAY, recent),
        (4, 0, 5 * DAY),
    ]
    assert_same_rows(
        run("machine_survival", intervals),
        [(None, 1, 4, 1, 0, 0.75), (None, 2, 3, 1, 1, 0.5), (None, 5, 1, 1, 0, 0.0)],
    )


def test_threshold_sweep(run):
    rows = run(
        "threshold_sweep",
        make_daily_intervals(1, range(30), 1800)
        + make_daily_intervals(2, range(29), 3599),
    )
    assert len(rows) == 48 and {row.qualified + row.out_of_range for row in rows} == {2}
    assert_same_rows(
        [row for row in rows if row.qualified or row.qualified_seconds],
        [
            (1, 0, 2, 0, 158371),
            (1, 1800, 2, 0, 158371),
            (30, 0, 1, 1, 54000),
            (30, 1800, 1, 1, 54000),
        ],
    )


def test_qualification_day(run):
    lapsing = (
        make_daily_intervals(1, range(300), HOUR)
        + make_daily_intervals(1, [300, 302], 1)
        + make_daily_intervals(1, [301], 2 * HOUR)
    )
    assert_same_rows(
        run("qualification_day", lapsing + make_daily_intervals(2, range(299), DAY)),
        [(1, D0, D0 + 299, 1_080_000, 2, False)],
    )


def test_rolling_year_report(run):
    assert_same_rows(
        run(
            "rolling_year_report",
            make_daily_intervals(1, range(300), 2 * HOUR)
            + make_daily_intervals(2, range(-1, 299), HOUR),
        ),
        [(end, 1, 300, 2_160_000, 2.0) for end in (19680, 19710, 19740)]
        + [(end, 2, 300, 1_080_000, 1.0) for end in (19680, 19710)],
    )


def test_covered_day_report(run):
    intervals = [(1, 0, 400 * DAY), (1, DAY, 2 * DAY), (2, 0, 299 * DAY)]
    assert_same_rows(
        run("covered_day_report", intervals), [(1, 400, 2, 34_560_000, 24.0)]
    )


def test_top_machines_per_site(run):
    tied = [
        row
        for machine in range(2, 13)
        for row in make_daily_intervals(machine, range(300), 2 * HOUR)
    ]
    more_days = make_daily_intervals(13, range(600), HOUR)
    assert_same_rows(
        run("top_machines_per_site", tied + more_days, machines=[(2, "two", 5)]),
        [
            (2, 5, 1, "two", 2_160_000, 300),
            (13, None, 1, None, 2_160_000, 600),
            *(
                (machine, None, machine - 1, None, 2_160_000, 300)
                for machine in range(3, 12)
            ),
        ],
    )


def test_fleet_rollup(run):
    intervals = make_daily_intervals(1, range(300), HOUR) + [(2, 9, 2)]
    matched_totals = (1, 1, 1_080_000, 300)
    unmatched_totals = (1, 0, -7, 1)
    assert_same_rows(
        run(
            "fleet_rollup",
            intervals,
            machines=make_room_inventory(1, 1),
            sites=[(1, "One", "east")],
        ),
        [
            (3, "east", 1, "server", *matched_totals),
            (2, "east", 1, None, *matched_totals),
            (1, "east", None, None, *matched_totals),
            *((depth, None, None, None, *unmatched_totals) for depth in (1, 2, 3)),
            (0, None, None, None, 2, 1, 1_079_993, 301),
        ],
    )


def test_active_day_streaks(run):
    assert_same_rows(
        run(
            "active_day_streaks",
            make_daily_intervals(1, [0, 1, 5, 6, 8], 0) + [(2, 0, 9 * DAY)],
        ),
        [(1, 5, 3, 2, D0, 3), (2, 1, 1, 1, D0, 0)],
    )


def test_report_restatement(run):
    fixes = [
        (1, 299, "delete", None, None, None, None, utc_datetime(T0)),
        (
            2,
            299,
            "upsert",
            2,
            "1",
            T0 + 299 * DAY,
            T0 + 299 * DAY + HOUR,
            utc_datetime(T0),
        ),
        (3, 0, "DELETE", None, None, None, None, utc_datetime(T0)),
    ]
    intervals = (
        make_daily_intervals(1, range(300), HOUR)
        + make_daily_intervals(2, range(299), HOUR)
        + [(3, 0, 1)]
    )
    assert_same_rows(
        run("report_restatement", intervals, interval_fixes=fixes),
        [
            (1, 1_080_000, 1_076_400, 300, 299, "leaves"),
            (2, 1_076_400, 1_080_000, 299, 300, "enters"),
        ],
    )


def test_failover_replay(run):
    same_start = [(2, -10, 20), (1, -10, 10), (3, -10, 20)]
    older_but_shorter = [(4, 5, 30), (1, 15, 2 * DAY), (1, 2 * DAY, 3 * DAY)]
    unused_standbys = [(2, DAY, 3 * DAY), (3, 2 * DAY, 2 * DAY + 5)]
    outside_room = [(5, 0, 7), (6, -50, 9 * DAY), (99, -50, 9 * DAY)]
    intervals = [
        *same_start,
        *older_but_shorter,
        *unused_standbys,
        *outside_room,
        (3, WEEK, WEEK + 1),
    ]
    machines = [
        *make_room_inventory(1, 1, 2, 3, 4),
        *make_room_inventory(2, 5),
        *make_room_inventory(None, 6),
    ]

    assert_same_rows(
        run("failover_replay", intervals * 2, machines=machines),
        [
            (1, 1, 1, T0 - 10, T0 + 10, None),
            (1, 2, 2, T0 + 10, T0 + 20, 0),
            (1, 3, 4, T0 + 20, T0 + 30, 0),
            (1, 4, 1, T0 + 30, T0 + 3 * DAY, 0),
            (1, 5, 3, T0 + WEEK, T0 + WEEK + 1, 4 * DAY),
            (2, 1, 5, T0, T0 + 7, None),
        ],
    )
