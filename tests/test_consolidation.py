"""Test consolidation of the three trace sources. All machines and log lines are synthetic."""

import random

from tests import fleets
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.fleets import T0, make_archive_rows, utc_datetime, make_feed_row
from upledger.jobs import consolidation
from upledger.operators.spans import SLAB_SECONDS
from upledger.plans.loads import consolidated_history


def line(machine, start, end) -> str:
    return f"r {machine} 1 {T0 + start} {T0 + end}"


def make_inventory_row(
    machine: int, name: str | None, registered_s: float | None
) -> tuple:
    return (
        machine,
        name,
        1,
        1,
        "server",
        1,
        None if registered_s is None else utc_datetime(T0 + registered_s),
    )


def test_consolidates_history_and_quarantines_invalid_records(spark, tmp_path):
    id_lines = [
        line("001", -10, 10.9),
        line(1, 0, 5),
        line(99, 0, 1),
        line("x", 0, 1),
        "r 1 1 - 5",
    ]
    name_lines = [
        line("a", 5, 20),
        line("b", 0, 9),
        line("A", 0, 9),
        " r a 1 2 3",
        "r a 1 - 5",
    ]
    data_dir = fleets.write_tables(
        tmp_path,
        id_trace_lines=make_archive_rows({"ids": id_lines, "again": id_lines[:3]}),
        named_trace_lines=make_archive_rows(
            {"names": [*name_lines, line("b", 10, 12), line("a", 90, 80)]}
        ),
        machine_intervals=[
            make_feed_row(1, 1, 8, 12),
            make_feed_row(2, 1, 20, 30),
            make_feed_row(3, 1, 31, 32),
        ]
        * 2,
        machines=[make_inventory_row(1, "a", None), make_inventory_row(2, "b", 10)],
    )

    for run in ("run-1", "run-2"):
        history = consolidated_history(spark, data_dir, f"{tmp_path}/work")

        assert_same_rows(
            history.collect(),
            [
                (1, T0 - 10, T0 + 30, 20, 15, 14, 7),
                (1, T0 + 31, T0 + 32, 0, 0, 1, 0),
                (2, T0 + 10, T0 + 12, 0, 2, 0, 0),
                (99, T0, T0 + 1, 1, 0, 0, 0),
            ],
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/work/{run}/history")
        ) == collect_sorted_rows(history)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/work/{run}/quarantine")
            .drop("byte_offset")
            .collect(),
            [
                ("id_log", "ids", "bad_machine", id_lines[3], None, None, None),
                ("id_log", "ids", "bad_time", id_lines[4], None, None, None),
                ("named_log", "names", "indented", name_lines[3], None, None, None),
                ("named_log", "names", "unknown_machine", None, "A", T0, T0 + 9),
                ("named_log", "names", "unknown_machine", None, "b", T0, T0 + 9),
            ],
        )


def test_names_resolve_to_latest_registration_as_of_start_time(spark):
    rng = random.Random(3)
    seconds = [
        bucket * SLAB_SECONDS + step
        for bucket in (-3, 0, 1, 7)
        for step in (-1, 0, 1, 2)
    ]
    times = [second + fraction for second in seconds for fraction in (0, 0.25, 0.5)]
    registrations = [
        (machine, rng.choice(["a", "b", None]), rng.choice(times))
        for machine in range(60)
    ]
    registrations += [
        (70, "a", None),
        (71, "a", None),
        (72, "c", None),
        (73, "c", -T0 - 9),
    ]
    registrations += [(74, "c", -T0 - 5), (75, "d", 3e9), (76, "e", -3 * SLAB_SECONDS)]
    lookups = [
        (name, T0 + second)
        for name in "abcdef"
        for second in [*seconds, 4 * SLAB_SECONDS]
    ] * 2

    def get_expected_id(name: str, start: int) -> int | None:
        candidates = [
            (-1e18 if t is None else t, -machine)
            for machine, n, t in registrations
            if n == name
        ]
        return next(
            (-machine for t, machine in sorted(candidates)[::-1] if T0 + t <= start),
            None,
        )

    resolved_df = consolidation.resolve_machine_ids(
        spark.createDataFrame(lookups, "machine_name string, start_s bigint"),
        fleets.create_df(
            spark, "machines", [make_inventory_row(*row) for row in registrations]
        ),
    )

    assert_same_rows(
        resolved_df.collect(), [(*key, get_expected_id(*key)) for key in lookups]
    )
