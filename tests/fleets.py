"""Small fleet datasets for tests. All machines, records and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from upledger.functions.clock import DAY, HOUR
from upledger.operators.spans import SLAB_SECONDS

# Base timestamp, aligned to a slab (time bucket) boundary in early 2023.
T0 = 692 * SLAB_SECONDS

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_LINE_FIELDS = {
    "file_name": pa.string(),
    "byte_offset": pa.int64(),
    "line": pa.string(),
}
_CONTENT_FIELDS = {
    "machine_id": pa.int64(),
    "event_type": pa.string(),
    "start_s": pa.float64(),
    "end_s": pa.float64(),
}
SCHEMAS = {
    "id_trace_lines": _LINE_FIELDS,
    "named_trace_lines": _LINE_FIELDS,
    "machine_intervals": {
        "rec": pa.int64(),
        **_CONTENT_FIELDS,
        "received_at": _TIMESTAMP_TYPE,
    },
    "interval_fixes": {
        "fix_id": pa.int64(),
        "rec": pa.int64(),
        "fix_kind": pa.string(),
        **_CONTENT_FIELDS,
        "issued_at": _TIMESTAMP_TYPE,
    },
    "machines": {
        "machine_id": pa.int64(),
        "machine_name": pa.string(),
        "site_id": pa.int64(),
        "room_id": pa.int64(),
        "kind": pa.string(),
        "cores": pa.int32(),
        "registered_at": _TIMESTAMP_TYPE,
        "replaces_id": pa.int64(),
    },
    "maintenance_windows": {
        "window_id": pa.int64(),
        "room_id": pa.int64(),
        "start_s": pa.int64(),
        "end_s": pa.int64(),
        "note": pa.string(),
    },
    "sites": {
        "site_id": pa.int64(),
        "site_name": pa.string(),
        "area": pa.string(),
        "utc_offset_min": pa.int32(),
        "target_ratio": pa.float64(),
    },
}

EDGE_CASE_LINES = (
    "",
    "   ",
    "e 1 1 10",
    "e 1 1 10 ",
    " a b",
    " a b c",
    "#e 1 1 10 20",
    " # a b c",
    " e 1 1 10 20",
    "e  1 1 10 20",
    "e 1  1 10 20",
    "e 1 1  10 20",
    "e 1 1 10  20",
    "e\t1\x0b1\f10 20 and more",
    "e\u00a01\u00a01\u00a010\u00a020",
    "rec machine type start end",
    "e 1 01 10 20",
    "e 007 1 10.9 20.1",
    "e +7 1 1e2 2E2",
    "e -3 1 -20.5 -10.5",
    "e 000 1 -90000 5",
    "e 0 1 20 10",
    "e 7.5 1 1 2",
    "e 99999999999999999999 1 1 2",
    "e ٧ 1 1 2",
    "e NÉ 1 1 2",
    "e nÉ 1 86400 86402",
    "e né 1 1 2",
    'e q"x,y|z 1 1 2',
    "e 8 1 NaN 20",
    "e 8 1 10 Infinity",
    "e 8 1 10 1e30",
    "e 8 1 10:30 99",
    "e 8 1 1,5 2,5",
    "e 9 0 x y",
)


def utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_feed_row(
    record_id, machine_id, start, end, event_type="1", received=None
) -> tuple:
    """Build a feed row from times relative to ``T0``. ``received`` defaults to ``end``."""
    received = T0 + (end if received is None else received)
    return (
        record_id,
        machine_id,
        event_type,
        T0 + start,
        T0 + end,
        utc_datetime(received),
    )


def feed(spark: SparkSession, intervals) -> DataFrame:
    """Build a feed DataFrame from ``make_feed_row`` argument tuples, generating the record ids."""
    rows = [
        make_feed_row(record_id, *interval)
        for record_id, interval in enumerate(intervals)
    ]
    return create_df(spark, "machine_intervals", rows)


def make_archive_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Build ``(file_name, byte_offset, line)`` rows from the lines of each file."""
    rows = []
    for file_name, lines in lines_by_file.items():
        offset = 0
        for line in lines:
            rows.append((file_name, offset, line))
            offset += len(line.encode()) + 1
    return rows


def write_tables(data_dir: Path, **tables) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_fleet(seed: int) -> dict[str, list[tuple]]:
    """Generate fleet tables with ties, adjacent intervals, boundary times, nulls and duplicates."""
    rng = random.Random(seed)
    intervals = _edge_case_intervals(rng)
    rows = []
    for record_id, (machine_id, event_type, start, end) in enumerate(intervals):
        base_time = (
            end
            if end is not None and T0 - SLAB_SECONDS < end < T0 + 20 * SLAB_SECONDS
            else T0
        )
        delay = rng.choice(
            [-5, 0, 0.5, 60, 7200, 7201, DAY, DAY + 0.5, 7 * DAY, 90 * DAY]
        )
        rows.append(
            (
                record_id,
                machine_id,
                event_type,
                start,
                end,
                utc_datetime(base_time + delay),
            )
        )
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)

    lines = [
        f"r {machine_id} {kind} {start} {end}"
        for machine_id, kind, start, end in intervals
    ]
    edge_case_lines = list(EDGE_CASE_LINES)
    archive_rows = make_archive_rows(
        {
            "a.log": lines[::2],
            "b.log": lines[1::2],
            "odd.log": edge_case_lines,
            "Odd-again.log": edge_case_lines,
            "ödd.log": edge_case_lines,
            "reversed.log": edge_case_lines[::-1],
            "longer.log": [*edge_case_lines, ""],
        }
    )
    fix_kinds = ["upsert", "upsert", "delete", "DELETE", "review", None]
    fixes = [
        (fix_id, rng.choice([*range(40), *range(-5, 0)]), rng.choice(fix_kinds))
        + (*rng.choice(intervals), utc_datetime(T0 + rng.randrange(3) * DAY))
        for fix_id in range(120)
    ]
    windows = [
        (0, None, T0, T0 + DAY),
        (1, 1, T0, None),
        (2, 3, -(2**62), T0 + SLAB_SECONDS + 5),
    ]
    for window_id in range(3, 40):
        start = _edge_case_time(rng)
        end = start + rng.choice([-HOUR, 0, 600, HOUR, 9 * DAY])
        windows.append((window_id, rng.choice([1, 2, 99]), start, end))
    return {
        "id_trace_lines": archive_rows,
        "named_trace_lines": archive_rows,
        "machine_intervals": rows,
        "interval_fixes": fixes + fixes[:10],
        "machines": _edge_case_inventory(rng),
        "maintenance_windows": windows,
        "sites": [
            (1, "One", "east", 345, 0.5),
            (2, "Two", None, -570, None),
            (3, None),
        ],
    }


def _edge_case_time(rng: random.Random) -> int:
    near_boundary = (
        T0 + rng.randrange(3) * SLAB_SECONDS + rng.choice([-DAY, 0, 0, DAY, 4 * DAY])
    )
    return near_boundary + rng.choice(
        [-HOUR, -600, -300, -1, 0, 0, 1, 299, 300, 600, 601, HOUR]
    )


def _edge_case_intervals(rng: random.Random) -> list[tuple]:
    def make_daily_intervals(machine_id: int, days, duration_fn) -> list[tuple]:
        return [
            (machine_id, "1", T0 + day * DAY, T0 + day * DAY + duration_fn(day))
            for day in days
        ]

    intervals = make_daily_intervals(1, range(300), lambda day: HOUR)
    intervals += make_daily_intervals(
        2, range(299), lambda day: 2 * HOUR if day % 50 else 20 * HOUR
    )
    intervals += make_daily_intervals(
        3, range(310), lambda day: {302: 1, 305: 3 * HOUR}.get(day, HOUR)
    )
    intervals += make_daily_intervals(
        4, range(400, 529, 2), lambda day: HOUR * (1 + day // 450)
    )
    intervals += [
        (5, "1", T0 - 1, T0 + 520 * DAY),
        (6, "0", T0, T0 + 5),
        (8, "1", None, T0),
    ]
    intervals += [(9, "1", T0 - 1500 + 300 * n, T0 - 1490 + 300 * n) for n in range(12)]
    for correlated_id, first_day in ((31, 0), (32, 0), (33, 0), (2**40, 1), (35, 9)):
        intervals += make_daily_intervals(
            correlated_id, range(first_day, 20), lambda day: 61
        )
    for _ in range(900):
        machine_id = rng.choice([7] * 8 + [None, -4, *range(10, 28)])
        start = _edge_case_time(rng) + rng.choice([0, 0, 0.5])
        length = rng.choice([-5, 0, 0.4, 1, 1, 299, 300, 300, 600, 600, HOUR, HOUR])
        length = (
            rng.choice([DAY, SLAB_SECONDS, 2 * SLAB_SECONDS])
            if rng.random() < 0.02
            else length
        )
        event_type = rng.choice(["1"] * 7 + ["0"] * 4 + [None, "01", " 1"])
        intervals.append((machine_id, event_type, start, start + length))
    bad_times = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e30,
        -0.0,
        -90000.5,
        4e9,
        T0 * 1000.0,
    ]
    for bad_time in bad_times * 2:
        intervals += [
            (7, "1", bad_time, T0),
            (11, "1", T0, bad_time),
            (12, "0", bad_time, bad_time),
        ]
    return intervals


def _edge_case_inventory(rng: random.Random) -> list[tuple]:
    predecessors = {1: 2, 2: 777, 3: 3, 4: 5, 5: 6, 6: 4, 8: 4}
    predecessors.update({machine_id: machine_id - 1 for machine_id in range(11, 25)})
    return [
        (
            machine_id,
            rng.choice([str(machine_id), str(machine_id), "1", None]),
            rng.choice([1, 1, 1, 1, 1, 2, 3, 9, None]),
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice(["server", "server", "office", "SERVER", None]),
            rng.choice([1, 64, -2, None]),
            None,
            predecessors.get(machine_id),
        )
        for machine_id in [*range(1, 26), 31, 32, 2**40, 500]
    ]
