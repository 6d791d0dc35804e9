"""Line-level tests for the strict and lenient parsing rules. Malformed lines are synthetic."""

import pytest

from tests.compare import collect_sorted_rows
from upledger.operators import parsing, profiles

DROPPED = None
INDENTED = parsing.INDENTED
BAD_MACHINE = parsing.BAD_MACHINE
BAD_TIME = parsing.BAD_TIME
PLAIN = (10, 1, 10, 20)
NO_TIMES = (0, 0, None, 0)

# Each case is (input line, strict total, lenient metrics), where the metrics are total seconds,
# active days, first start and last end. A string result is the reason the line is fatal.
CASES = [
    ("", DROPPED, DROPPED),
    ("e 1 1 10", DROPPED, DROPPED),
    ("e 1 1 10 \t ", DROPPED, DROPPED),
    ("#e 1 1 10 20", DROPPED, DROPPED),
    ("e\t1\x0b1\f10\t20", 10, PLAIN),
    ("e\u00a01\u00a01\u00a010\u00a020", DROPPED, DROPPED),
    ("e 1 1 10 20 x y", 10, PLAIN),
    (" e 1 1 10 20", INDENTED, INDENTED),
    (" # a b c", INDENTED, INDENTED),
    (" a b", DROPPED, DROPPED),
    ("    a", INDENTED, DROPPED),
    ("e  1 1 10 20", BAD_MACHINE, PLAIN),
    ("e 1  1 10 20", DROPPED, PLAIN),
    ("e 1 1  10 20", BAD_TIME, PLAIN),
    ("e 1 1 10  20", BAD_TIME, PLAIN),
    ("e 1 01 10 20", DROPPED, DROPPED),
    ("e 1 1.0 10 20", DROPPED, DROPPED),
    ("e n1 1 10 20", BAD_MACHINE, PLAIN),
    ("e n1 0 10 20", BAD_MACHINE, DROPPED),
    ("e 9223372036854775807 1 10 20", 10, PLAIN),
    ("e 9223372036854775808 1 10 20", BAD_MACHINE, PLAIN),
    ("id machine type start end", BAD_MACHINE, DROPPED),
    ("e 1 0 x y", DROPPED, DROPPED),
    ("e 1 1 x 20", BAD_TIME, NO_TIMES),
    ("e 1 1 10 x", BAD_TIME, NO_TIMES),
    ("e 1 1 10:30 99", BAD_TIME, NO_TIMES),
    ("e 1 1 NaN 20", BAD_TIME, NO_TIMES),
    ("e 1 1 10 1e30", BAD_TIME, NO_TIMES),
    ("e 1 1 10.9 20.1", 10, (9, 1, 10, 20)),
    ("e 1 1 0.4 1.4", 1, (0, 1, 0, 1)),
    ("e 1 1 1e2 2e2", 100, (100, 1, 100, 200)),
    ("e 1 1 10 10", 0, (0, 1, 10, 10)),
    ("e 1 1 20 10", -10, (-10, 1, 20, 10)),
    ("e 1 1 -20.5 -10.5", 10, (10, 1, -20, 0)),
    ("e 1 1 0 864000", 864000, (864000, 1, 0, 864000)),
]


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("f", line) for line in lines], "file_name string, line string"
    )


def fatal_reasons(parsed_df):
    return dict(
        collect_sorted_rows(parsing.filter_fatal(parsed_df).select("line", "reason"))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_rules(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    parsed_df = parsing.strict_intervals(
        create_lines_df(spark, [case[0] for case in CASES])
    )
    totals = profiles.uptime_totals(parsing.drop_fatal(parsed_df), "line").collect()
    actual = fatal_reasons(parsed_df) | {row.line: row.total_seconds for row in totals}
    assert actual == {line: total for line, total, _ in CASES if total is not DROPPED}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_rules(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    parsed_df = parsing.lenient_intervals(
        create_lines_df(spark, [case[0] for case in CASES])
    )
    actual = fatal_reasons(parsed_df) | {
        row.line: (row.total_seconds, row.active_days, row.first_start, row.last_end)
        for row in profiles.profiles(parsing.drop_fatal(parsed_df), "line").collect()
    }
    assert actual == {
        line: metrics for line, _, metrics in CASES if metrics is not DROPPED
    }


@pytest.mark.parametrize(
    "parse, column", [(parsing.strict_intervals, 1), (parsing.lenient_intervals, 2)]
)
def test_non_fatal_lines_do_not_raise(spark, parse, column):
    non_fatal_cases = [case for case in CASES if not isinstance(case[column], str)]
    parsed_df = parsing.fail_on_fatal(
        parse(create_lines_df(spark, [case[0] for case in non_fatal_cases]))
    )
    assert parsed_df.count() == sum(
        case[column] is not DROPPED for case in non_fatal_cases
    )
