"""End-to-end tests for the two text log jobs. All logs are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PySparkException

from tests import fleets
from tests.compare import collect_sorted_rows, run_sql
from upledger import cli
from upledger.jobs import log_reports
from upledger.operators.profiles import Thresholds
from upledger.plans import log_jobs, log_steps
from upledger.sources import text

SMALL_TRACE = """# id machine type start end
e1 2 1 100 200
e2 2 0 200 300
e3 2 1 300.9 400.1
e4 10 1 0 50 extra
e5 010 1 60 70
e6 3 0 0 999
e7 -5 1 0 1
short line
"""

# Machine, type, days, copies of each line, seconds per line.
NEAR_THRESHOLDS = [
    ("exact", 1, 300, 1, 3600),
    ("frac", 1, 300, 1, 3601),
    ("dup", 1, 300, 2, 1800),
    ('"huge"', 1, 300, 1, 45_000_000_000),
    ("few_days", 1, 299, 1, 7200),
    ("low_avg", 1, 300, 1, 3599),
    ("always_on", 1, 1, 1, 34_560_000),
    ("off", 0, 300, 1, 7200),
]
JOBS = [log_reports.run_total_uptime, log_reports.run_availability_report]


def format_report_line(machine, avg_hours, active_days, first_start, last_end):
    return (
        f"{machine}\t{machine} | Tempo medio: {avg_hours} horas/dia | Dias ativos: {active_days}"
        f" | Tempo de inicio: {first_start} | Tempo de fim: {last_end}"
    )


def read_part_files(output_dir):
    """Return a list of lines for each part file, in file name order."""
    return [part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))]


@pytest.fixture
def log(tmp_path):
    path = tmp_path / "trace.log"
    path.write_text(SMALL_TRACE)
    return path


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_totals_are_grouped_and_sorted_by_numeric_id(spark, log, out):
    log_reports.run_total_uptime(spark, str(log), str(out), 1)
    assert read_part_files(out) == [["-5\t1", "2\t200", "10\t60"]]


def test_report_format_thresholds_and_excluded_count(spark, log, out, capsys):
    lines = [
        f"r {machine} {event_type} {day * 86400} {day * 86400 + seconds}"
        for machine, event_type, days, copies, seconds in NEAR_THRESHOLDS
        for day in [*range(days)] * copies
    ]
    log.write_text("\n".join([*lines, "r unreadable 1 x y"]))
    assert log_reports.run_availability_report(spark, str(log), str(out), 1) == 4
    assert capsys.readouterr().out == "Maquinas fora do intervalo: 4\n"
    assert read_part_files(out) == [
        [
            format_report_line('"huge"', "1.25E7", 300, 0, 45025833600),
            format_report_line("dup", "1.0", 300, 0, 25835400),
            format_report_line("exact", "1.0", 300, 0, 25837200),
            format_report_line("frac", "1.0002777777777778", 300, 0, 25837201),
        ]
    ]


def test_report_is_sorted_by_utf8_bytes(spark, log, out):
    names = ["2", "10", "010", "Z", "a", "ｎ", "\U0001d52b"]
    log.write_text("".join(f"r {name} 1 0 3600\n" for name in names))
    log_reports.run_availability_report(
        spark, str(log), str(out), 1, thresholds=Thresholds(1)
    )
    assert [line.split("\t")[0] for line in read_part_files(out)[0]] == sorted(
        names, key=str.encode
    )


def test_zero_shards_export_unvalidated_intervals(spark, log, tmp_path, capsys):
    log.write_text(SMALL_TRACE + "e8 4 1 x 10:30\n")
    for job, expected_id in zip(JOBS, ("10", "010")):
        job(spark, str(log), str(tmp_path / expected_id), 0)
        assert sum(read_part_files(tmp_path / expected_id), []) == [
            "2\t100:200",
            "2\t300.9:400.1",
            "10\t0:50",
            f"{expected_id}\t60:70",
            "-5\t0:1",
            "4\tx:10:30",
        ]
    assert capsys.readouterr().out == "Maquinas fora do intervalo: 0\n"


def test_totals_are_independent_of_line_order_and_shard_count(spark, log, tmp_path):
    rng = random.Random(0)
    lines = [
        f"r {rng.randrange(-20, 20)} 1 {rng.random() * 99} 100.5" for _ in range(300)
    ]
    results = []
    for shards in (1, 3, 50):
        rng.shuffle(lines)
        log.write_text("\n".join(lines))
        log_reports.run_total_uptime(
            spark, str(log), str(tmp_path / str(shards)), shards
        )
        files = read_part_files(tmp_path / str(shards))
        assert len(files) <= shards
        assert all(
            file == sorted(file, key=lambda line: int(line.split()[0]))
            for file in files
        )
        results.append(sorted(sum(files, [])))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_reads_gzip_and_all_line_endings_and_skips_hidden_files(
    spark, tmp_path, out, pattern
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "cr.log").write_bytes(b"a 1 1 0 1\rb 1 1 0 2\r")
    (log_dir / "crlf.log").write_bytes(b"a 1 1 0 4\r\nb 1 1 0 8")
    (log_dir / "lf.log.gz").write_bytes(gzip.compress(b"a 1 1 0 16\n"))
    for hidden_name in ("_old.log", ".partial", "_metadata", "_day=1"):
        (log_dir / hidden_name).write_text("a 1 1 0 1000\n")
    log_reports.run_total_uptime(spark, f"{log_dir}{pattern}", str(out), 1)
    assert read_part_files(out) == [["1\t31"]]


@pytest.mark.parametrize("shards", [0, 2])
@pytest.mark.parametrize("job", JOBS)
def test_fatal_line_fails_job_unless_quarantined(
    spark, log, out, tmp_path, job, shards
):
    log.write_text(SMALL_TRACE + " e 1 0 10 20\n" * 2)
    with pytest.raises(PySparkException, match=r"fatal line \(indented\) in trace.log"):
        job(spark, str(log), str(out), shards)
    assert list(tmp_path.iterdir()) == [log]

    job(spark, str(log), str(out), shards, str(tmp_path / "aside"))
    quarantine_df = spark.read.parquet(str(tmp_path / "aside"))
    assert (
        collect_sorted_rows(quarantine_df)
        == [("trace.log", "indented", " e 1 0 10 20")] * 2
    )
    assert (out / "_SUCCESS").exists()


def test_invalid_utf8_bytes_do_not_shift_fields(spark, log, out):
    log.write_bytes(b"\xe9 1 1 0 5\nr 1 1 \xe9 \nr 1 1 0 2 \xf0")
    log_reports.run_total_uptime(spark, str(log), str(out), 1)
    assert read_part_files(out) == [["1\t7"]]


def test_missing_input_writes_no_output_or_quarantine(spark, tmp_path, out):
    with pytest.raises(PySparkException):
        log_reports.run_total_uptime(
            spark, f"{tmp_path}/none", str(out), 1, f"{tmp_path}/aside"
        )
    assert not list(tmp_path.iterdir())


def test_id_validation_on_downtime_line_is_not_optimised_away(spark, log, out):
    log.write_text("e n1 0 10 20\n")
    with pytest.raises(PySparkException, match="bad_machine"):
        log_reports.run_total_uptime(spark, str(log), str(out), 1)


@pytest.mark.parametrize("job", JOBS)
def test_existing_output_raises_and_is_not_overwritten(spark, log, out, job):
    out.mkdir()
    (out / "precious").write_text("kept")
    with pytest.raises(FileExistsError):
        job(spark, str(log), str(out), 1)
    assert [path.name for path in out.iterdir()] == ["precious"]


@pytest.mark.parametrize("command", ["total-uptime", "availability-report"])
def test_too_few_arguments_print_usage_and_exit_1(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "in", "out"])
    assert exc_info.value.code == 1
    assert f"usage: upledger {command}" in capsys.readouterr().err


def test_cli_runs_both_jobs(spark, log, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)
    cli.main(["total-uptime", str(log), str(tmp_path / "totals"), "1"])
    assert read_part_files(tmp_path / "totals") == [["-5\t1", "2\t200", "10\t60"]]
    threshold_args = ["--min-days", "1", "--min-avg-seconds", "199"]
    cli.main(
        [
            "availability-report",
            str(log),
            str(tmp_path / "report"),
            "1",
            *threshold_args,
        ]
    )
    assert read_part_files(tmp_path / "report") == [
        [format_report_line(2, 199 / 3600, 1, 100, 400)]
    ]


def test_archived_log_can_be_audited(spark, settings, log, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)
    settings("spark.sql.files.maxPartitionBytes", "50")
    lines = ["e0 é 1 0 1", *SMALL_TRACE.splitlines()]
    log.write_text("\r\n".join(lines))
    table_path = str(tmp_path / "named_trace_lines.parquet")
    cli.main(["archive", str(log), table_path])
    assert sorted(
        collect_sorted_rows(spark.read.parquet(table_path))
    ) == fleets.make_archive_rows({f"file:{log}": lines})

    cli.main(["query", "trace_file_audit", str(tmp_path), str(tmp_path / "audit")])
    audit = spark.read.parquet(str(tmp_path / "audit")).first()
    assert (audit.total_lines, audit.good_lines) == (10, 6)


def test_line_numbers_are_preserved_across_input_splits(spark, settings, out):
    out.mkdir()
    for shard in (0, 3):
        (out / f"part-{shard:05d}.txt").write_text(
            "".join(f"{n}\n" for n in range(1, 501))
        )
    settings("spark.sql.files.maxPartitionBytes", "300")
    rows = text.read_shards(spark, str(out)).collect()
    assert {tuple(row) for row in rows} == {
        (str(n), s, n) for s in (0, 3) for n in range(1, 501)
    }


def assert_sorted_shards(rows, sort_key):
    assert {row.shard for row in rows} <= {0, 1, 2, 3}
    for shard in range(4):
        shard_rows = sorted(
            (row for row in rows if row.shard == shard),
            key=lambda row: sort_key(row.machine),
        )
        assert [row.line_no for row in shard_rows] == list(
            range(1, len(shard_rows) + 1)
        )


def test_report_lines_match_reference_sql(spark, large_dir):
    rows = log_jobs.report_lines(spark, large_dir).collect()
    expected = run_sql(large_dir, log_jobs.AVAILABILITY_REPORT_SQL)
    assert sorted(row[:2] for row in rows) == sorted(
        (row[0], format_report_line(*row)) for row in expected
    )
    assert_sorted_shards(rows, str.encode)


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (log_steps.sorted_export_by_id, log_jobs.TOTAL_UPTIME_SQL, int),
        (log_steps.sorted_export_by_name, log_jobs.AVAILABILITY_REPORT_SQL, str.encode),
    ],
    ids=["by_id", "by_name"],
)
def test_sorted_exports_match_reference_sql(spark, small_dir, query, sql, key):
    rows = query(spark, small_dir).collect()
    assert sorted(row.machine for row in rows) == sorted(
        row[0] for row in run_sql(small_dir, sql)
    )
    assert_sorted_shards(rows, key)


def test_leading_byte_order_mark_in_machine_name_is_preserved(spark, tmp_path):
    name = "\ufeffbox"
    lines = [f"r {name} 1 {day * 86400} {day * 86400 + 3600}" for day in range(300)]
    data_dir = fleets.write_tables(
        tmp_path, named_trace_lines=fleets.make_archive_rows({"a.log": lines})
    )
    for query in (
        log_jobs.interval_export_by_name,
        log_jobs.availability_report,
        log_jobs.report_lines,
        log_steps.kv_text_sink,
    ):
        assert {row[0] for row in query(spark, data_dir).collect()} == {name}
