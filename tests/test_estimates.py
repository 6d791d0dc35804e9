"""Validate approximate aggregates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests import fleets
from tests.compare import collect_sorted_rows, run_sql
from upledger.analytics import estimates
from upledger.functions.clock import DAY
from upledger.plans import relations, sketches
from upledger.plans.sql_terms import UPTIME_METRICS_CTES, SPANS_CTES
from upledger.sources.tables import Tables


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_machine_counts_are_exact_below_sketch_capacity(spark, data_dir):
    by_day = defaultdict(list)
    sql = f"WITH {UPTIME_METRICS_CTES} SELECT day_no, machine_id FROM counted"
    for day, machine in run_sql(data_dir, sql):
        by_day[day].append(machine)

    def count_distinct(last_day, window_days):
        return len(
            set().union(*(by_day.get(last_day - lag, ()) for lag in range(window_days)))
        )

    expected = [
        (day, len(by_day[day]), *(count_distinct(day, n) for n in (1, 7, 30)))
        for day in by_day
    ]
    assert sorted(
        collect_sorted_rows(sketches.approx_active_machines(spark, data_dir))
    ) == sorted(expected)


def test_saturated_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    feed = spark.range(200_000).select(
        col("id").alias("machine_id"),
        lit("1").alias("event_type"),
        (col("id") % 2 * float(DAY)).alias("start_s"),
        lit(0.0).alias("end_s"),
    )
    sketches_df = estimates.daily_sketches(feed)
    assert all(len(row.sketch) < 70_000 for row in sketches_df.collect())
    first_day, second_day = baseline = collect_sorted_rows(
        estimates.estimate_active_machines(sketches_df).drop("intervals")
    )
    assert first_day[1:] == pytest.approx([100_000] * 3, rel=0.05)
    assert second_day[1:] == pytest.approx([100_000, 200_000, 200_000], rel=0.05)
    with_duplicates_df = estimates.daily_sketches(feed.union(feed).repartition(3))
    assert (
        collect_sorted_rows(
            estimates.estimate_active_machines(with_duplicates_df).drop("intervals")
        )
        == baseline
    )


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""WITH {SPANS_CTES}
        SELECT site_id, date_trunc('month', make_timestamp(s * 1000000))::DATE,
               list(e - s ORDER BY e - s)
        FROM up LEFT JOIN machines USING (machine_id) GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in sketches.approx_duration_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for site, month, durations in groups:
        row, n = actual[site, month], len(durations)
        assert (row.intervals, row.longest) == (n, durations[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in durations
            assert bisect_right(durations, value) >= (quantile - 0.005) * n
            assert bisect_left(durations, value) <= (quantile + 0.005) * n


def test_stratified_sample_has_ten_percent_per_kind_with_full_histories(
    spark, data_dir
):
    population = run_sql(
        data_dir,
        """SELECT machine_id, kind, count(*) FROM machine_intervals LEFT JOIN machines
        USING (machine_id) WHERE machine_id IS NOT NULL GROUP BY ALL""",
    )
    sample = sketches.machine_sample(spark, data_dir)
    rows = sample.collect()
    assert {(row.machine_id, row.kind, row.row_count) for row in rows} <= set(
        population
    )
    for kind, stratum_size in Counter(kind for _, kind, _ in population).items():
        weights = [row.weight for row in rows if row.kind == kind]
        assert len(weights) == math.ceil(stratum_size / 10)
        assert sum(weights) == pytest.approx(stratum_size)
    histories = estimates.filter_feed_by_sample(sample, Tables(spark, data_dir).feed)
    assert histories.count() == sum(row.row_count for row in rows)


def test_sample_depends_on_seed_but_not_duplicates_or_partitioning(spark):
    feed = fleets.feed(spark, [(machine, 0, 1) for machine in range(200)])
    machines = fleets.create_df(spark, "machines", [])

    def sample_ids(df, seed):
        return collect_sorted_rows(
            estimates.sample_machines(df, machines, seed).select("machine_id")
        )

    assert (
        sample_ids(feed, 1)
        == sample_ids(feed.union(feed.limit(50)).repartition(3), 1)
        != sample_ids(feed, 2)
    )


def test_duplicate_machine_detection_has_perfect_precision_and_high_recall(
    spark, data_dir
):
    expected = set(run_sql(data_dir, relations.SIMILAR_STARTS_SQL))
    actual = collect_sorted_rows(relations.twin_machines(spark, data_dir))
    false_negatives = expected - set(actual)
    assert expected and len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= math.ceil(0.05 * len(expected))
    assert all(similarity < 0.9 for *_, similarity in false_negatives)
