"""Test the shared operators against brute-force reference implementations."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from tests.compare import assert_same_rows, collect_sorted_rows
from upledger.functions.clock import DAY
from upledger.functions.numbers import exact_stddev
from upledger.operators import asof, graphs, profiles, ranking, set_joins, spans
from upledger.operators.frames import union_by_name

# Align random spans to quarter time buckets so that many start, end or touch at bucket boundaries.
CELL = spans.SLAB_SECONDS // 4
SPAN_SCHEMA = "key int, start_s bigint, end_s bigint"


def random_spans(seed, keys=150, cell=CELL):
    rng = random.Random(seed)
    starts = [
        (key, rng.randrange(-8, 24))
        for key in range(keys)
        for _ in range(rng.randrange(12))
    ]
    return [
        (key, start * cell, (start + rng.choice([1, 1, 1, 2, 9])) * cell)
        for key, start in starts
    ]


def count_overlap_depths(rows, cell=CELL):
    return Counter(
        (key, ts) for key, start, end, *_ in rows for ts in range(start, end, cell)
    )


@pytest.mark.parametrize(
    "cell, min_gap", [(1, 1), (1, 3), (CELL, 1), (CELL, CELL), (CELL, CELL + 1)]
)
def test_merge(spark, cell, min_gap):
    rows = random_spans(min_gap, cell=cell)
    expected = []
    for key, start, end in sorted(rows):
        same_key = expected and expected[-1][0] == key
        if same_key and start - expected[-1][2] < min_gap:
            expected[-1][2] = max(expected[-1][2], end)
            expected[-1][4] += 1
            continue
        if same_key:
            expected[-1][3] = start
        expected.append([key, start, end, None, 1])
    spans_df = spark.createDataFrame(rows, SPAN_SCHEMA).withColumn("n", lit(1))
    assert_same_rows(spans.merge(spans_df, "key", ["n"], min_gap).collect(), expected)


@pytest.mark.parametrize("cell", [1, DAY // 8, DAY // 3, DAY, CELL])
def test_daily_coverage(spark, cell):
    rows = random_spans(5, cell=cell)
    step = min(cell, DAY)
    times_by_key_day = defaultdict(set)
    for key, ts in count_overlap_depths(rows, step):
        times_by_key_day[key, ts // DAY].add(ts)
    expected = [
        (
            *key_day,
            len(times) * step,
            sum(ts - step not in times for ts in times),
            min(times),
            max(times) + step,
        )
        for key_day, times in times_by_key_day.items()
    ]
    coverage_df = spans.daily_coverage(spark.createDataFrame(rows, SPAN_SCHEMA), "key")
    assert_same_rows(coverage_df.collect(), expected)


def test_sweep(spark):
    rows = random_spans(2)
    weighted_df = spark.createDataFrame(rows, SPAN_SCHEMA).withColumn("depth", lit(1))
    steps = spans.sweep(weighted_df, ["key"], ["depth"]).collect()
    expanded_spans = [
        (step.key, step.start_s, step.end_s)
        for step in steps
        for _ in range(step.depth)
    ]
    assert count_overlap_depths(expanded_spans) == count_overlap_depths(rows)


def test_overlap_and_subtract(spark):
    rows = sorted(set(random_spans(3)))
    coverage_rows = random_spans(4, keys=120)
    covered_cells = count_overlap_depths(coverage_rows)
    spans_df = spark.createDataFrame(rows, SPAN_SCHEMA)
    coverage_df = spans.coverage(
        spark.createDataFrame(coverage_rows, SPAN_SCHEMA), "key"
    )

    expected = [
        (
            *row,
            CELL * sum(cell in covered_cells for cell in count_overlap_depths([row])),
        )
        for row in rows
    ]
    assert_same_rows(
        spans.with_overlap(spans_df, coverage_df, "key", "shared").collect(), expected
    )

    covered_days = count_overlap_depths(coverage_rows, DAY)
    uncovered_days = [
        day
        for day in count_overlap_depths(rows, DAY).elements()
        if day not in covered_days
    ]
    remaining_df = spans.subtract(spans_df, coverage_df, "key")
    assert_same_rows(
        remaining_df.collect(),
        [(key, start, start + DAY) for key, start in uncovered_days],
    )


def test_overlap_subtract_and_point_join_with_many_spans_in_one_day(spark):
    def create_periodic_spans(offset, duration):
        start = col("id") * 4 + offset
        return spark.range(20_000).select(
            lit(1).alias("key"),
            start.alias("start_s"),
            (start + duration).alias("end_s"),
        )

    spans_df = create_periodic_spans(0, 3)
    coverage_df = create_periodic_spans(1, 1)
    overlap_groups = spans.with_overlap(spans_df, coverage_df, "key", "shared").groupBy(
        "shared"
    )
    assert collect_sorted_rows(overlap_groups.count()) == [(1, 20_000)]
    remainder_groups = spans.subtract(spans_df, coverage_df, "key").groupBy(
        col("start_s") % 4, spans.length()
    )
    assert collect_sorted_rows(remainder_groups.count()) == [
        (0, 1, 20_000),
        (2, 1, 20_000),
    ]
    points_df = spark.range(80_000).select(lit(1).alias("key"), col("id").alias("at"))
    match_groups = spans.join_points_in_spans(spans_df, points_df, "key").groupBy(
        col("at") - col("start_s")
    )
    assert collect_sorted_rows(match_groups.count()) == [
        (0, 20_000),
        (1, 20_000),
        (2, 20_000),
    ]


def test_next_event(spark):
    rng = random.Random(5)

    def random_point():
        return rng.randrange(30), DAY + 100 * rng.randrange(-12, 12)

    points = [random_point() for _ in range(300)]
    events = [(*random_point(), event_id) for event_id in range(200)]
    expected = []
    for key, ts in points:
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and ts <= event[1] <= ts + 300
        ]
        expected.append((key, ts, min(candidates)[1] if candidates else None))
    actual_df = asof.with_next_event(
        spark.createDataFrame(points, "key int, at bigint"),
        spark.createDataFrame(events, "key int, at bigint, event int"),
        "key",
        300,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_exact_quantiles_with_ties_and_null_keys(spark):
    rng = random.Random(6)
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "top": 100}
    rows, expected = [], []
    for key, size in [("one", 1), ("ten", 10), (None, 333)]:
        values = [rng.randrange(-9, 30) * 20_000 for _ in range(size)]
        ranks = [
            math.ceil(percentile * size / 100) for percentile in percentiles.values()
        ]
        rows += [(key, value) for value in values]
        expected.append((key, size, *(sorted(values)[rank - 1] for rank in ranks)))
    df = spark.createDataFrame(rows, "key string, value bigint")
    assert_same_rows(
        ranking.exact_quantiles(df, ["key"], "value", percentiles).collect(), expected
    )


def test_stddev_is_exact_for_constant_and_large_values(spark):
    groups = {"equal": [3599] * 300, "huge": [2_999_999_990, 1], "single": [5]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value bigint").repartition(7)
    assert dict(df.groupBy("key").agg(exact_stddev(col("value"))).collect()) == {
        "equal": 0.0,
        "huge": pytest.approx(statistics.stdev(groups["huge"]), rel=1e-15),
        "single": None,
    }


TIMES = strategies.floats(-1e8, 1e8) | strategies.integers(-130, 130).map(
    lambda day: day * 86400.0
)
INTERVALS = strategies.tuples(strategies.sampled_from("ab"), TIMES, TIMES)


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(strategies.lists(INTERVALS, min_size=20))
def test_profiles(spark, intervals):
    by_machine = defaultdict(list)
    for machine, start, end in intervals:
        by_machine[machine].append((start, end))
    expected = [
        (
            machine,
            len({int(start / DAY) for start, _ in machine_intervals}),
            len(machine_intervals),
            sum(int(end - start) for start, end in machine_intervals),
            min(int(start) for start, _ in machine_intervals),
            max(0, *(int(end) for _, end in machine_intervals)),
        )
        for machine, machine_intervals in by_machine.items()
    ]
    df = spark.createDataFrame(
        intervals, "machine string, start_s double, end_s double"
    )
    assert_same_rows(profiles.profiles(df, "machine").collect(), expected)


def brute_force_jaccard_pairs(sets):
    for a, b in itertools.combinations(sorted(sets), 2):
        yield a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(
            sets[a] | sets[b]
        )


def sets_to_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return spark.createDataFrame(rows, "owner bigint, item bigint")


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlapping_pairs_with_skewed_items(spark, monkeypatch, min_shared):
    monkeypatch.setattr(set_joins, "OWNERS_PER_PART", 4)
    rng = random.Random(7)
    sets = {owner: {0, *rng.sample(range(25), rng.randrange(8))} for owner in range(60)}
    expected = [
        pair for pair in brute_force_jaccard_pairs(sets) if pair[2] >= min_shared
    ]
    assert_same_rows(
        set_joins.find_overlapping_pairs(sets_to_df(spark, sets), min_shared).collect(),
        expected,
    )


def test_sets_differing_only_in_unique_items_form_one_class_without_edges(spark):
    sets = {owner: {*range(40), 100 + owner} for owner in range(2000)}
    members_df, edges_df = set_joins.find_overlapping_classes(
        sets_to_df(spark, sets), 3
    )
    assert collect_sorted_rows(
        members_df.groupBy("representative", "weight").count()
    ) == [(0, 40, 2000)]
    assert edges_df.isEmpty()


def test_overlapping_pairs_count_all_items_with_identical_owners(spark):
    rng = random.Random(10)
    item_groups = [set(range(10 * i, 10 * i + i % 4 + 1)) for i in range(12)]
    sets = {
        owner: set().union(*rng.sample(item_groups, rng.randint(1, 4)))
        for owner in range(50)
    }
    expected = [pair for pair in brute_force_jaccard_pairs(sets) if pair[2] >= 4]
    assert_same_rows(
        set_joins.find_overlapping_pairs(sets_to_df(spark, sets), 4).collect(), expected
    )


def test_similar_pairs_with_many_identical_sets(spark):
    sets = {owner: set(range(100)) for owner in range(20)}
    sets |= {20 + shift: set(range(shift, 100 + shift)) for shift in range(1, 40)}
    sets |= {100: {1, 2, 3}, 101: {1, 2, 3}}
    expected = {
        pair
        for pair in brute_force_jaccard_pairs(sets)
        if pair[3] >= 0.7 and pair[0] < 100
    }
    actual = collect_sorted_rows(
        set_joins.find_similar_pairs(sets_to_df(spark, sets), 0.7, min_size=10)
    )
    false_negatives = expected - set(actual)
    assert len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= 0.05 * len(expected) and all(
        pair[3] < 0.9 for pair in false_negatives
    )


def test_find_roots_in_long_chains_trees_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 301)}
    tree = {node: 5 for node in range(400, 420)}
    cycles = {500: 500, 510: 511, 511: 512, 512: 510, 513: 512}
    edges_df = spark.createDataFrame(
        (chain | tree | cycles).items(), "node bigint, parent bigint"
    )
    expected = [(node, 0, node) for node in chain] + [(node, 0, 6) for node in tree]
    expected += [(node, None, None) for node in cycles]
    assert_same_rows(graphs.find_roots(edges_df).collect(), expected)


def test_find_origins_across_time_buckets(spark):
    rng = random.Random(9)
    edges, expected = [], []
    for key in (1, 2):
        times = rng.sample(range(12 * spans.SLAB_SECONDS), 300)
        for chain in map(sorted, (times[:200], times[200:297], times[297:])):
            edges += [(key, node, parent) for parent, node in itertools.pairwise(chain)]
            expected += [
                (key, node, chain[0], depth)
                for depth, node in enumerate(chain)
                if depth
            ]
    edges_df = spark.createDataFrame(edges, "key int, node bigint, parent bigint")
    assert_same_rows(graphs.find_origins(edges_df, "key").collect(), expected)


def test_connected_components_across_many_batches(spark, settings, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_IN_MEMORY", 7)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(8)
    nodes = rng.sample(range(-1000, 1000), 260)
    paths = [nodes[:200], nodes[200:250], nodes[250:252], nodes[252:]]
    edges = [edge for path in paths for edge in itertools.pairwise(path)]
    edges += itertools.combinations(paths[-1], 2)
    rng.shuffle(edges)
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df.collect(), [(node, min(path)) for path in paths for node in path]
    )


def test_union_by_name_preserves_shuffle_for_downstream_aggregate(spark, tmp_path):
    spark.range(50).withColumn("key", col("id") % 5).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))

    def top_ten_per_key(order):
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(order))
        return df.withColumn("place", row_number).filter("place <= 10").drop("place")

    assert (
        len(
            union_by_name(top_ten_per_key(asc("id")), top_ten_per_key(desc("id")))
            .distinct()
            .collect()
        )
        == 50
    )
