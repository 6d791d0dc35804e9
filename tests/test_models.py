"""Test model fits against direct computation and predictions against held-out outcomes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tests import fleets
from tests.compare import collect_sorted_rows
from upledger.functions.clock import DAY
from upledger.models import (
    capacity_forecast,
    distributions,
    schedules,
)
from upledger.sources.tables import Tables


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def truncate_feed(feed_df, cutoff_s):
    """Clip interval ends so the feed has no uptime at or after ``cutoff_s``."""
    needs_clipping = col("end_s").between(cutoff_s, 4e9 - 1)
    return feed_df.withColumn(
        "end_s", when(needs_clipping, float(cutoff_s)).otherwise(col("end_s"))
    )


def assert_same_predictions(actual, expected):
    """Assert that two DataFrames hold approximately equal, non-empty predictions.

    Each must have key columns followed by a prediction column.
    """
    actual, expected = (
        {row[:-1]: row[-1] for row in df.collect()} for df in (actual, expected)
    )
    assert actual and actual == pytest.approx(expected, rel=1e-6, abs=1e-9)


def save_and_reload(model, output_dir):
    model.save(str(output_dir / "model"))
    return PipelineModel.load(str(output_dir / "model"))


def assert_weibull_optimum(fit, durations):
    assert fit.sessions == len(durations)
    if len(set(durations)) < 2:
        assert fit.shape is None and fit.scale_seconds is None
        return
    log_ratios = np.log(np.array(durations) / max(durations))
    weights = np.exp(fit.shape * log_ratios)
    assert np.average(log_ratios, weights=weights) - log_ratios.mean() == pytest.approx(
        1 / fit.shape, rel=1e-8
    )
    expected_scale = max(durations) * weights.mean() ** (1 / fit.shape)
    assert fit.scale_seconds == pytest.approx(expected_scale, rel=1e-10)


def test_weibull_fit_with_degenerate_durations(spark):
    durations_by_kind = {
        "equal": [60] * 3,
        "close": [50_000, 50_001],
        "one short": [50_000] * 400 + [1],
        "one long": [1] * 400 + [50_000],
    }
    intervals = [
        (machine, day * DAY, day * DAY + seconds)
        for machine, durations in enumerate(durations_by_kind.values())
        for day, seconds in enumerate(durations)
    ]
    inventory = [
        (machine, None, None, None, kind)
        for machine, kind in enumerate(durations_by_kind)
    ]
    fits = distributions.weibull_fit(
        fleets.feed(spark, intervals), fleets.create_df(spark, "machines", inventory)
    ).collect()
    assert len(fits) == len(durations_by_kind)
    for fit in fits:
        assert_weibull_optimum(fit, durations_by_kind[fit.kind])


def test_fewer_schedules_than_clusters(spark, tmp_path):
    feed_df = fleets.feed(spark, [(1, 0, 60), (2, 0, 90)])
    empty_dfs = (fleets.create_df(spark, name, []) for name in ("machines", "sites"))
    path = str(tmp_path / "clusters")
    assignments_df = schedules.cluster_patterns(
        schedules.weekly_patterns(feed_df, *empty_dfs), path
    )
    assert collect_sorted_rows(assignments_df) == [(1, 72, 0, 0.0), (2, 72, 0, 0.0)]
    assert collect_sorted_rows(spark.read.parquet(path)) == [
        (0, 2, [float(hour == 72) for hour in range(168)])
    ]


def test_forecast_tuning_does_not_leak_future_data(spark):
    def tune_params(up_seconds_expr: str):
        history_df = spark.range(400).selectExpr(
            "1 site_id", "id day_no", f"{up_seconds_expr} up_seconds"
        )
        return capacity_forecast.tune(history_df, from_day=350, weeks=4)

    noise_expr = "pmod(hash(id), 9000)"
    assert (
        tune_params(f"if(id < 350, id, {noise_expr})")
        == tune_params("id")
        != tune_params(noise_expr)
    )
    assert tune_params(noise_expr) == (0.9, 0.0) and tune_params("id")[1] == 1.0
