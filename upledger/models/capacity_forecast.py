"""Forecast each site's daily machine uptime with seasonal exponential smoothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, pmod, sequence

from upledger.functions.numbers import quotient, sum_if
from upledger.operators import timeline
from upledger.operators.feed import join_location
from upledger.sources.scratch import materialize

DECAYS = (0.1, 0.3, 0.5, 0.7, 0.9)
SHRINKAGE_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
BACKTEST_WEEKS = 26


def daily_site_uptime(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Sum ``up_seconds`` per site and day, omitting days without uptime."""
    machine_days = join_location(timeline.machine_days(feed), machines, "site_id")
    return machine_days.groupBy("site_id", "day_no").agg(
        F.sum("up_seconds").alias("up_seconds")
    )


def forecast(history: DataFrame, from_day: int, weeks: int = 4) -> DataFrame:
    """Return ``forecast_seconds`` and the actual ``up_seconds`` for whole weeks from ``from_day``.

    Each weekday's forecast is its exponentially weighted historical mean, where each week has
    ``decay`` times the weight of the next. The site's level is then shrunk toward that of the
    latest week, because machines that recently joined or left tend to have a lasting effect.
    ``tune`` selects the decay and shrinkage weight. Neither tuning nor the forecast uses uptime
    on or after ``from_day``.
    """
    history = materialize(history)
    decay, shrinkage_weight = tune(history, from_day, weeks)
    forecasts = _forecast_grid(history, [from_day], weeks, [decay], [shrinkage_weight])
    return forecasts.select("site_id", "day_no", "up_seconds", "forecast_seconds")


def tune(history: DataFrame, from_day: int, weeks: int) -> tuple[float, float]:
    """Grid-search the decay and shrinkage weight on weekly backtests ending before ``from_day``."""
    cutoffs = [from_day - 7 * (weeks + offset) for offset in range(BACKTEST_WEEKS)]
    best = (
        _forecast_grid(history, cutoffs, weeks, DECAYS, SHRINKAGE_WEIGHTS)
        .groupBy("decay", "pull")
        .agg(
            F.round(F.sum(F.abs(col("forecast_seconds") - col("up_seconds")))).alias(
                "error"
            )
        )
        .orderBy("error", "decay", "pull")
        .first()
    )
    return (
        (best.decay, best.pull)
        if best
        else (DECAYS[len(DECAYS) // 2], SHRINKAGE_WEIGHTS[len(SHRINKAGE_WEIGHTS) // 2])
    )


def _forecast_grid(
    history: DataFrame,
    cutoffs: Sequence[int],
    weeks: int,
    decays: Sequence[float],
    shrinkage_weights: Sequence[float],
) -> DataFrame:
    """Forecast each site for every combination of cutoff, decay and shrinkage weight (``pull``)."""
    cutoff = col("cutoff").cast("bigint")
    decay = col("decay")
    weeks_ago = quotient(cutoff - 1 - col("day_no"), 7)
    weekday = pmod(col("day_no") - cutoff, lit(7))
    weighted = col("up_seconds") * F.pow(decay, weeks_ago)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    drift = (sum_if(weeks_ago == 0, "up_seconds") - F.sum(weighted) / total_weight) / 7
    weekday_means = array(
        *(sum_if(weekday == day, weighted) / total_weight for day in range(7))
    )
    prediction = col("week")[weekday] + col("pull") * col("drift")
    return (
        history.withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(col("day_no") < cutoff)
        .withColumn("decay", explode(lit(list(decays))))
        .groupBy("site_id", "cutoff", "decay")
        .agg(weekday_means.alias("week"), drift.alias("drift"))
        .withColumn("day_no", explode(sequence(cutoff, cutoff + 7 * weeks - 1)))
        .join(history, ["site_id", "day_no"], "left")
        .fillna(0, ["up_seconds"])
        .withColumn("pull", explode(lit(list(shrinkage_weights))))
        .withColumn("forecast_seconds", greatest(prediction, lit(0.0)))
    )
