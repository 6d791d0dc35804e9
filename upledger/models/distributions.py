"""Maximum-likelihood fits to session and outage lengths.

Spark aggregates the log lengths into a fine-grained histogram and each iterative solver runs on
that, so the trace is read only once. Regardless of trace size, a machine kind has at most 5,121
bins for the Weibull fit and 22,400 for the mixture.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    rint,
    struct,
    try_divide,
    when,
)

from upledger.analytics.reliability import session_lengths
from upledger.operators import spans
from upledger.operators.feed import filter_by_machines, up_spans
from upledger.sources.scratch import materialize

WEIBULL_BINS_PER_UNIT = 64
WEIBULL_MOMENTS = 12
# Normalized log lengths below this have weights under exp(-80) and are clamped to the lowest bin.
WEIBULL_FLOOR = -80.0

MIXTURE_BINS_PER_UNIT = 1024
MIXTURE_MIN_LENGTHS = 10
MIXTURE_MIN_STDDEV = 0.01
MIXTURE_TOLERANCE = 1e-7
# Minimum log-likelihood gain per outage. Stops EM on a ridge, where the parameters keep drifting.
MIXTURE_MIN_GAIN = 1e-12


def weibull_fit(feed: DataFrame, machines: DataFrame) -> DataFrame:
    """Fit the Weibull ``shape`` and ``scale_seconds`` to each machine kind's session lengths.

    A shape below 1 means the hazard rate decreases the longer a machine has run. Both parameters
    are null for a kind with a single distinct length.

    Log lengths are normalized as ``z = (x - max) / (max - mean)``. The likelihood needs only sums
    of ``exp(k * z)``, which a short Taylor series around each bin's centre approximates to double
    precision for every feasible k.
    """
    lengths = materialize(
        session_lengths(feed, machines)
        .groupBy("kind", "seconds")
        .agg(count("*").alias("n"))
    ).withColumn("group", struct("kind"))
    log_length = log("seconds")
    kind_stats = lengths.groupBy("group").agg(
        F.max(log_length).alias("top"),
        when(
            count("*") > 1,
            F.max(log_length) - F.sum(col("n") * log_length) / F.sum("n"),
        ).alias("unit"),
    )
    z = greatest(try_divide(log_length - col("top"), "unit"), lit(WEIBULL_FLOOR))
    centre = rint(z * WEIBULL_BINS_PER_UNIT) / WEIBULL_BINS_PER_UNIT
    moments = (
        F.sum(col("n") * F.pow("offset", power)) for power in range(WEIBULL_MOMENTS)
    )
    return (
        lengths.join(kind_stats, "group")
        .withColumns({"centre": centre, "offset": z - centre})
        .groupBy("kind", "top", "unit", "centre")
        .agg(F.sum("n").alias("n"), array(*moments).alias("moments"))
        .groupBy("kind")
        .applyInPandas(
            _solve_weibull,
            "kind string, sessions bigint, shape double, scale_seconds double",
        )
    )


def outage_mixture_fit(
    feed: DataFrame, machines: DataFrame, kind: str = "server"
) -> DataFrame:
    """Fit a two-component Gaussian mixture to one machine kind's log outage lengths.

    The ``short`` and ``long`` components separate quick reboots from repairs. The result is empty
    if there are too few distinct lengths.
    """
    kind_spans = filter_by_machines(up_spans(feed), machines.where(col("kind") == kind))
    log_length = log("seconds")
    return (
        spans.gaps(spans.merge(kind_spans, "machine_id"))
        .groupBy(spans.length().alias("seconds"))
        .agg(count("*").alias("n"))
        .groupBy(floor(log_length * MIXTURE_BINS_PER_UNIT).alias("bin"))
        .agg(
            count("*").alias("lengths"),
            F.sum("n").alias("n"),
            F.sum(col("n") * log_length).alias("log_sum"),
            F.sum(col("n") * log_length * log_length).alias("square_sum"),
        )
        .groupBy(lit(kind))
        .applyInPandas(
            _solve_mixture,
            "component string, outages bigint, weight double, mean_log double, stddev_log double",
        )
    )


def _solve_weibull(bins: pd.DataFrame) -> pd.DataFrame:
    """Solve the likelihood equation by bisection; its root lies between 1 and 1 + ln(sessions)."""
    kind, max_log, unit = bins.iloc[0][["kind", "top", "unit"]]
    num_sessions = int(bins["n"].sum())
    fit = {"kind": kind, "sessions": num_sessions, "shape": None, "scale_seconds": None}
    if unit > 0:
        centres = bins["centre"].to_numpy()
        moments = np.stack(bins["moments"])

        def compute_weighted_stats(k: float) -> tuple[float, float]:
            coeffs = [
                k**power / math.factorial(power) for power in range(WEIBULL_MOMENTS - 1)
            ]
            centre_weights = np.exp(k * centres)
            weights = centre_weights * (moments[:, :-1] @ coeffs)
            weighted_sum = weights @ centres + centre_weights @ (
                moments[:, 1:] @ coeffs
            )
            return weights.sum(), weighted_sum / weights.sum()

        low, high = 1.0, 1.0 + math.log(num_sessions)
        while low < (k := (low + high) / 2) < high:
            low, high = (
                (k, high) if compute_weighted_stats(k)[1] + 1 < 1 / k else (low, k)
            )
        fit["shape"] = k / unit
        fit["scale_seconds"] = math.exp(
            max_log + math.log(compute_weighted_stats(k)[0] / num_sessions) * unit / k
        )
    return pd.DataFrame([fit])


def _solve_mixture(bins: pd.DataFrame) -> pd.DataFrame:
    """Run EM from several initializations and return the fit with the highest likelihood.

    The uniform initialization covers the case of a single Gaussian.
    """
    if bins["lengths"].sum() < MIXTURE_MIN_LENGTHS:
        return pd.DataFrame()
    bins = bins.sort_values("bin")
    num_outages = int(bins["n"].sum())
    midpoint_cdf = ((bins["n"].cumsum() - bins["n"] / 2) / num_outages).to_numpy()
    inits = [np.where(midpoint_cdf < split, 0.99, 0.01) for split in (0.25, 0.5, 0.75)]
    fits = [
        _expectation_maximisation(bins, init)
        for init in (*inits, np.full(len(bins), 0.5))
    ]
    _, best_params = max(fits, key=lambda fit: fit[0])
    components = pd.DataFrame(best_params, columns=["weight", "mean_log", "stddev_log"])
    return components.sort_values("mean_log").assign(
        component=["short", "long"], outages=num_outages
    )


def _expectation_maximisation(
    bins: pd.DataFrame, init_resp: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM to convergence and return the log-likelihood and the parameters.

    ``init_resp`` is the first component's initial responsibility for each bin. No iteration limit
    is needed: the likelihood is bounded, and every step but the last raises it by a minimum gain.
    """
    n, log_sum, square_sum = (
        bins[name].to_numpy(float) for name in ("n", "log_sum", "square_sum")
    )
    resp = np.stack([init_resp, 1 - init_resp])
    params = np.zeros((2, 3))
    log_likelihood = -math.inf
    while True:
        sizes = (resp * n).sum(axis=1, keepdims=True)
        means = (resp * log_sum).sum(axis=1, keepdims=True) / sizes
        variances = (resp * square_sum).sum(axis=1, keepdims=True) / sizes - means**2
        stddevs = np.sqrt(np.maximum(variances, MIXTURE_MIN_STDDEV**2))
        weights = sizes / n.sum()
        log_joint = (
            np.log(weights / stddevs) - ((log_sum / n - means) / stddevs) ** 2 / 2
        )
        log_density = np.logaddexp(*log_joint)
        resp = np.exp(log_joint - log_density)
        prev_params = params
        params = np.hstack([weights, means, stddevs])
        prev_log_likelihood = log_likelihood
        log_likelihood = float(n @ log_density)
        converged = np.abs(params - prev_params).max() < MIXTURE_TOLERANCE
        if (
            converged
            or not log_likelihood - prev_log_likelihood >= MIXTURE_MIN_GAIN * n.sum()
        ):
            return log_likelihood, params
