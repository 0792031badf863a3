"""Minimum covariance determinant (MCD) estimates for any number of groups at once, in plain Spark SQL.

A group's estimate is the mean and covariance of the most concentrated subset containing a given fraction of its points.
It is found by running concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initializations
and keeping the result with the smaller determinant. A variance floor keeps the estimate defined when most points have
the same value in a coordinate (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

Points have a ``scope`` and coordinates ``x0``, ``x1``, ... An estimate has a ``scope``, the centre ``m0``, ``m1``, ...,
the Cholesky factor ``l0_0``, ``l1_0``, ... of its covariance, and ``log_det``. Estimates are never collected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.corpus import materialize_to_parquet
from evenkeel.operators.skew import skew_aware_left_join

INIT_METHODS = ("mean", "median")
# Distance bins per log unit. Points whose squared distances are within about one part in this many share a bin.
RESOLUTION = 50


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that covers the fraction ``share`` of normally distributed points."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Fit an MCD estimate for each scope on the most concentrated ``support`` fraction of its points.

    ``min_stddevs`` gives the minimum standard deviation of each coordinate. Each step scans the points once.
    Iteration stops when no log-determinant decreases by more than ``tolerance``.
    """
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, len(min_stddevs)), len(min_stddevs) + 2
    )
    points_per_init = points.withColumn("start", F.explode(F.lit(list(INIT_METHODS))))
    estimates = materialize_to_parquet(_initial_estimates(points, min_stddevs))
    for step in range(max_steps):
        distances = with_distance(
            points_per_init, estimates, len(min_stddevs), ("scope", "start")
        )
        estimates = materialize_to_parquet(
            _estimates_from_moments(
                _central_moments(distances, len(min_stddevs), support),
                min_stddevs,
                consistency_factor,
            )
        )
        if (
            step
            and estimates.filter(
                F.col("last_log_det") - F.col("log_det") > tolerance
            ).isEmpty()
        ):
            break
    best_estimate = F.min_by(
        F.struct("*"), F.struct(F.round("log_det", 9), "start")
    ).alias("best")
    return (
        estimates.groupBy("scope")
        .agg(best_estimate)
        .select("best.*")
        .drop("start", "last_log_det")
    )


def with_distance(
    points: DataFrame,
    estimates: DataFrame,
    width: int,
    keys: Sequence[str] = ("scope",),
) -> DataFrame:
    """Add the matching estimate's ``log_det`` and each point's Mahalanobis ``squared_distance``, or nulls if unmatched.

    Points need a ``doc_id``, which spreads a skewed scope across tasks when the estimates are too large to broadcast.
    """
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
        for i in range(width)
    ]
    squared_distance = F.expr(" + ".join(f"z{i} * z{i}" for i in range(width))).alias(
        "squared_distance"
    )
    joined = skew_aware_left_join(points, estimates, keys, F.col("doc_id"))
    return joined.selectExpr("*", *whitened).select(
        *points.columns, "log_det", squared_distance
    )


def _lower_triangle(width: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(width) for j in range(i + 1)]


def _initial_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Build two diagonal initial estimates per scope: mean with standard deviation, and median with scaled IQR."""
    agg_exprs = []
    select_exprs = [
        f"0D AS l{i}_{j}" for i, j in _lower_triangle(len(min_stddevs)) if i != j
    ]
    for i, min_stddev in enumerate(min_stddevs):
        quartiles = f"percentile_approx(x{i}, array(0.25, 0.5, 0.75), 100) AS q{i}"
        agg_exprs += [f"avg(x{i}) AS mean{i}", f"stddev_pop(x{i}) AS sd{i}", quartiles]
        select_exprs += [
            f"if(start = 'mean', mean{i}, q{i}[1]) AS m{i}",
            f"hypot(if(start = 'mean', sd{i}, (q{i}[2] - q{i}[0]) / 1.349D), {min_stddev}D) AS l{i}_{i}",
        ]
    init_stats = (
        points.groupBy("scope")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("start", F.explode(F.lit(list(INIT_METHODS))))
    )
    return init_stats.selectExpr(
        "scope", "start", "double(NULL) AS log_det", *select_exprs
    )


def _central_moments(distances: DataFrame, width: int, support: float) -> DataFrame:
    """Compute the first and second moments of the points nearest to each estimate.

    To avoid sorting each group, points are aggregated into narrow distance bins. Bins are included in ascending
    order until ``support`` is reached, and the last one gets a fractional weight.
    """
    terms = {f"m{i}": f"x{i}" for i in range(width)} | {
        f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle(width)
    }
    distance_bin = F.floor(F.log1p("squared_distance") * RESOLUTION).alias("shell")
    bins = distances.groupBy(
        "scope", "start", F.col("log_det").alias("last_log_det"), distance_bin
    ).agg(
        F.count("*").alias("n"),
        *[F.expr(f"sum({term}) AS {name}") for name, term in terms.items()],
    )
    estimate_window = Window.partitionBy("scope", "start")
    n_needed = F.ceil(F.sum("n").over(estimate_window) * support) - (
        F.sum("n").over(estimate_window.orderBy("shell")) - F.col("n")
    )
    support_bins = bins.withColumn(
        "share", F.least(n_needed / F.col("n"), F.lit(1.0))
    ).filter("share > 0")
    return support_bins.groupBy("scope", "start", "last_log_det").agg(
        *[F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms]
    )


def _estimates_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], consistency_factor: float
) -> DataFrame:
    """Convert moments to estimates. ``consistency_factor`` corrects for the tails excluded from the subset."""
    width, cholesky_exprs = len(min_stddevs), []
    for i, j in _lower_triangle(width):
        residual = f"{consistency_factor}D * (s{i}_{j} - m{i} * m{j})" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )
        entry = (
            f"sqrt({residual} + {min_stddevs[i] ** 2}D)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        cholesky_exprs.append(f"{entry} AS l{i}_{j}")
    log_det = f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(width))}) AS log_det"
    return moments.selectExpr(
        "scope",
        "start",
        "last_log_det",
        *[f"m{i}" for i in range(width)],
        *cholesky_exprs,
        log_det,
    )
