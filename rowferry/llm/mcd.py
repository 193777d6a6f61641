"""Minimum-covariance-determinant estimates for any number of groups, with built-in functions only.

The estimate is the mean and covariance of the share of a group's vectors whose covariance has the
least determinant. It is approached by concentration steps (Rousseeuw and Van Driessen, "A fast
algorithm for the minimum covariance determinant estimator", 1999): the vectors nearest to the
present estimate give the next, and the determinant falls with every step.

A step is one aggregation. The vectors' moments are summed in narrow rings of distance, and rings
are taken from the inside until the share is full, the last one in part. Only rings, of which a
group has a bounded number, are ever brought together, so a hot group costs no more than others.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.frames import materialize
from rowferry.session import Workspace

_RINGS_PER_E = 16
# The steps end when no group's log-determinant falls by more than this.
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    variance = 2 / (9 * degrees)
    return (
        degrees
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    )


def squared_mahalanobis(vector: str, estimate: str, size: int) -> Column:
    """The squared Mahalanobis distance between an array column and an estimate's struct column."""
    gaps = [f"({vector}[{i}] - {estimate}.center[{i}])" for i in range(size)]
    terms = (
        f"{1 + (i != j)} * {estimate}.precision[{i * size + j}] * {gaps[i]} * {gaps[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return F.expr(" + ".join(terms))


def robust_estimates(
    points: DataFrame,
    size: int,
    support: float,
    floor: float,
    max_steps: int,
    work: Workspace,
) -> DataFrame:
    """(group, estimate) for rows of a `group` and an array `x` of `size` numbers.

    An estimate has the group's `n_rows`, a `center` and `precision`, the inverse covariance row by
    row. It rests on the `support` share of the rows, found from two starts: all rows' mean and
    covariance, and a ball around the medians. The one with the smaller determinant is widened to
    fit normal data. `floor` squared is added to every variance, so a constant statistic is no harm.
    """
    start = F.col("start")
    medians = F.array(
        *(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size))
    )
    totals = points.groupBy("group").agg(
        *_moment_aggregates(size), medians.alias("medians")
    )
    ball = F.struct(
        F.col("medians").alias("center"),
        F.lit([float(i == j) for i, j in product(range(size), repeat=2)]).alias(
            "precision"
        ),
        F.lit(float("inf")).alias("log_det"),
    )
    starts = F.posexplode(F.array(_estimate_from_moments(size, floor), ball)).alias(
        "start", "estimate"
    )
    estimates = materialize(totals.select("group", starts), work)
    for _ in range(max_steps):
        estimates = materialize(
            _concentration_step(points.join(estimates, "group"), size, support, floor),
            work,
        )
        if estimates.filter(
            F.col("before") - F.col("estimate.log_det") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    widening = F.greatest(F.col("median") / chi_square_quantile(0.5, size), F.lit(1.0))
    precision = F.transform("estimate.precision", lambda entry: entry / widening).alias(
        "precision"
    )
    widened = F.struct("n_rows", "estimate.center", precision)
    best = F.min_by(widened, F.struct("estimate.log_det", start))
    return estimates.groupBy("group").agg(best.alias("estimate"))


def _concentration_step(
    points: DataFrame, size: int, support: float, floor: float
) -> DataFrame:
    ring = F.floor(
        F.log1p(squared_mahalanobis("x", "estimate", size) * 1e4) * _RINGS_PER_E
    )
    rings = points.groupBy("group", "start", ring.alias("ring")).agg(
        *_moment_aggregates(size), F.max("estimate.log_det").alias("before")
    )
    group = Window.partitionBy("group", "start").orderBy("ring")
    inside = F.sum("n").over(group) - F.col("n")
    n_rows = F.sum("n").over(Window.partitionBy("group", "start"))
    rings = rings.select("*", inside.alias("inside"), n_rows.alias("n_rows"))
    part = F.least(
        (F.ceil(support * F.col("n_rows")) - F.col("inside")) / F.col("n"), F.lit(1.0)
    )
    sums = [F.expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(size)]
    middle = F.max(F.when(2 * F.col("inside") < F.col("n_rows"), F.col("ring")))
    subsets = (
        rings.withColumn("part", part)
        .filter("part > 0")
        .groupBy("group", "start", "n_rows", "before")
        .agg(*sums, (F.expm1((middle + 0.5) / _RINGS_PER_E) / 1e4).alias("median"))
    )
    estimate = _estimate_from_moments(size, floor).alias("estimate")
    return subsets.select("group", "start", "n_rows", "before", "median", estimate)


def _moment_terms(size: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(size), 2)
    firsts = {f"s_{i}": f"x[{i}]" for i in range(size)}
    return {"n": "1"} | firsts | {f"s_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}


def _moment_aggregates(size: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(size).items()
    ]


def _estimate_from_moments(size: int, floor: float) -> Column:
    """(center, precision, log_det) from moments. Gauss-Jordan pivoting inverts the covariance."""
    center = ", ".join(f"s_{i} / n" for i in range(size))
    covariance = ", ".join(
        f"s_{min(i, j)}_{max(i, j)} / n - s_{i} * s_{j} / n / n + {floor**2 * (i == j)}D"
        for i, j in product(range(size), repeat=2)
    )
    pivot = f"m.a[k * {size + 1}]"
    row = f"int(at div {size})"
    column = f"at % {size}"
    return F.expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('a', array({covariance}), 'log_det', 0D),
            (m, k) -> named_struct(
                'a', transform(m.a, (entry, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN entry / {pivot}
                    WHEN {column} = k THEN -entry / {pivot}
                    ELSE entry - m.a[{row} * {size} + k] * m.a[k * {size} + {column}] / {pivot}
                    END),
                'log_det', m.log_det + ln({pivot})),
            m -> named_struct('center', array({center}), 'precision', m.a, 'log_det', m.log_det))
    """)
