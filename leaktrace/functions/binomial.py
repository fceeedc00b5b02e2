"""Binomial probabilities to nearly double precision, for any number of trials (Loader, 2000)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

# Terms more than _DEVIATIONS standard deviations plus _STEPS steps past the first are negligible in double precision.
_DEVIATIONS, _STEPS = 10, 50


def _stirling_error(n: Column) -> Column:
    """Return ``ln n!`` minus its Stirling approximation."""
    exact = (
        log(factorial(n.cast("int"))) - (n + 0.5) * log(n) + n - math.log(math.tau) / 2
    )
    n_sq = F.pow(n, 2)
    return when(n <= 20, exact).otherwise(
        (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / n_sq) / n_sq) / n_sq) / n
    )


def binomial_pmf(k: Column, n: Column, p: Column) -> Column:
    """Return the probability of exactly ``k`` successes in ``n`` trials. Requires ``0 < p < 1``."""
    failures, excess = n - k, k - n * p
    deviance = k * log1p(excess / (n * p)) + failures * log1p(-excess / (n * (1 - p)))
    correction = _stirling_error(n) - _stirling_error(k) - _stirling_error(failures)
    return (
        when(k == 0, exp(n * log1p(-p)))
        .when(failures == 0, F.pow(p, n))
        .otherwise(exp(correction - deviance) * sqrt(n / (math.tau * k * failures)))
    )


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Return the upper tail ``P(X >= k)``. Terms are summed on the side away from the mean, where they decay."""
    max_offset = ceil(_DEVIATIONS * sqrt(n * p * (1 - p))) + _STEPS

    def sum_pmf(start: Column, stop: Column) -> Column:
        return aggregate(
            sequence(start, stop), lit(0.0), lambda acc, x: acc + binomial_pmf(x, n, p)
        )

    return (
        when((k == 0) | (p == 1), 1.0)
        .when(p == 0, 0.0)
        .when(k > n * p, sum_pmf(least(k + max_offset, n), k))
        .otherwise(1 - sum_pmf(greatest(k - max_offset, lit(0)), k - 1))
    )
