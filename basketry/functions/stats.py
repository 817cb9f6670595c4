"""Statistical helpers.

Column expressions stay inside whole-stage codegen; the tail probabilities of
the KS and chi-square tests run in plain Python on an already aggregated row.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F

# 95 % quantile of the standard normal distribution.
Z_95 = 1.6448536269514722


# The tail erfc(z) is t * exp(-z * z + P(t)) with t = 2 / (2 + z), where P is smooth. P is
# interpolated once from the exact function, for z up to 26, beyond which the tail is zero in effect.
_TAIL_END = 26.0
_T_LEAST = 2 / (2 + _TAIL_END)


def _tail_exponent(x: np.ndarray) -> np.ndarray:
    t = (x + 1) / 2 * (1 - _T_LEAST) + _T_LEAST
    return np.array([math.log(math.erfc(2 / u - 2)) + (2 / u - 2) ** 2 - math.log(u) for u in t])


_TAIL_TERMS = chebyshev.cheb2poly(chebyshev.chebinterpolate(_tail_exponent, 24)).tolist()


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function of a double column, to a relative error below 1e-13 from -6 to 6."""
    z = F.least(F.abs(x) / math.sqrt(2), F.lit(_TAIL_END))
    t = F.lit(2.0) / (z + 2.0)
    at = (t - _T_LEAST) * (2 / (1 - _T_LEAST)) - 1.0
    exponent = F.lit(_TAIL_TERMS[-1])
    for term in reversed(_TAIL_TERMS[:-1]):
        exponent = exponent * at + term
    tail = t * F.exp(exponent - z * z) / 2
    return F.when(x.isNull(), None).when(x >= 0, F.lit(1.0) - tail).otherwise(tail)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def kolmogorov_q(x: float) -> float:
    """Asymptotic Kolmogorov tail Q(x) = 2 sum (-1)^(j-1) exp(-2 j^2 x^2), in [0, 1]."""
    if x is None or x != x:
        return 1.0
    if x <= 0:
        return 1.0
    total = 0.0
    j = 1
    while True:
        term = math.exp(-2.0 * j * j * x * x)
        total += term if j % 2 == 1 else -term
        if term < 1e-18 or j > 100_000:
            break
        j += 1
    return min(1.0, max(0.0, 2.0 * total))


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series."""
    ap = a
    term = 1.0 / a
    total = term
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail probability of the chi-square distribution."""
    if statistic is None or dof is None or dof <= 0:
        return None
    if statistic <= 0:
        return 1.0
    a = dof / 2.0
    x = statistic / 2.0
    if x < a + 1.0:
        return max(0.0, min(1.0, 1.0 - _gamma_series(a, x)))
    return max(0.0, min(1.0, _gamma_fraction(a, x)))
