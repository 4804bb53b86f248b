"""P-values for the drift tests, computed on one summary row per feature rather than on the raw samples."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def kolmogorov_tail(z: Column) -> Column:
    """Return the asymptotic two-sided Kolmogorov-Smirnov p-value at z = statistic * sqrt(n * m / (n + m))."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(40)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * F.exp(-2.0 * F.pow(k * z, 2)),
    )
    return F.when(z < 0.2, 1.0).otherwise(F.least(2 * series, F.lit(1.0)))


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution with `dof` degrees of freedom.

    With h = statistic / 2 and a = dof / 2, the lower tail is the sum of
    exp(-h) * h^s / gamma(s + 1) over s = a, a + 1, ... Each term is derived from the previous one, so the
    recurrence starts at s = 0 or 1/2, where gamma is known, and tracks the current term in log space.
    """
    h, a = statistic / 2, dof / 2
    s0 = a - F.floor(a)
    log_first_term = s0 * F.log(h) - h - F.when(s0 > 0, math.lgamma(1.5)).otherwise(0.0)

    def add_term(acc: Column, step: Column) -> Column:
        return F.struct(
            (acc["log_term"] + F.log(h / (s0 + step + 1))).alias("log_term"),
            (
                acc["lower"]
                + F.when(s0 + step >= a, F.exp(acc["log_term"])).otherwise(0.0)
            ).alias("lower"),
        )

    upper_tail = F.aggregate(
        F.sequence(F.lit(0), _tail_cutoff(h).cast("int")),
        F.struct(log_first_term.alias("log_term"), F.lit(0.0).alias("lower")),
        add_term,
        lambda acc: F.greatest(1 - acc["lower"], F.lit(0.0)),
    )
    return (
        F.when((dof < 1) | (h <= 0), 1.0)
        .when(h > _tail_cutoff(a), 0.0)
        .otherwise(upper_tail)
    )


def exact_kolmogorov_tail(n: Column, m: Column, gap: Column) -> Column:
    """Return the exact two-sided p-value for the KS statistic gap / (n * m), or null if `gap` is null."""
    return F.arrow_udf(_exact_ks_p_values, "double")(n, m, gap)


def _tail_cutoff(mean: Column) -> Column:
    """Return a cutoff beyond which a gamma or Poisson tail with this mean is negligible at double precision."""
    return mean + 10 * F.sqrt(mean) + 40


def _exact_ks_p_values(n: pa.Array, m: pa.Array, gap: pa.Array) -> pa.Array:
    rows = zip(n.to_pylist(), m.to_pylist(), gap.to_pylist())
    return pa.array(
        [None if row[2] is None else _exact_ks_p_value(*row) for row in rows],
        pa.float64(),
    )


def _exact_ks_p_value(n: int, m: int, gap: int) -> float:
    """Return the fraction of interleavings of n and m items where |i * m - j * n| reaches `gap` for some prefix.

    `paths[j]` counts the lattice paths to i items of the smaller sample and j of the larger that stay below `gap`.
    A cumulative sum advances i to i + 1. Counts are rescaled by powers of two, which is exact, to avoid overflow.
    """
    n, m = sorted((n, m))
    paths, scale_exponent = np.zeros(m + 1), 0
    paths[0] = 1
    for i in range(n + 1):
        band = paths[max((i * m - gap) // n + 1, 0) : -((-i * m - gap) // n)]
        np.add.accumulate(band, out=band)
        if i % 8 == 0 and len(band):
            _, exponent = math.frexp(band[len(band) // 2])
            band *= 2.0**-exponent
            scale_exponent += exponent
    return max(
        float(
            1 - Fraction(paths[m]) * Fraction(2) ** scale_exponent / math.comb(n + m, n)
        ),
        0.0,
    )
