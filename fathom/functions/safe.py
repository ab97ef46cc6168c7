"""Column expressions for safe arithmetic and the distribution tails tests need.

Spark runs with ANSI semantics: dividing by zero raises, and ``corr`` over a
constant column raises too. Every ratio in the package therefore goes through
``try_divide`` (NULL on a zero denominator), and missing numbers are NULL, never
NaN. Spark has no ``erfc``, so the chi-square tail used by the likelihood-ratio
and Granger tests is built from a rational approximation written as a column
expression; it runs inside whole-stage code generation like any arithmetic.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8
SQRT_252 = math.sqrt(252.0)
#: The standard normal 1% quantile, Φ⁻¹(0.01).
NORMAL_Q01 = NormalDist().inv_cdf(0.01)

# Coefficients of the Chebyshev-fitted complementary error function
# (Numerical Recipes ``erfcc``; fractional error below 1.2e-7 everywhere),
# from the constant term up.
_ERFC_COEFFS = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c) -> Column:
    """NaN becomes NULL, so that NULL is the only missing value."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col_of(a), col_of(b))


def first_share(n, share: float):
    """How many of ``n`` rows are the first ``share`` of them, rounded down. Exact where the product is a whole number,
    though a share such as 0.7 has no exact binary form. ``n`` is a number or a column."""
    if isinstance(n, Column):
        return F.floor(n * share + 1e-9)
    return math.floor(n * share + 1e-9)


def erfc(x) -> Column:
    """Complementary error function as a column expression."""
    x = col_of(x)
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(_ERFC_COEFFS[-1])
    for coeff in reversed(_ERFC_COEFFS[:-1]):
        poly = F.lit(coeff) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def erfc_py(x: float) -> float:
    """The same approximation in plain Python, for driver-side constants."""
    z = abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = _ERFC_COEFFS[-1]
    for coeff in reversed(_ERFC_COEFFS[:-1]):
        poly = coeff + t * poly
    ans = t * math.exp(-z * z + poly)
    return ans if x >= 0 else 2.0 - ans


def chi2_sf(x, df: int) -> Column:
    """P(chi-square with ``df`` degrees of freedom > x), for a whole-number ``df``.

    Uses the closed forms: for even df, exp(-x/2)·Σ (x/2)^r / r!; for odd df,
    erfc(√(x/2)) + √(2x/π)·exp(-x/2)·Σ x^(r-1) / (1·3·…·(2r-1)).
    """
    x = col_of(x)
    if df < 1:
        raise ValueError("df must be a positive whole number")
    xc = F.greatest(x, F.lit(0.0))
    half = xc / 2.0
    if df % 2 == 0:
        total = F.lit(0.0)
        term = F.lit(1.0)
        for r in range(df // 2):
            if r > 0:
                term = term * half / float(r)
            total = total + term
        return F.exp(-half) * total
    base = erfc(F.sqrt(half))
    if df == 1:
        return base
    total = F.lit(0.0)
    term = F.sqrt(xc)
    for r in range(1, (df - 1) // 2 + 1):
        if r > 1:
            term = term * xc / float(2 * r - 1)
        total = total + term
    return base + F.lit(math.sqrt(2.0 / math.pi)) * F.exp(-half) * total


def pearson(x, y) -> Column:
    """Pearson correlation over pairwise-complete rows, NULL when either side is constant."""
    x, y = col_of(x), col_of(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def sign(c) -> Column:
    """-1, 0 or 1 as an integer."""
    c = col_of(c)
    return F.when(c > 0, 1).when(c < 0, -1).when(c == 0, 0).cast("int")


def attach_row(df, row):
    """``df`` with the columns of ``row``, a frame of exactly one row (an
    aggregate without grouping keys), broadcast to every partition. This is
    how a scalar statistic reaches the rows; it never pairs data rows."""
    return df.crossJoin(F.broadcast(row))
