"""Distribution tails for the experiment tests.

Neither Spark nor the Python standard library has Student-t or binomial
tails, and SciPy is not a dependency, so the regularized incomplete beta
function is evaluated here with its continued fraction (modified Lentz).
These helpers only ever run on aggregated rows (one per arm, segment or day),
wrapped as Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 200_000


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"the beta function of ({a}, {b}) at {x} did not converge")


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with df degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return min(1.0, regularized_beta(df / (df + t * t), df / 2.0, 0.5))


def t_quantile(prob: float, df: float) -> float:
    """Upper quantile q with P(T <= q) = prob, for prob > 0.5, by bisection on the tail."""
    if df is None or math.isnan(df) or df <= 0:
        return float("nan")
    target = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target and hi < 1e12:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def normal_p(z: float, alternative: str = "two-sided") -> float:
    """Standard normal p-value: both tails, or the upper tail for 'larger'."""
    if z is None or math.isnan(z):
        return float("nan")
    if alternative == "larger":
        return 0.5 * math.erfc(z / math.sqrt(2.0))
    return math.erfc(abs(z) / math.sqrt(2.0))


def binomial_cdf_half(k: int, n: int) -> float:
    """P(X <= k) for X ~ Binomial(n, 1/2)."""
    if k < 0:
        return 0.0
    if k >= n:
        return 1.0
    return regularized_beta(0.5, float(n - k), float(k + 1))


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [None if (a is None or b is None or pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b))
           for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_q975_udf(df: pd.Series) -> pd.Series:
    out = [None if (b is None or pd.isna(b)) else t_quantile(0.975, float(b)) for b in df]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _normal_two_udf(z: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else normal_p(float(a)) for a in z], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _normal_upper_udf(z: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else normal_p(float(a), "larger") for a in z], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _binom_half_udf(k: pd.Series, n: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else binomial_cdf_half(int(a), int(b)) for a, b in zip(k, n)]
    return pd.Series(out, dtype="float64")


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value column (null in, null out)."""
    return F.when(t.isNotNull() & df.isNotNull(), _t_p_udf(t.cast("double"), df.cast("double")))


def t_crit_975(df: Column) -> Column:
    """97.5th percentile of Student t with df degrees of freedom."""
    return F.when(df.isNotNull(), _t_q975_udf(df.cast("double")))


def normal_p_value(z: Column, alternative: str | Column = "two-sided") -> Column:
    alt = F.lit(alternative) if isinstance(alternative, str) else alternative
    return (F.when(z.isNull(), F.lit(None).cast("double"))
            .when(alt == "larger", _normal_upper_udf(z.cast("double")))
            .otherwise(_normal_two_udf(z.cast("double"))))


def binomial_half_cdf(k: Column, n: Column) -> Column:
    return F.when(k.isNotNull() & n.isNotNull(), _binom_half_udf(k.cast("long"), n.cast("long")))
