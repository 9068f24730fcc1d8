"""Statistical helpers: normal confidence intervals, exact percentiles, t-test p-values, binning."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z95 = 1.96


def col_(x: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(x) if isinstance(x, str) else x


def normal_ci(mean: str | Column, std: str | Column, n: str | Column, z: float = Z95) -> tuple[Column, Column]:
    """mean ∓ z · sample std / √n; NULL when n < 2 (the std is then undefined)."""
    m, s, k = col_(mean), col_(std), col_(n)
    half = F.when(k >= 2, F.lit(z) * s / F.sqrt(k.cast("double")))
    return m - half, m + half


def significant(lo: Column, hi: Column) -> Column:
    """'YES' when the interval excludes zero, else 'NO'."""
    return F.when((hi < 0) | (lo > 0), F.lit("YES")).otherwise(F.lit("NO"))


SKETCH_ACCURACY = 10000


def quantile(x: str | Column, q: float | Sequence[float], approx: bool = False,
             accuracy: int = SKETCH_ACCURACY) -> Column:
    """Percentile(s) of a column within each group.

    Exact by default: linear interpolation at position q·(n−1), as NumPy
    does. Spark keeps a value → count map per group for this, partial
    aggregated, which is fine for groups with a bounded number of distinct
    values. For very large groups of continuous values set `approx`: a
    bounded sketch whose rank error is at most n / `accuracy` and whose
    answers are values of the group.
    """
    many = isinstance(q, (list, tuple))
    if approx:
        return F.percentile_approx(col_(x), list(map(float, q)) if many else float(q), accuracy)
    if many:
        return F.percentile(col_(x), F.array(*[F.lit(float(v)) for v in q]))
    return F.percentile(col_(x), F.lit(float(q)))


def cut_right_closed(x: str | Column, edges: Sequence[float]) -> Column:
    """Label of the right-closed bin (a, b] holding x, NULL outside or for NULL.

    Labels are written '(a, b]' with integer edges. `width_bucket` cannot be
    used: it is left-closed.
    """
    v = col_(x)
    out = F.lit(None).cast("string")
    for a, b in reversed(list(zip(edges[:-1], edges[1:]))):
        out = F.when((v > a) & (v <= b), F.lit(f"({int(a)}, {int(b)}]")).otherwise(out)
    return out


def _t_pvalue_fn():
    """Build a self-contained two-sided Student's t p-value function.

    Everything it needs is defined inside, so the function is shipped to
    Python workers by value and does not need this package installed there.
    """
    import math as _m

    def betacf(a, b, x):
        tiny = 1e-300
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        cc, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, 400):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            cc = 1.0 + aa / cc
            cc = cc if abs(cc) > tiny else tiny
            h *= d * cc
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            cc = 1.0 + aa / cc
            cc = cc if abs(cc) > tiny else tiny
            delta = d * cc
            h *= delta
            if abs(delta - 1.0) < 1e-15:
                break
        return h

    def inc_beta(a, b, x):
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        front = _m.exp(_m.lgamma(a + b) - _m.lgamma(a) - _m.lgamma(b) + a * _m.log(x) + b * _m.log1p(-x))
        if x < (a + 1.0) / (a + b + 2.0):
            return front * betacf(a, b, x) / a
        return 1.0 - front * betacf(b, a, 1.0 - x) / b

    def p_two_sided(t, dof):
        if t is None or dof is None or not _m.isfinite(t) or dof <= 0:
            return float("nan")
        return inc_beta(dof / 2.0, 0.5, dof / (dof + t * t))

    return p_two_sided


t_two_sided_p = _t_pvalue_fn()


def t_pvalue(t: Column, dof: Column) -> Column:
    """Two-sided Student's t p-value as a vectorised UDF; meant for a few aggregated rows."""
    fn = _t_pvalue_fn()

    def run(ts: pd.Series, ds: pd.Series) -> pd.Series:
        return pd.Series([fn(float(a), float(b)) if pd.notna(a) and pd.notna(b) else None
                          for a, b in zip(ts, ds)], dtype="float64")

    return F.pandas_udf(run, T.DoubleType())(t, dof)
