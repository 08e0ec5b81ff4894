"""Tail probabilities of Student's t and F distributions.

These are applied to aggregated rows only (one row per group), through a
vectorised pandas UDF. The regularised incomplete beta function is evaluated
with the continued fraction of Lentz's method on NumPy arrays.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def _betacf(a, b, x, iters: int = 300):
    tiny = 1e-300
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b) for arrays (NaN where undefined)."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.full(np.broadcast(a, b, x).shape, np.nan)
    a, b, x = np.broadcast_arrays(a, b, x)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        lbeta = (_lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi)).astype(float)
        front = np.exp(lbeta + ai * np.log(xi) + bi * np.log1p(-xi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = res
    return out


def t_two_sided_p(t, df):
    """P(|T| > |t|) for Student's t with df degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f, d1, d2):
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series(
        f_upper_p(
            f.to_numpy(dtype=float, na_value=np.nan),
            d1.to_numpy(dtype=float, na_value=np.nan),
            d2.to_numpy(dtype=float, na_value=np.nan),
        )
    )


def t_test_p(t: Column, df: Column) -> Column:
    """Two-sided p-value column; null where t or df is null or undefined."""
    p = _t_p_udf(t, df)
    return F.when(t.isNotNull() & df.isNotNull() & ~F.isnan(p), p)


def f_test_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail F p-value column; null where undefined."""
    p = _f_p_udf(f, d1, d2)
    return F.when(f.isNotNull() & ~F.isnan(p), p)
