"""Array-column maths: arg-max, softmax, sigmoid, clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(c) -> Column:
    """0-based index of the largest element, lowest index on ties; null for empty arrays."""
    a = _col(c)
    return F.when(F.size(a) > 0, F.array_position(a, F.array_max(a)).cast("int") - 1)


def softmax(c) -> Column:
    """Softmax of a numeric array, shifted by its maximum for stability."""
    a = _col(c)
    m = F.array_max(a)
    e = F.transform(a, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def sigmoid(c) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def clip_prob(c, eps: float = 1e-15) -> Column:
    return F.least(F.greatest(_col(c), F.lit(eps)), F.lit(1.0 - eps))


def array_mean(c) -> Column:
    a = _col(c)
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)
