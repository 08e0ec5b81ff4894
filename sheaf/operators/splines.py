"""Spline knots fitted to the data and B-spline basis features.

Knots per feature blend a uniform grid over the observed range (padded by a
small margin) with order statistics at evenly spaced ranks, then extend by
``order`` uniform steps on each side. The order statistics come from the
distributed rank of :mod:`sheaf.operators.prefix`, so fitting never sorts a
feature in one task. The basis is the Cox-de Boor recursion written as
column expressions over literal knots, evaluated in the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.operators.prefix import running_totals


def order_statistics(long: DataFrame, by: Sequence[str], value: str, positions: Column) -> DataFrame:
    """Values at 0-based ranks ``positions`` (an array column computed from ``n``) per group.

    ``positions`` may use the column ``n`` (non-null values in the group).
    Returns (by..., j, position, value) for each entry j of the array.
    """
    by = list(by)
    vals = long.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("__c")
    )
    cum = running_totals(vals, by, value, ["__c"])
    start = F.col("cum___c") - F.col("__c")
    end = F.col("cum___c")
    with_pos = cum.withColumn("n", F.col("tot___c")).withColumn("__pos", positions)
    hits = with_pos.select(*by, value, start.alias("__s"), end.alias("__e"),
                           F.posexplode("__pos").alias("j", "position"))
    return hits.where((F.col("position") >= F.col("__s")) & (F.col("position") < F.col("__e"))).select(
        *by, "j", "position", value
    )


def fit_knots(long: DataFrame, feature: str = "feature", value: str = "value", grid: int = 5, order: int = 3,
              eps: float = 0.02, margin: float = 0.01) -> DataFrame:
    """(feature, knot_index, knot, n): grid + 1 + 2 * order knots per feature.

    Inner knot j blends eps x (min - margin + j x step) with (1 - eps) x the
    value at rank floor(j (n - 1) / grid), step = (max - min + 2 margin) / grid;
    ``order`` steps pad each end.
    """
    positions = F.transform(F.sequence(F.lit(0), F.lit(grid)), lambda j: F.floor(j * (F.col("n") - 1) / grid))
    stats = order_statistics(long, [feature], value, positions)
    rng = long.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(feature).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(F.lit(1)).alias("n")
    )
    j = stats.join(rng, feature)
    step = (F.col("hi") - F.col("lo") + 2 * margin) / grid
    inner = j.select(
        feature, "n", step.alias("step"), F.col("j").alias("i"),
        (F.lit(eps) * (F.col("lo") - margin + F.col("j") * step) + F.lit(1 - eps) * F.col(value)).alias("knot"),
    )
    first = inner.where(F.col("i") == 0)
    last = inner.where(F.col("i") == grid)
    pads = [
        first.select(feature, "n", F.lit(-k).alias("i"), (F.col("knot") - F.col("step") * k).alias("knot"))
        for k in range(order, 0, -1)
    ] + [
        last.select(feature, "n", F.lit(grid + k).alias("i"), (F.col("knot") + F.col("step") * k).alias("knot"))
        for k in range(1, order + 1)
    ]
    out = inner.select(feature, "n", "i", "knot")
    for p in pads:
        out = out.unionByName(p)
    return out.select(feature, (F.col("i") + order).cast("int").alias("knot_index"), "knot",
                      F.col("n").cast("bigint"))


def bspline_basis(x: Column, knots: Sequence[float], order: int = 3) -> list[Column]:
    """The len(knots) - order - 1 B-spline basis values of x (zero outside the knots)."""
    g = [float(k) for k in knots]
    b = [F.when((x >= g[i]) & (x < g[i + 1]), 1.0).otherwise(0.0) for i in range(len(g) - 1)]
    for k in range(1, order + 1):
        nxt = []
        for i in range(len(g) - 1 - k):
            left = (x - g[i]) / (g[i + k] - g[i]) * b[i] if g[i + k] != g[i] else F.lit(0.0)
            right = (g[i + k + 1] - x) / (g[i + k + 1] - g[i + 1]) * b[i + 1] if g[i + k + 1] != g[i + 1] else F.lit(0.0)
            nxt.append(left + right)
        b = nxt
    return [F.coalesce(v, F.lit(0.0)) for v in b]


def knots_by_feature(knots: DataFrame) -> dict[str, list[float]]:
    """Knots as literals per feature (a few values per feature) for building basis expressions."""
    out: dict[str, list[float]] = {}
    for r in knots.orderBy("feature", "knot_index").collect():
        out.setdefault(r["feature"], []).append(float(r["knot"]))
    return out
