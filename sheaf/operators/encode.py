"""Feature encoders: fit on training rows, then transform any table.

Fitting collects only a vocabulary (distinct levels per field) or a few
moments per column; transforming is a projection, so encoded tables never
shuffle. Vocabularies are capped so that a free-text column cannot be turned
into millions of indicator columns by accident.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 10_000


def fit_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Distinct non-null values of each column as text, in code-point order."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in cols])
    ).alias("p")
    rows = df.select(pairs).select("p.f", "p.v").where(F.col("v").isNotNull()).distinct()
    counts = rows.groupBy("f").count().collect()
    for r in counts:
        if r["count"] > max_levels:
            raise ValueError(f"column {r['f']} has {r['count']} levels, more than {max_levels}")
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows.collect():
        levels[r["f"]].append(r["v"])
    return {c: sorted(v) for c, v in levels.items()}


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(field, value, count) of non-null values, one aggregation over an unpivot."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in cols])
    ).alias("p")
    return (
        df.select(pairs)
        .select("p.field", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


@dataclass
class DummyEncoder:
    """Indicator columns named ``field_level`` from a frozen vocabulary.

    ``drop_first`` drops the first level (pandas get_dummies style);
    ``drop_binary`` keeps only the second level of two-level fields.
    """

    levels: dict[str, list[str]]
    drop_first: bool = False
    drop_binary: bool = False
    kept: dict[str, list[str]] = field(init=False)

    def __post_init__(self):
        kept = {}
        for f, lv in self.levels.items():
            if self.drop_first:
                kept[f] = lv[1:]
            elif self.drop_binary and len(lv) == 2:
                kept[f] = lv[1:]
            else:
                kept[f] = list(lv)
        self.kept = kept

    @property
    def names(self) -> list[str]:
        return [f"{f}_{v}" for f, lv in self.kept.items() for v in lv]

    def columns(self) -> list[tuple[str, Column]]:
        """(name, 0/1 double) pairs; a null or unseen value gives 0 in every indicator."""
        out = []
        for f, lv in self.kept.items():
            for v in lv:
                out.append((f"{f}_{v}", F.when(F.col(f).cast("string") == F.lit(v), 1.0).otherwise(0.0)))
        return out

    def unseen(self) -> Column:
        """Names of the fields that hold a null or a level not seen at fit; empty for rows that can be encoded."""
        checks = [
            F.when(F.col(f).isNull() | ~F.col(f).cast("string").isin(*lv), F.lit(f)) for f, lv in self.levels.items()
        ]
        return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def long_form(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, Column]],
              name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot (name, expression) pairs into rows of (keys..., name, value)."""
    arr = F.array(*[F.struct(F.lit(n).alias("n"), e.cast("double").alias("v")) for n, e in pairs])
    return df.select(*keys, F.explode(arr).alias("__p")).select(
        *keys, F.col("__p.n").alias(name_col), F.col("__p.v").alias(value_col)
    )


@dataclass
class Standardizer:
    """(x - mean) / population deviation, a deviation of 0 replaced by 1."""

    stats: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Standardizer":
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols})

    def column(self, c: str, src: Column | None = None) -> Column:
        mean, sd = self.stats[c]
        x = F.col(c) if src is None else src
        if mean is None:
            return F.lit(None).cast("double")
        sd = 1.0 if (sd is None or sd == 0) else sd
        return (x.cast("double") - F.lit(mean)) / F.lit(sd)

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(c, m, (1.0 if (s is None or s == 0) else s)) for c, (m, s) in self.stats.items()],
            "feature string, mean double, deviation double",
        )


def cut_edges_columns(lo: Column, hi: Column, bins: int = 5) -> list[Column]:
    """Equal-width right-closed edges: lowest lowered by 0.1% of the range;
    a constant column is widened by 0.1% of |value| (0.001 when it is 0)."""
    same = lo == hi
    pad = F.when(lo == 0, F.lit(0.001)).otherwise(F.abs(lo) * 0.001)
    lo2 = F.when(same, lo - pad).otherwise(lo)
    hi2 = F.when(same, hi + pad).otherwise(hi)
    width = (hi2 - lo2) / bins
    edges = [lo2 + width * i for i in range(bins + 1)]
    edges[bins] = hi2
    edges[0] = F.when(same, lo2).otherwise(lo2 - (hi2 - lo2) * 0.001)
    return edges


def right_closed_bin(x: Column, edges: Column, bins: int = 5) -> Column:
    """Bin index of x for right-closed bins (e_i, e_{i+1}]: count of inner edges below x."""
    inner = F.slice(edges, 2, bins - 1)
    return F.when(x.isNotNull(), F.size(F.filter(inner, lambda e: e < x)).cast("int"))


@dataclass
class ArrayScaler:
    """Standardises every position of an ``array<double>`` column with moments fitted on training rows.

    Fitting explodes (position, value) pairs and aggregates per position, so
    the driver receives one mean and one population deviation per feature.
    """

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, col: str = "features") -> "ArrayScaler":
        stats = (
            df.select(F.posexplode(col).alias("i", "x"))
            .groupBy("i")
            .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
            .orderBy("i")
            .collect()
        )
        means = [float(r["m"]) for r in stats]
        devs = [1.0 if (r["s"] is None or r["s"] == 0) else float(r["s"]) for r in stats]
        return cls(means, devs)

    def column(self, col: str = "features") -> Column:
        m = F.array(*[F.lit(v) for v in self.means])
        s = F.array(*[F.lit(v) for v in self.deviations])
        return F.zip_with(F.zip_with(F.col(col), m, lambda x, mu: x - mu), s, lambda d, sd: d / sd)
