"""Descriptive statistics over many columns in one pass.

Profiles unpivot the table once into (column, value) pairs and aggregate, so
twenty columns cost one scan and one shuffle instead of twenty. Quantiles are
exact, by the distributed rank in :mod:`sheaf.operators.prefix`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.special import f_test_p, t_test_p
from sheaf.operators.prefix import DEFAULT_TARGET, exact_quantiles
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table


def unpivot(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), name: str = "column",
            value: str = "value", cast: str | None = None) -> DataFrame:
    """Long form (keys..., name, value) of the listed columns."""
    items = [
        F.struct(F.lit(c).alias("n"), (F.col(c).cast(cast) if cast else F.col(c)).alias("v")) for c in cols
    ]
    return df.select(*keys, F.explode(F.array(*items)).alias("__p")).select(
        *keys, F.col("__p.n").alias(name), F.col("__p.v").alias(value)
    )


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, lower-case type, table rows, non-null rows, exact distinct values."""
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString().lower()) for i, f in enumerate(fields)],
        "column string, position int, data_type string",
    )
    long = unpivot(df, [f.name for f in fields], cast="string")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_col = per_value.groupBy("column").agg(F.sum("c").alias("non_null"), F.count(F.lit(1)).alias("distinct_values"))
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    out = meta.join(per_col, "column", "left").join(rows.hint("broadcast"), how="left")
    return out.select(
        "column", "position", "data_type", "rows",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def describe_numeric(long: DataFrame, by: Sequence[str], value: str = "value",
                     target: int = DEFAULT_TARGET) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per group of a long table."""
    by = list(by)
    x = long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    moments = x.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    q = exact_quantiles(x, by, value, [0.25, 0.5, 0.75], target=target)
    qw = q.groupBy(*by).agg(
        *[F.max(F.when(F.col("q") == v, F.col("value"))).alias(n) for v, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]]
    )
    return null_safe_join(moments, qw, by, "left")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null matches null (group keys such as 'all rows' are null)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def top_values(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """count, unique, top (most frequent, smallest on ties) and freq per group; nulls ignored."""
    by = list(by)
    counts = long.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy(*by).agg(
        F.sum("c").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col(value), F.struct(-F.col("c"), F.col(value))).alias("top"),
        F.max("c").alias("freq"),
    )


def shares(long: DataFrame, by: Sequence[str], value: str = "value", out: str = "share") -> DataFrame:
    """count of each non-null value and its share within the group (shares sum to 1)."""
    by = list(by)
    counts = long.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated counts only: one row per distinct value.
    w = Window.partitionBy(*by)
    return counts.withColumn(out, F.col("count") / F.sum("count").over(w))


def pearson(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> list[Column]:
    """Aggregates giving n and Pearson r over rows where both are non-null; null when constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(F.col(a)) & ~F.isnan(F.col(b))
    xa = F.when(both, F.col(a))
    xb = F.when(both, F.col(b))
    n = F.count(xa)
    return [n.alias("n"), F.corr(xa, xb).alias("r")]


def linregress(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares slope, intercept, r, r2, slope p-value and standard error per group."""
    by = list(by)
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    g = df.where(ok).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    valid = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    r = F.when(F.col("syy") > 0, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).otherwise(F.lit(0.0))
    g = g.withColumn("slope", F.when(valid, slope)).withColumn("r", F.when(valid, r))
    g = g.withColumn("intercept", F.when(valid, F.col("my") - F.col("slope") * F.col("mx")))
    g = g.withColumn("r2", F.col("r") * F.col("r"))
    g = g.withColumn(
        "stderr",
        F.when(valid, F.sqrt(F.greatest(F.lit(0.0), (1 - F.col("r2")) * F.col("syy") / F.col("sxx") / (F.col("n") - 2)))),
    )
    df_t = (F.col("n") - 2).cast("double")
    tstat = F.when(F.col("r2") < 1, F.col("r") * F.sqrt(df_t / (1 - F.col("r2"))))
    p = F.when(valid & (F.col("r2") >= 1), F.lit(0.0)).when(valid, t_test_p(tstat, df_t))
    return g.withColumn("p_value", p)


def one_way_anova(long: DataFrame, factor: str, level: str, y: str, max_levels: int = 15) -> DataFrame:
    """F and p per factor from per-level count, mean and sum of squares; 2..max_levels levels only."""
    per_level = long.where(F.col(y).isNotNull() & F.col(level).isNotNull()).groupBy(factor, level).agg(
        F.count(F.lit(1)).alias("c"), F.avg(y).alias("m"), (F.variance(y) * (F.count(F.lit(1)) - 1)).alias("ss")
    )
    per_level = per_level.withColumn("ss", F.coalesce("ss", F.lit(0.0)))
    g = per_level.groupBy(factor).agg(
        F.count(F.lit(1)).alias("levels"),
        F.sum("c").alias("n"),
        F.sum(F.col("c") * F.col("m")).alias("sum_y"),
        F.sum(F.col("c") * F.col("m") * F.col("m")).alias("sum_cm2"),
        F.sum("ss").alias("ssw"),
    )
    g = g.where((F.col("levels") >= 2) & (F.col("levels") <= max_levels))
    ssb = F.col("sum_cm2") - F.col("sum_y") * F.col("sum_y") / F.col("n")
    d1 = (F.col("levels") - 1).cast("double")
    d2 = (F.col("n") - F.col("levels")).cast("double")
    fval = F.when((F.col("ssw") > 0) & (d2 > 0), (F.greatest(ssb, F.lit(0.0)) / d1) / (F.col("ssw") / d2))
    g = g.withColumn("f", fval)
    return g.withColumn("p_value", F.when(F.col("f").isNotNull(), f_test_p(F.col("f"), d1, d2))).select(
        factor, F.col("levels").cast("int").alias("levels"), F.col("n").cast("bigint").alias("n"), "f", "p_value"
    )


def box_stats(df: DataFrame, by: Sequence[str], y: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Quartiles, whiskers at the last points within 1.5 IQR, and the outlier count."""
    by, usable = list(by), F.col(y).isNotNull() & ~F.isnan(F.col(y))
    # the table is read once; all that follows needs only how often each value occurs
    x = write_table(df.where(usable).groupBy(*by, y).agg(F.count(F.lit(1)).alias("times")), work_dir(df.sparkSession, "box-values"))
    q = exact_quantiles(x, by, y, [0.25, 0.5, 0.75], target=target, count="times")
    quartile = lambda at: F.max(F.when(F.col("q") == at, F.col("value")))
    qw = q.groupBy(*by).agg(F.max("n").cast("bigint").alias("n"), quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col(y) >= F.col("q1") - reach) & (F.col(y) <= F.col("q3") + reach)
    return x.join(qw, by).groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col(y))).alias("lower_whisker"),
        F.max(F.when(inside, F.col(y))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("times"))).cast("bigint").alias("outliers"),
    )


def kde_grid(df: DataFrame, by: Sequence[str], y: str, points: int = 100) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s n^(-1/5) on ``points`` evenly spaced points.

    Each grid point is an average of its own, so all points of a group add up
    in one pass and no value is copied.
    """
    by = list(by)
    x = df.where(F.col(y).isNotNull() & ~F.isnan(F.col(y)))
    m = x.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(y).alias("s"), F.min(y).alias("lo"), F.max(y).alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    m = m.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    m = m.withColumn("start", F.col("lo") - 3 * F.col("h")).withColumn("stop", F.col("hi") + 3 * F.col("h"))
    grid_x = lambda point: F.col("start") + (F.col("stop") - F.col("start")) * point / F.lit(points - 1)
    kern = lambda at: F.exp(-F.pow((at - F.col(y)) / F.col("h"), 2) / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    sums = x.join(m, by).groupBy(*by, "start", "stop").agg(*[F.avg(kern(grid_x(F.lit(i)))).alias(f"d{i}") for i in range(points)])
    rows = sums.select(*by, "start", "stop", F.posexplode(F.array(*[f"d{i}" for i in range(points)])).alias("point", "density"))
    return rows.select(*by, "point", grid_x(F.col("point")).alias("x"), "density")
