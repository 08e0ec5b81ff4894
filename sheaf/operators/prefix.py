"""Exact ranks, running totals and quantiles without one giant partition.

A window ordered over a whole group runs in one task per group, so a group
holding a third of the table would land on one executor. These operators
split each group into ordered buckets first:

1. count rows per group and pick a bucket count so that a bucket holds about
   ``target`` rows (one small aggregation);
2. assign each row a bucket that preserves order: the number of
   approximate-quantile bounds below its value;
3. total each bucket (map-side combined), accumulate those few totals per
   group to get bucket offsets, join them back (a tiny table);
4. finish with a window per (group, bucket) plus the offset.

The result is exact; the approximate quantiles only decide bucket sizes.
Ranks need no counts or quantiles first: see ``hash_rank`` and ``range_rank``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.random import keyed_uniform
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table

DEFAULT_TARGET = 2_000_000
#: Buckets of a keyed order; ten billion rows leave ten million to sort in each.
HASH_BUCKETS = 1024
_G = "__grp"


def _groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    by = list(by)
    if by:
        return df, by
    return df.withColumn(_G, F.lit(0)), [_G]


def _drop_const(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop(_G)


def _bucket_count(counts: DataFrame, target: int) -> int:
    largest = counts.agg(F.max("__n")).first()[0] or 0
    return max(1, math.ceil(largest / max(1, target)))


def attach(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-group values to their rows; null keys are groups like any other. Without keys ``small`` is one row."""
    if not keys:
        return df.crossJoin(F.broadcast(small))
    named = small.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    return df.join(named, same).drop(*[f"__key_{k}" for k in keys])


def bucket_offsets(rows: DataFrame, by: Sequence[str], bucket: str) -> DataFrame:
    """Per group and bucket: ``__off`` rows in earlier buckets, and ``__n`` rows in the whole group."""
    counts, group = rows.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("__c")), Window.partitionBy(*by)
    before = F.sum("__c").over(group.orderBy(bucket)) - F.col("__c")
    return counts.withColumns({"__off": before, "__n": F.sum("__c").over(group)}).drop("__c")


def hash_rank(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    seed=42,
    salt: str = "rank",
    out: str = "position",
    size_col: str | None = None,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """0-based position of each row in a keyed pseudo-random order within ``by``.

    The order is by (keyed uniform of ``key``, ``key``), so it is a total order
    fixed by the seed and independent of partitioning. ``size_col`` adds the
    group's row count. ``key`` must be unique within a group.

    The uniform itself deals the rows into equal ordered buckets, so the input
    is read once, ranked per bucket and written once; bucket sizes then turn
    the ranks into positions.
    """
    d = df.withColumn("__u", keyed_uniform(F.col(key), seed=seed, salt=salt))
    d = d.withColumn("__b", F.floor(F.col("__u") * buckets).cast("int"))
    place = F.row_number().over(Window.partitionBy(*by, "__b").orderBy("__u", key)) - 1
    d = write_table(d.withColumn("__r", place).drop("__u"), work_dir(df.sparkSession, "ranks"))
    d = attach(d, bucket_offsets(d, by, "__b"), [*by, "__b"])
    d = d.withColumn(out, (F.col("__r") + F.col("__off")).cast("long"))
    if size_col:
        d = d.withColumn(size_col, F.col("__n"))
    return d.drop(*[c for c in ("__b", "__r", "__off", "__n") if c != size_col])


def range_rank(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), out: str = "position", size: str = "size", group: str = "group") -> DataFrame:
    """0-based position of each row by ``order`` within ``by``, with the group's row count and a number for the group.

    Rows are sorted in range partitions and written once with their place
    there; the partitions' counts turn places into positions. Group numbers
    ascend with the groups. Nulls come first. Together ``by`` and ``order``
    should tell rows apart, since equal ones share a partition.
    """
    keys = [*by, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__row", F.monotonically_increasing_id())
    d = write_table(placed, work_dir(df.sparkSession, "ranks")).withColumn("__b", F.shiftright("__row", 33))
    first = d.groupBy(*by, "__b").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__c"))
    whole = Window.partitionBy(*by)
    first = first.select(
        *by, "__b", "__first",
        (F.sum("__c").over(whole.orderBy("__b")) - F.col("__c")).alias("__off"),
        F.sum("__c").over(whole).alias(size), F.min("__first").over(whole).alias(group),
    )
    d = attach(d, first, [*by, "__b"])
    return d.withColumn(out, F.col("__row") - F.col("__first") + F.col("__off")).drop("__row", "__b", "__first", "__off")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    target: int = DEFAULT_TARGET,
    prefix: str = "cum_",
    total_prefix: str = "tot_",
) -> DataFrame:
    """Running sums of ``sums`` in ``order`` within ``by``, ties included.

    For each row, ``cum_<s>`` is the sum of ``s`` over rows of its group whose
    ``order`` value is at or before its own (in the chosen direction), and
    ``tot_<s>`` is the group total. Rows with a null ``order`` are dropped.
    """
    d, g = _groups(df.where(F.col(order).isNotNull()), by)
    counts = d.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"))
    buckets = _bucket_count(counts, target)
    fracs = [i / buckets for i in range(1, buckets)]
    if fracs:
        bounds = d.groupBy(*by).agg(F.percentile_approx(order, fracs, 10000).alias("__bounds"))
        d = attach(d, bounds, by)
        d = d.withColumn("__b", F.size(F.filter(F.col("__bounds"), lambda b: b < F.col(order)))).drop("__bounds")
    else:
        d = d.withColumn("__b", F.pmod(F.hash(order), F.lit(1)))
    totals = d.groupBy(*g, "__b").agg(*[F.sum(s).alias("__t_" + s) for s in sums])
    bw = Window.partitionBy(*g).orderBy(F.col("__b").desc() if descending else F.col("__b").asc())
    gw = Window.partitionBy(*g)
    for s in sums:
        totals = totals.withColumn("__o_" + s, F.sum("__t_" + s).over(bw) - F.col("__t_" + s)).withColumn(
            total_prefix + s, F.sum("__t_" + s).over(gw)
        )
    totals = totals.drop(*["__t_" + s for s in sums])
    d = attach(d, totals if by else totals.drop(_G), [*by, "__b"])
    ow = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*g, "__b").orderBy(ow).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for s in sums:
        d = d.withColumn(prefix + s, F.sum(s).over(w) + F.col("__o_" + s)).drop("__o_" + s)
    return _drop_const(d.drop("__b"), by)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    col: str,
    qs: Sequence[float],
    target: int = DEFAULT_TARGET,
    count: str | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at q(n-1).

    Returns one row per group and q with ``q``, ``value`` and ``n`` (non-null
    values). NaN and null values are ignored. ``count`` names a column that
    says how often a row counts. Values are first reduced to
    (value, count) pairs, then ranked with :func:`running_totals`; only the
    rows holding the two order statistics around each position survive.
    """
    by = list(by)
    vals = (
        df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))
        .groupBy(*by, col)
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("__c"))
    )
    cum = running_totals(vals, by, col, ["__c"], target=target)
    start = F.col("cum___c") - F.col("__c")  # 0-based position of the first copy
    end = F.col("cum___c")  # one past the last copy
    n = F.col("tot___c")
    entries = []
    for q in qs:
        pos = F.lit(float(q)) * (n - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        has_lo = (lo >= start) & (lo < end)
        has_hi = (hi >= start) & (hi < end)
        entries.append(
            F.struct(
                F.lit(float(q)).alias("q"),
                F.when(has_lo, F.col(col)).alias("lo_v"),
                F.when(has_hi, F.col(col)).alias("hi_v"),
                (pos - lo).alias("frac"),
                (has_lo | has_hi).alias("hit"),
            )
        )
    exploded = cum.select(*by, n.alias("n"), F.explode(F.array(*entries)).alias("e")).where("e.hit")
    agg = exploded.groupBy(*by, "e.q").agg(
        F.max("e.lo_v").alias("lo_v"), F.max("e.hi_v").alias("hi_v"), F.max("e.frac").alias("frac"),
        F.max("n").alias("n"),
    )
    value = F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * F.col("frac")
    return agg.select(*by, F.col("q"), value.cast("double").alias("value"), F.col("n"))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """row_number within small groups (trials, runs, sheets) where one task per group is fine."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
