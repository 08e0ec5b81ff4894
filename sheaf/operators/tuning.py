"""Search bookkeeping: parameter grids, pending runs, snapshots, progress.

A full grid is numbered from 1 with the last axis fastest, so run i decodes
to one value per axis by mixed-radix arithmetic on ``spark.range``; nothing is
enumerated on the driver beyond the axis values themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.operators.prefix import running_totals


def decode_grid(index: Column, axes: Sequence[tuple[str, Sequence[str]]]) -> list[Column]:
    """Axis values of 1-based run ``index`` of a full grid, slowest axis first.

    Run i takes, for axis a, value number ((i - 1) div (product of the later
    axis sizes)) mod size(a): the last axis changes fastest.
    """
    stride = grid_size(axes)
    z = index.cast("long") - 1
    cols = []
    for name, values in axes:
        stride //= len(values)
        pos = F.pmod(F.floor(z / F.lit(stride)), F.lit(len(values))).cast("int")
        cols.append(F.element_at(F.array(*[F.lit(v) for v in values]), pos + 1).alias(name))
    return cols


def param_grid(spark: SparkSession, axes: Sequence[tuple[str, Sequence[str]]], index: str = "iteration") -> DataFrame:
    """One row per grid point: ``index`` from 1, then one text column per axis."""
    df = spark.range(1, grid_size(axes) + 1).select(F.col("id").cast("int").alias(index))
    return df.select(index, *decode_grid(F.col(index), axes))


def grid_size(axes: Sequence[tuple[str, Sequence[str]]]) -> int:
    total = 1
    for _, values in axes:
        total *= len(values)
    return total


def pending_runs(done: DataFrame, groups: DataFrame, by: Sequence[str], axes: Sequence[tuple[str, Sequence[str]]],
                 index: str = "iteration") -> DataFrame:
    """Grid points each group still lacks, with ``first_pending`` on the smallest.

    Each group expands to the run numbers of the grid (a bounded ``sequence``
    per group, no join against the grid), then a left anti join against the
    finished (by..., index) pairs keeps the missing ones.
    """
    by = list(by)
    wanted = groups.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(1), F.lit(grid_size(axes)))).alias(index)
    )
    missing = wanted.join(done.select(*by, index).distinct(), by + [index], "left_anti")
    first = missing.groupBy(*by).agg(F.min(index).alias("__first"))
    return missing.join(first, by).select(
        *by, F.col(index).cast("int").alias(index), *decode_grid(F.col(index), axes),
        (F.col(index) == F.col("__first")).cast("int").alias("first_pending"),
    )


def running_progress(df: DataFrame, by: Sequence[str], order: str, duration: str) -> DataFrame:
    """Running count, elapsed total and mean of ``duration`` in ``order`` within ``by``.

    Null durations count as zero time but still count as a row.
    """
    d = df.withColumn("__d", F.coalesce(F.col(duration).cast("double"), F.lit(0.0))).withColumn(
        "__one", F.lit(1).cast("long")
    )
    cum = running_totals(d, by, order, ["__d", "__one"])
    return cum.withColumn("done", F.col("cum___one")).withColumn("elapsed_s", F.col("cum___d")).withColumn(
        "mean_s", F.col("cum___d") / F.col("cum___one")
    ).drop("__d", "__one", "cum___d", "cum___one", "tot___d", "tot___one")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the largest ``order`` per key, by one keyed aggregation (no window).

    ``max_by`` over a struct keeps only one candidate per key in each
    partial aggregate, so a key repeated many times costs no extra shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    win = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("__w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in rest])


def rank_top(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """Top-k rows per group; the per-group window sees only rows that survive a partial top-k."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int")).where(F.col(out) <= k)
