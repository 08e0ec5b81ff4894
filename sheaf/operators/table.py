"""Table plumbing: readers and writers, projections, cleaning, checks, unions, lookups.

Small, composable DataFrame -> DataFrame steps that the jobs share and that
users reach for directly: reading CSV exports and split folders, writing
result tables, projecting and coercing columns, validating a model input,
attaching columns by key, aligning result tables by name,
bootstrap intervals for grouped means, and user-defined metrics.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from sheaf.operators.split import holdout


# ---- readers and writers --------------------------------------------------------

def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header row; types from ``schema`` or inferred; an empty field is null."""
    reader = spark.read.option("header", "true").option("nullValue", "")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


#: Values come back as written: outer blanks, quotes and line breaks included.
EXACT_CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_exact_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a CSV file or folder with header lines, found by name.

    Empty fields are null. A missing column is an error, and so is a value
    that its type can't hold.
    """
    text = spark.read.options(**EXACT_CSV, multiLine="true", inferSchema="false").csv(path)
    fields = StructType.fromDDL(schema).fields
    missing = [f.name for f in fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return text.select(*[F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in fields])


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files that :func:`read_exact_csv` reads back."""
    df.write.options(**EXACT_CSV, quoteAll="true", emptyValue="").csv(path)


def read_splits(spark: SparkSession, folder: str, schema: str, key: str, val_frac: float = 0.05, seed=42) -> DataFrame:
    """``train.csv`` and ``test.csv`` of a folder with a ``role``: test, or train and val for the training file.

    Exactly ceil(val_frac * n) of its n rows are val, chosen by ``key``.
    """
    train, test = (read_exact_csv(spark, os.path.join(folder, f"{role}.csv"), schema) for role in ("train", "test"))
    return union_results(holdout(train, key, frac=val_frac, seed=seed), test.withColumn("role", F.lit("test")))


def read_results(spark: SparkSession, path: str, decimal_cols: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """A result table; the ``decimal_cols`` hold comma decimals as text and become doubles."""
    from sheaf.functions.text import parse_comma_decimal

    df = read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return df.select(*[parse_comma_decimal(c).alias(c) if c in decimal_cols else F.col(c) for c in df.columns])


def write_results(df: DataFrame, path: str, partition_by: Sequence[str] = ("study",), fmt: str = "parquet") -> None:
    """Append result rows, one folder per value of ``partition_by`` (CSV with a header on request)."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


# ---- projections and cleaning ----------------------------------------------------

def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (), rename: dict | None = None,
            constants: dict | None = None, ignore_missing: bool = True) -> DataFrame:
    """Keep or drop columns (missing ones optionally ignored), rename, and add constant columns."""
    if keep is not None:
        cols = [c for c in keep if c in df.columns or not ignore_missing]
        df = df.select(*cols)
    missing = [c for c in drop if c not in df.columns]
    if missing and not ignore_missing:
        raise ValueError(f"columns not found: {missing}")
    df = df.drop(*[c for c in drop if c in df.columns])
    if rename:
        df = df.withColumnsRenamed(rename)
    for name, value in (constants or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """The numeric columns, or the non-numeric ones."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) == numeric])


def filter_class(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null (or NaN for floating columns)."""
    return df.na.drop("any", subset=list(cols))


def coerce(df: DataFrame, types: dict[str, str], default=None) -> DataFrame:
    """Cast columns, unparsable values becoming ``default`` (null unless given)."""
    out = []
    for c in df.columns:
        if c in types:
            cast = F.col(c).try_cast(types[c])
            out.append((F.coalesce(cast, F.lit(default).cast(types[c])) if default is not None else cast).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def validate_features(df: DataFrame, cols: Sequence[str], expected: Sequence[str] | None = None) -> DataFrame:
    """One aggregation counting NaN, infinite and null values per feature, plus missing columns.

    Returns (feature, rule, rows) for every rule a feature breaks; an empty
    table means the input is fit for training.
    """
    spark = df.sparkSession
    present = [c for c in cols if c in df.columns]
    aggs = []
    for c in present:
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(F.isnan(x)).alias(f"{c}\x00nan"),
            F.count_if((x == float("inf")) | (x == float("-inf"))).alias(f"{c}\x00infinite"),
            F.count_if(F.col(c).isNull()).alias(f"{c}\x00null"),
        ]
    rows = []
    if aggs:
        r = df.agg(*aggs).first().asDict()
        rows = [(k.split("\x00")[0], k.split("\x00")[1], int(v)) for k, v in r.items() if v]
    wanted = list(expected) if expected is not None else list(cols)
    rows += [(c, "missing_column", None) for c in wanted if c not in df.columns]
    return spark.createDataFrame(rows, "feature string, rule string, rows bigint")


# ---- joins, lookups and unions ----------------------------------------------------

def attach_columns(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Columns of ``right`` beside those of ``left``, matched on the key (full outer)."""
    return left.join(right, list(key), "full")


def union_results(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    """Tables aligned by column name, missing columns null; optionally without repeated rows."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.distinct() if distinct else out


# ---- grouped means with bootstrap intervals ------------------------------------

def bootstrap_mean(df: DataFrame, by: Sequence[str], value: str, key: str, rounds: int = 200, level: float = 0.95,
                   seed=42) -> DataFrame:
    """Mean per group with a percentile bootstrap interval from Poisson(1) weights.

    Each row gets, per round, a Poisson(1) count from a hash of its key (an
    inverse-CDF lookup), so resamples are reproducible and independent of
    partitioning; every round is a sum of its own, so no row is copied.
    """
    by = list(by)
    # Poisson(1) cumulative probabilities for counts 0..7 (the rest is below 1e-5).
    cdf = [0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99999003]

    def weight(turn: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), key, turn), 11)
        count = F.lit(len(cdf))
        for k, p in reversed(list(enumerate(cdf))):
            count = F.when(u < int(p * (1 << 53)), F.lit(k)).otherwise(count)
        return count

    rows = df.select(*by, value, F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), weight).alias("w"))
    drawn = lambda i: F.get("w", F.lit(i))
    sums = rows.groupBy(*by).agg(*[F.try_divide(F.sum(drawn(i) * F.col(value)), F.sum(drawn(i))).alias(f"m{i}") for i in range(rounds)])
    per_round = sums.select(*by, F.explode(F.array(*[f"m{i}" for i in range(rounds)])).alias("m"))
    ci = per_round.groupBy(*by).agg(
        F.percentile("m", (1 - level) / 2).alias("lo"), F.percentile("m", 1 - (1 - level) / 2).alias("hi")
    )
    means = df.groupBy(*by).agg(F.avg(value).alias("mean"), F.count(F.lit(1)).alias("n"))
    return means.join(ci, by, "left")


# ---- user metrics ---------------------------------------------------------------------

@dataclass
class Metric:
    """A named aggregate metric over a prediction table, with the direction that counts as better."""

    name: str
    build: Callable[[], Column]
    maximize: bool = True


METRICS: dict[str, Metric] = {}


def register_metric(name: str, build: Callable[[], Column], maximize: bool = True) -> Metric:
    """Register an aggregate Column builder (for example ``lambda: F.avg(...)``) under ``name``."""
    m = Metric(name, build, maximize)
    METRICS[name] = m
    return m


def evaluate_metrics(df: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """All named metrics per group in one aggregation, in long form (by..., metric, value)."""
    by = list(by)
    wide = df.groupBy(*by).agg(*[METRICS[n].build().cast("double").alias(n) for n in names])
    items = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])
    return wide.select(*by, F.explode(items).alias("e")).select(*by, "e.metric", "e.value")


def reshape(arr: Column, rows: int, cols: int) -> Column:
    """A flat row-major array as ``rows`` arrays of ``cols`` values."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.slice(arr, i * cols + 1, cols))


def param_label(c: Column) -> Column:
    """A list or parameter map as text, for grouping or saving."""
    return F.to_json(c)
