"""Minute price bars: ingest, daily OHLCV, chronological splits, windows, forecasts.

Minute bars come from several feeds per symbol, out of order, with replays
(exact copies), NaN for minutes without trades and late arrivals. Daily bars
are a two-level aggregation: (symbol, day, tick_id) collapses replays
map-side, then (symbol, day) takes first/last by (ts, feed) with
``min_by``/``max_by``. Everything after that works on daily rows, whose count
per symbol is bounded by the calendar, so per-symbol windows are small no
matter how many minute bars a symbol has.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.session import output_dir, work_dir
from sheaf.sources.sinks import write_partitioned, write_table
from sheaf.sources.tables import read_table

PRICES = ["open", "high", "low", "close"]
WINDOW = 60
HORIZON = 30
TRAIN_FRAC = 0.8


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def utc_day(ts_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ts_seconds / 86400).cast("int"))


def present(c: str) -> Column:
    """The value, or null when it is null or NaN."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def daily_ohlcv(minutes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Daily bars per (by..., day) from minute bars with (tick_id, feed, ts, prices, volume).

    Replays (rows equal in tick_id) count once. Open is the open of the
    earliest bar (ts, then feed, then tick_id) with an open; close the close of
    the latest (ts, then feed, then tick_id). Days missing any price are dropped.
    """
    by = list(by or ["symbol"])
    m = minutes.select(*by, utc_day(F.col("ts")).alias("day"), "tick_id", "feed", "ts",
                       *[present(c).alias(c) for c in PRICES], present("volume").alias("volume"))
    # Level 1: one row per tick; replays collapse in the partial aggregate.
    # Copies are identical, so the feed joins the key and every buffer is a
    # double: the aggregation stays a hash aggregation with no sort.
    one = m.groupBy(*by, "day", "tick_id", "feed").agg(
        F.max("ts").alias("ts"), *[F.max(c).alias(c) for c in PRICES + ["volume"]]
    )
    # First and last by (ts, feed, tick_id) among bars that have the value:
    # min/max of a struct ignores the null structs of bars without it.
    def keyed(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct("ts", "feed", "tick_id", F.col(c).alias("v")))

    bars = one.groupBy(*by, "day").agg(
        F.min(keyed("open")).getField("v").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(keyed("close")).getField("v").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return bars.where(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                      & F.col("close").isNotNull())


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol across all feeds."""
    return daily_ohlcv(ticks(spark, data_dir)).select(
        "symbol", "day", "open", "high", "low", "close", "volume", F.col("bars").cast("bigint")
    )


# ---- ingest -------------------------------------------------------------------

INGEST_RULES = ["not_whole_minute", "non_positive_price", "negative_volume", "inconsistent_range", "duplicate_bar"]


def checked_ticks(raw: DataFrame) -> DataFrame:
    """One row per tick_id with NaN made null and ``rule``: the first failed check, or null."""
    # Rows equal in tick_id are exact copies, so a whole-row distinct (a hash
    # aggregation without buffers) leaves one row per tick.
    one = raw.select("tick_id", "feed", "symbol", "ts", *PRICES, "volume", "received_at").dropDuplicates()
    clean = one.select("tick_id", "feed", "symbol", "ts", *[present(c).alias(c) for c in PRICES],
                       present("volume").alias("volume"), "received_at")
    # Ticks sharing one (feed, symbol, ts) are counted with a window keyed by
    # that minute bar: a handful of rows per key, one scan, no self join.
    j = clean.withColumn("__ticks", F.count(F.lit(1)).over(Window.partitionBy("feed", "symbol", "ts")))
    o, h, lo, c = (F.col(x) for x in PRICES)
    nonpos = F.coalesce(*[F.when(F.col(x) <= 0, True) for x in PRICES], F.lit(False))
    all_prices = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    bad_range = all_prices & ((lo > F.least(o, c)) | (h < F.greatest(o, c)))
    rule = (
        F.when(F.col("ts").isNull() | (F.pmod(F.col("ts"), F.lit(60.0)) != 0), "not_whole_minute")
        .when(nonpos, "non_positive_price")
        .when(F.col("volume") < 0, "negative_volume")
        .when(bad_range, "inconsistent_range")
        .when(F.col("__ticks") > 1, "duplicate_bar")
    )
    return j.withColumn("rule", rule).drop("__ticks")


TICK_COLUMNS = ["tick_id", "feed", "symbol", "ts_time", "day", "open", "high", "low", "close", "volume", "received_at"]


def tick_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean minute bars, written by day to ``out_dir`` (by default a new folder) with a quarantine of bad bars.

    The bar table is written with dynamic partition overwrite, so a load that
    stopped halfway and is run again rewrites the days it covers and never
    appends a day twice.
    """
    # Both outputs read the checked bars, so their deduplication runs once.
    checked = write_table(checked_ticks(ticks(spark, data_dir)), work_dir(spark, "checked-ticks"))
    good = checked.where(F.col("rule").isNull()).select(
        "tick_id", "feed", "symbol", F.timestamp_seconds("ts").alias("ts_time"), utc_day(F.col("ts")).alias("day"),
        *PRICES, "volume", "received_at",
    )
    out_dir = output_dir(spark, out_dir, "tick-ingest")
    write_table(checked.where(F.col("rule").isNotNull()).select("tick_id", "rule"), os.path.join(out_dir, "quarantine"))
    # Range-partitioning by (day, tick_id) gives each task a contiguous run of
    # days, so a day is written by few tasks and a heavy day is split.
    ordered = good.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "day", "tick_id")
    write_partitioned(ordered, os.path.join(out_dir, "bars"), ["day"], mode="overwrite", dynamic=True)
    return spark.read.parquet(os.path.join(out_dir, "bars")).select(*TICK_COLUMNS)


# ---- daily series ---------------------------------------------------------------

def _by_day(by="symbol") -> Window:
    # A symbol's daily rows are bounded by the calendar, so this window is small.
    return Window.partitionBy(by).orderBy("day")


def chrono_split(daily: DataFrame, frac: float = TRAIN_FRAC) -> DataFrame:
    """position within the symbol in day order; the first floor(frac n) days train, the rest test."""
    w = _by_day()
    d = daily.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    )
    return d.withColumn(
        "role", F.when(F.col("position") < F.floor(F.lit(frac) * F.col("__n")), "train").otherwise("test")
    ).drop("__n")


def daily_chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return chrono_split(daily_bars(spark, data_dir)).select("symbol", "day", "position", "role", "close")


def minmax_scale(split: DataFrame, col: str = "close", fit_role: str = "train") -> DataFrame:
    """Per symbol, lo and hi of ``col`` over the fit rows; scaled = (x - lo) / (hi - lo), 0 when hi = lo."""
    bounds = split.where(F.col("role") == fit_role).groupBy("symbol").agg(
        F.min(col).alias("lo"), F.max(col).alias("hi")
    )
    j = split.join(bounds, "symbol", "left")
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((F.col(col) - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return j.withColumn("scaled", scaled)


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    return lo + scaled * (hi - lo)


def daily_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    s = minmax_scale(daily_chrono_split(spark, data_dir))
    return s.select("symbol", "day", "role", "close", "scaled", "lo", "hi")


def make_windows(scaled: DataFrame, length: int = WINDOW, value: str = "scaled", keep_last: bool = False) -> DataFrame:
    """Windows of the previous ``length`` rows within (symbol, role), target the current row.

    By default the split's last row is not a target, so a split of m rows
    gives m - length - 1 windows; ``keep_last`` gives m - length.
    """
    w = Window.partitionBy("symbol", "role").orderBy("day")
    frame = w.rowsBetween(-length, -1)
    d = scaled.withColumn("__p", F.row_number().over(w) - 1).withColumn(
        "__m", F.count(F.lit(1)).over(Window.partitionBy("symbol", "role"))
    ).withColumn("x", F.collect_list(value).over(frame))
    last_ok = F.col("__p") <= F.col("__m") - (1 if keep_last else 2)
    return d.where((F.col("__p") >= length) & last_ok).select(
        "symbol", "role", F.col("day").alias("target_day"), "x", F.col(value).alias("y")
    )


def daily_windows(spark: SparkSession, data_dir: str, length: int = WINDOW) -> DataFrame:
    return make_windows(daily_minmax_scale(spark, data_dir), length)


def tail(daily: DataFrame, n: int = WINDOW) -> DataFrame:
    """The latest ``n`` days per symbol with back = 1 for the latest."""
    w = Window.partitionBy("symbol").orderBy(F.col("day").desc())
    return daily.withColumn("back", F.row_number().over(w).cast("int")).where(F.col("back") <= n)


def daily_tail(spark: SparkSession, data_dir: str, n: int = WINDOW) -> DataFrame:
    return tail(daily_bars(spark, data_dir), n).select("symbol", "day", "back", "close")


def moving_average_path(seed: Column, length: int = WINDOW, steps: int = HORIZON) -> Column:
    """Recursive forecast: each step is the mean of the last ``length`` values, then appended.

    ``seed`` is the array of the last ``length`` values, oldest first. The
    recursion is an ``aggregate`` over the step numbers, evaluated per symbol.
    """
    def step(acc, _k):
        last = F.slice(acc, -length, length)
        mean = F.aggregate(last, F.lit(0.0), lambda s, x: s + x) / F.lit(float(length))
        return F.concat(acc, F.array(mean))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), seed, step)
    return F.slice(path, -steps, steps)


def seeds(daily: DataFrame, length: int = WINDOW, skip: int = 0) -> DataFrame:
    """Per symbol with enough days: the ``length`` closes ending ``skip`` days before the last, oldest first."""
    t = tail(daily, length + skip).where(F.col("back") > skip)
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("__k"),
        F.max("day").alias("origin"),
        F.sort_array(F.collect_list(F.struct("day", "close"))).alias("__s"),
    ).where(F.col("__k") == length).select("symbol", "origin", F.col("__s.close").alias("seed"))


def forecast_rows(seeded: DataFrame, path: Column, steps: int = HORIZON) -> DataFrame:
    return seeded.select("symbol", "origin", F.posexplode(path).alias("__i", "forecast")).select(
        "symbol", (F.col("__i") + 1).cast("int").alias("step"), F.date_add("origin", F.col("__i") + 1).alias("day"),
        "forecast",
    )


def daily_moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = seeds(daily_bars(spark, data_dir))
    return forecast_rows(s, moving_average_path(F.col("seed")))


def forecast_vs_actual(spark: SparkSession, data_dir: str, known: int = 14) -> DataFrame:
    """Moving-average forecast from the 15th latest day, paired with the 14 closes that followed."""
    daily = daily_bars(spark, data_dir)
    s = seeds(daily, skip=known)
    fc = forecast_rows(s, moving_average_path(F.col("seed")))
    after = tail(daily, known).select("symbol", (F.lit(known + 1) - F.col("back")).alias("step"),
                                      F.col("close").alias("actual"))
    out = fc.join(after, ["symbol", "step"], "left")
    return out.select("symbol", "step", "day", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error"))


def regression_errors(df: DataFrame, by: list[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """n, MSE, MAE, RMSE, R2 (null when y is constant) and RMSLE (predictions clipped at 0)."""
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(y) - F.col(pred), 2)).alias("mse"),
        F.avg(F.abs(F.col(y) - F.col(pred))).alias("mae"),
        F.sum(F.pow(F.col(y) - F.col(pred), 2)).alias("__sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("__sst"),
        F.sqrt(F.avg(F.pow(F.log1p(F.col(y)) - F.log1p(F.greatest(F.col(pred), F.lit(0.0))), 2))).alias("rmsle"),
    )
    return g.select(
        *by, F.col("n").cast("bigint"), "mse", "mae", F.sqrt("mse").alias("rmse"),
        F.when(F.col("__sst") > 0, 1 - F.col("__sse") / F.col("__sst")).alias("r2"), "rmsle",
    )


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-day close as the forecast of each test day: error metrics per symbol."""
    s = daily_chrono_split(spark, data_dir)
    s = s.withColumn("pred", F.lag("close").over(_by_day()))
    test = s.where((F.col("role") == "test") & F.col("pred").isNotNull()).withColumnRenamed("close", "y")
    return regression_errors(test, ["symbol"])


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def tick_close_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate close quantiles per symbol (rank error about 1/accuracy) and the exact count.

    ``percentile_approx`` merges per-partition sketches, so a symbol with a
    tenth of all bars is summarised in parallel instead of in one task.
    """
    t = ticks(spark, data_dir)
    one = t.select("tick_id", "symbol", present("close").alias("close")).dropDuplicates()
    ok = one.where(F.col("close").isNotNull())
    g = ok.groupBy("symbol").agg(
        F.percentile_approx("close", QUANTILES, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    qs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return g.select("symbol", F.explode(qs).alias("e"), "n").select(
        "symbol", F.col("e.q").alias("q"), F.col("e.value").alias("value"), F.col("n").cast("bigint")
    )


# ---- checks in DuckDB SQL -------------------------------------------------

DAILY_BARS_SQL = """
WITH t AS (SELECT DISTINCT tick_id, feed, symbol, ts,
             CASE WHEN (open::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open END AS open, CASE WHEN (high::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE high END AS high,
             CASE WHEN (low::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE low END AS low, CASE WHEN (close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close END AS close,
             CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END AS volume,
             (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day
           FROM price_ticks),
b AS (SELECT symbol, day,
        arg_min(open, struct_pack(ts := ts, feed := feed, tick_id := tick_id)) FILTER (open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low,
        arg_max(close, struct_pack(ts := ts, feed := feed, tick_id := tick_id)) FILTER (close IS NOT NULL) AS close,
        coalesce(sum(volume), 0.0) AS volume, count(*)::BIGINT AS bars
      FROM t GROUP BY ALL)
SELECT * FROM b WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
"""

TICK_INGEST_SQL = """
WITH t AS (SELECT DISTINCT tick_id, feed, symbol, ts,
             CASE WHEN (open::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE open END AS open, CASE WHEN (high::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE high END AS high,
             CASE WHEN (low::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE low END AS low, CASE WHEN (close::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE close END AS close,
             CASE WHEN (volume::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE volume END AS volume, received_at
           FROM price_ticks),
c AS (SELECT *, count(*) OVER (PARTITION BY feed, symbol, ts) AS n FROM t)
SELECT tick_id, feed, symbol, make_timestamp((ts * 1000000)::BIGINT) AS ts_time,
  (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day, open, high, low, close, volume, received_at
FROM c
WHERE ts IS NOT NULL AND ts % 60 = 0
  AND NOT coalesce(open <= 0, false) AND NOT coalesce(high <= 0, false)
  AND NOT coalesce(low <= 0, false) AND NOT coalesce(close <= 0, false)
  AND NOT coalesce(volume < 0, false)
  AND NOT (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
           AND (low > least(open, close) OR high < greatest(open, close)))
  AND n = 1
"""

_SPLIT_SQL = f"""
SELECT symbol, day, close, (row_number() OVER (PARTITION BY symbol ORDER BY day) - 1)::INT AS position,
  count(*) OVER (PARTITION BY symbol) AS n
FROM ({DAILY_BARS_SQL})
"""

DAILY_CHRONO_SPLIT_SQL = f"""
SELECT symbol, day, position, CASE WHEN position < floor({TRAIN_FRAC} * n) THEN 'train' ELSE 'test' END AS role, close
FROM ({_SPLIT_SQL})
"""

DAILY_MINMAX_SCALE_SQL = f"""
WITH s AS ({DAILY_CHRONO_SPLIT_SQL}),
b AS (SELECT symbol, min(close) AS lo, max(close) AS hi FROM s WHERE role = 'train' GROUP BY 1)
SELECT symbol, day, role, close, CASE WHEN hi = lo THEN 0.0 ELSE (close - lo) / (hi - lo) END AS scaled, lo, hi
FROM s LEFT JOIN b USING (symbol)
"""

DAILY_WINDOWS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER w - 1 AS p, count(*) OVER (PARTITION BY symbol, role) AS m,
             list(scaled) OVER (w ROWS BETWEEN {WINDOW} PRECEDING AND 1 PRECEDING) AS x
           FROM ({DAILY_MINMAX_SCALE_SQL}) WINDOW w AS (PARTITION BY symbol, role ORDER BY day))
SELECT symbol, role, day AS target_day, x, scaled AS y FROM s WHERE p >= {WINDOW} AND p <= m - 2
"""

_TAIL_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY day DESC))::INT AS back FROM ({DAILY_BARS_SQL})
"""

DAILY_TAIL_SQL = f"SELECT symbol, day, back, close FROM ({_TAIL_SQL}) WHERE back <= {WINDOW}"


def _ma_sql(skip: int) -> str:
    return f"""
WITH RECURSIVE t AS (SELECT * FROM ({_TAIL_SQL}) WHERE back > {skip} AND back <= {WINDOW + skip}),
s AS (SELECT symbol, max(day) AS origin, list(close ORDER BY day) AS seed FROM t GROUP BY 1 HAVING count(*) = {WINDOW}),
r(symbol, origin, k, vals) AS (
  SELECT symbol, origin, 0, seed FROM s
  UNION ALL
  SELECT symbol, origin, k + 1, list_append(vals, list_sum(vals[-{WINDOW}:]) / {float(WINDOW)}) FROM r WHERE k < {HORIZON})
SELECT symbol, k::INT AS step, origin + k::INT AS day, vals[-1] AS forecast FROM r WHERE k >= 1
"""


DAILY_MOVING_AVERAGE_FORECAST_SQL = _ma_sql(0)

FORECAST_VS_ACTUAL_SQL = f"""
WITH f AS ({_ma_sql(14)}),
a AS (SELECT symbol, 15 - back AS step, close AS actual FROM ({_TAIL_SQL}) WHERE back <= 14)
SELECT f.symbol, f.step, f.day, f.forecast, a.actual, f.forecast - a.actual AS error
FROM f LEFT JOIN a ON f.symbol = a.symbol AND f.step = a.step
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
WITH s AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS pred FROM ({DAILY_CHRONO_SPLIT_SQL})),
t AS (SELECT symbol, close AS y, pred FROM s WHERE role = 'test' AND pred IS NOT NULL)
SELECT symbol, count(*)::BIGINT AS n, avg((y - pred) ^ 2) AS mse, avg(abs(y - pred)) AS mae, sqrt(avg((y - pred) ^ 2)) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - pred) ^ 2) / (var_pop(y) * count(*)) END AS r2,
  sqrt(avg((ln(1 + y) - ln(1 + greatest(pred, 0.0))) ^ 2)) AS rmsle
FROM t GROUP BY 1
"""
