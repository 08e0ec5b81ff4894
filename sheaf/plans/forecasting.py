"""Next-day forecasters on sixty-day windows of scaled daily closes.

The windows of every symbol train one pooled model: each symbol's closes are
scaled to its own train range, so a single regression of the next scaled
close on the previous sixty serves all symbols. The model is MLlib linear
regression for the backtest and the recursive forecast (its recursion is an
array ``aggregate`` per symbol, evaluated inside Spark), and a data-parallel
dense network for the search over the forecaster space.
"""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.operators.search import TrialResult, params_from_rows, run_search
from sheaf.plans import prices as P
from sheaf.plans.trials import sample_params
from sheaf.session import output_dir, work_dir
from sheaf.sources.tables import read_table


def fit_linear(windows: DataFrame) -> LinearRegressionModel:
    lr = LinearRegression(featuresCol="__x", labelCol="y", regParam=0.0, elasticNetParam=0.0, solver="normal")
    return lr.fit(windows.withColumn("__x", array_to_vector("x")))


def linear_prediction(x: Column, coef: list[float], intercept: float) -> Column:
    """intercept + sum(coef_i x_i) as an array expression."""
    c = F.array(*[F.lit(float(v)) for v in coef])
    return F.lit(float(intercept)) + F.aggregate(F.zip_with(x, c, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def backtest(spark: SparkSession, data_dir: str):
    scaled = P.daily_minmax_scale(spark, data_dir)
    windows = P.make_windows(scaled).persist()
    model = fit_linear(windows.where(F.col("role") == "train"))
    coef, icpt = model.coefficients.toArray().tolist(), float(model.intercept)
    bounds = scaled.select("symbol", "lo", "hi").distinct()
    pred = windows.join(bounds, "symbol").select(
        "symbol", "role", F.col("target_day").alias("day"),
        P.unscale(linear_prediction(F.col("x"), coef, icpt), F.col("lo"), F.col("hi")).alias("pred"),
    )
    return scaled, model, pred


def daily_forecaster_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Actual daily closes beside next-day predictions on train and test window targets.

    The fitted forecaster and the per-symbol test metrics (MSE, MAE, RMSE,
    R2, RMSLE in price units) are written to ``out_dir`` (a new folder under
    the checkpoint folder by default).
    """
    scaled, model, pred = backtest(spark, data_dir)
    wide = pred.groupBy("symbol", "day").agg(
        F.max(F.when(F.col("role") == "train", F.col("pred"))).alias("train_pred"),
        F.max(F.when(F.col("role") == "test", F.col("pred"))).alias("test_pred"),
    )
    out = scaled.select("symbol", "day", F.col("close").alias("actual")).join(wide, ["symbol", "day"], "left")
    out_dir = output_dir(spark, out_dir, "forecaster-backtest")
    if out_dir:
        model.write().overwrite().save(os.path.join(out_dir, "forecaster"))
        test = out.where(F.col("test_pred").isNotNull()).select("symbol", F.col("actual").alias("y"),
                                                                 F.col("test_pred").alias("pred"))
        P.regression_errors(test, ["symbol"]).write.mode("overwrite").parquet(os.path.join(out_dir, "test_metrics"))
    return out.select("symbol", "day", "actual", "train_pred", "test_pred")


def daily_recursive_forecast(spark: SparkSession, data_dir: str, steps: int = P.HORIZON,
                             length: int = P.WINDOW) -> DataFrame:
    """Thirty-day forecasts per symbol, each prediction fed back into the sixty-day window."""
    scaled, model, _ = backtest(spark, data_dir)
    coef, icpt = model.coefficients.toArray().tolist(), float(model.intercept)
    last = P.tail(scaled, length)
    seeds = last.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("__k"), F.max("day").alias("origin"), F.first("lo").alias("lo"),
        F.first("hi").alias("hi"), F.sort_array(F.collect_list(F.struct("day", "scaled"))).alias("__s"),
    ).where(F.col("__k") == length)

    def step(acc, _k):
        return F.concat(acc, F.array(linear_prediction(F.slice(acc, -length, length), coef, icpt)))

    path = F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.col("__s.scaled"), step), -steps, steps)
    rows = seeds.select("symbol", "origin", "lo", "hi", F.posexplode(path).alias("__i", "__v"))
    return rows.select(
        "symbol", (F.col("__i") + 1).cast("int").alias("step"), F.date_add("origin", F.col("__i") + 1).alias("day"),
        P.unscale(F.col("__v"), F.col("lo"), F.col("hi")).alias("forecast"),
    )


def search_windows(spark: SparkSession, data_dir: str, val_frac: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Train windows of every symbol; the last fifth of each symbol's windows in time order validates."""
    w = P.daily_windows(spark, data_dir).where(F.col("role") == "train")
    # A symbol's windows are bounded by its number of days.
    order = Window.partitionBy("symbol").orderBy("target_day")
    w = w.withColumn("__p", F.row_number().over(order) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    )
    is_val = F.col("__p") >= F.col("__n") - F.floor(F.col("__n") * val_frac)
    w = w.withColumn("key", F.concat_ws("|", "symbol", F.col("target_day").cast("string")))
    cols = ["key", F.col("x").alias("features"), F.col("y").alias("label")]
    return w.where(~is_val).select(*cols), w.where(is_val).select(*cols)


FORECASTER_HISTORY = "study string, number bigint, epoch int, train_loss double, val_loss double"


def forecaster_search(spark: SparkSession, data_dir: str, n: int = 2, seed=42, max_epochs: int = 100,
                      patience: int = 8, log_dir: str | None = None) -> DataFrame:
    """Search the forecaster space with window-regression networks; value = lowest validation MSE."""
    from sheaf.operators.network import NetSpec, fit_network

    study = f"forecaster-search-{seed:05d}" if isinstance(seed, int) else f"forecaster-search-{seed}"
    log_dir = log_dir or work_dir(spark, "forecaster-search")
    train, val = search_windows(spark, data_dir)
    train, val = train.persist(), val.persist()
    space = read_table(spark, data_dir, "search_space").where(F.col("study_kind") == "forecaster")
    trials = params_from_rows(sample_params(space, n, seed=seed))

    def objective(number: int, params: dict, finished: list[TrialResult]) -> TrialResult:
        layers = [int(params[f"units_{i}"]) for i in range(int(params.get("n_layers", 1)))]
        layers.append(int(params.get("dense_units", 32)))
        net = NetSpec(n_in=P.WINDOW, n_out=1, layers=layers, activation="relu",
                      dropout=float(params.get("dropout", 0.0)), loss="reg")
        res = fit_network(train, net, "key", val=val, lr=float(params["learning_rate"]), epochs=max_epochs,
                          batch=int(params.get("batch_size", 32)), patience=patience, seed=42 + number)
        hist = [{"study": study, "number": number, "epoch": h["epoch"], "train_loss": h["train_loss"],
                 "val_loss": h.get("val_loss")} for h in res.history]
        best = min(h["val_loss"] for h in res.history)
        return TrialResult("COMPLETE", best, {"best_epoch": res.best_epoch}, hist)

    log = run_search(spark, study, trials, objective, log_dir, history_schema=FORECASTER_HISTORY)
    return log.select("study", "number", "state", "value", "params_json")
