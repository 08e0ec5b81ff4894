"""Monthly and total charges of subscribers, predicted together from the other fields."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.models import LeastSquares
from sheaf.operators.split import mix_rows
from sheaf.plans.churn_splits import HOLDOUT_SEED, assignments
from sheaf.plans.subscribers import FeatureSpec
from sheaf.session import output_dir
from sheaf.sources.sinks import write_table

TARGETS = ["monthly_charges", "total_charges"]


def charge_rows(spark: SparkSession, data_dir: str) -> tuple[list[str], DataFrame]:
    """Feature names in order, and customer_id, role, features and targets of every clean customer.

    Neither the charges nor churn are features.
    """
    clean = assignments(spark, data_dir)
    pairs = sorted((pair for pair in FeatureSpec.fit(clean).pairs() if pair[0] not in TARGETS), key=lambda pair: pair[0])
    return [name for name, _ in pairs], clean.select(
        "customer_id", "role", F.array(*[column.cast("double") for _, column in pairs]).alias("features"), F.array(*TARGETS).alias("targets"))


def training_rows(rows: DataFrame) -> DataFrame:
    """Trainval customers whose charges are all known."""
    return rows.where((F.col("role") == "trainval") & F.forall("targets", lambda y: y.isNotNull() & ~F.isnan(y)))


def subscriber_charge_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both charges of every test customer, by least squares on the fields and their products with tenure.

    The model and MSE, MAE, RMSE and R2 per target go to ``out_dir`` (by default a new folder).
    """
    out_dir = output_dir(spark, out_dir, "charge-regression")
    names, rows = charge_rows(spark, data_dir)
    tenure = names.index("tenure")
    months = F.get("features", F.lit(tenure))
    inputs = F.concat(F.array(F.lit(1.0)), "features", F.transform("features", lambda x: x * months))
    rows = rows.withColumn("inputs", inputs)
    labels = ["constant", *names, *[f"tenure * {n}" for n in names]]
    model = LeastSquares.fit(training_rows(rows), "inputs", "targets", labels, TARGETS)
    write_table(model.table(spark), os.path.join(out_dir, "model"))
    test = rows.where(F.col("role") == "test")
    outputs = F.array(*[F.struct(F.lit(t).alias("target"), F.get("targets", F.lit(i)).alias("actual"), model.predict("inputs", t).alias("predicted"))
                        for i, t in enumerate(TARGETS)])
    scored = write_table(test.select("customer_id", F.explode(outputs).alias("o")).select("customer_id", "o.*"), os.path.join(out_dir, "predictions"))
    write_table(regression_errors(scored), os.path.join(out_dir, "errors"))
    return scored


def regression_errors(scored: DataFrame) -> DataFrame:
    """mse, mae, rmse and r2 per target over the rows whose actual value is known."""
    error, known = F.col("actual") - F.col("predicted"), scored.where(F.col("actual").isNotNull())
    sums = known.groupBy("target").agg(F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"), F.var_pop("actual").alias("v"))
    return sums.select("target", "mse", "mae", F.sqrt("mse").alias("rmse"), (1 - F.try_divide("mse", "v")).alias("r2"))


def subscriber_charge_mixup(spark: SparkSession, data_dir: str, p: float = 0.8, seed=HOLDOUT_SEED) -> DataFrame:
    """Training rows of the charge regression, features and targets mixed with those of a random partner by one factor."""
    rows = training_rows(charge_rows(spark, data_dir)[1])
    return mix_rows(rows, "customer_id", ["features", "targets"], p=p, seed=seed).select(
        "customer_id", F.col("partner").alias("partner_id"), "factor", "features", "targets")
