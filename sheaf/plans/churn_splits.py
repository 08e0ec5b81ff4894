"""Splits, samples and augmentations of the clean subscriber table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.random import uniform_sql
from sheaf.operators import split as S
from sheaf.plans.subscribers import CLEAN_SUBSCRIBERS_SQL, FeatureSpec, clean_table
from sheaf.session import output_dir
from sheaf.sources.sinks import write_partitioned, write_table

HOLDOUT_SEED = 42
STRATIFIED_SEED = 50


def assignments(spark: SparkSession, data_dir: str, seed=HOLDOUT_SEED) -> DataFrame:
    """Clean subscribers with role ('test'/'trainval') and fold (0-4 for trainval)."""
    return with_roles(clean_table(spark, data_dir), seed)


def with_roles(clean: DataFrame, seed=HOLDOUT_SEED) -> DataFrame:
    """``assignments`` of a clean table that is there already."""
    return S.holdout_kfold(clean, "customer_id", k=5, test_frac=0.25, seed=seed)


def trainval(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignments(spark, data_dir).where(F.col("role") == "trainval")


def churn_holdout_kfold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fixed test quarter plus five folds over the rest, written as an assignment table."""
    out = assignments(spark, data_dir).select("customer_id", "role", "fold")
    out_dir = output_dir(spark, out_dir, "holdout-kfold")
    if out_dir:
        return write_table(out, os.path.join(out_dir, "assignment"))
    return out


def churn_stratified_folds(spark: SparkSession, data_dir: str, seed=STRATIFIED_SEED) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return S.stratified_kfold(clean, "customer_id", "churn_flag", k=5, seed=seed).select(
        "customer_id", "churn_flag", "fold"
    )


def churn_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed=HOLDOUT_SEED) -> DataFrame:
    return S.kfold(clean_table(spark, data_dir), "customer_id", k=k, seed=seed).select("customer_id", "fold")


def churn_validation_holdout(spark: SparkSession, data_dir: str, frac: float = 0.05, seed=HOLDOUT_SEED) -> DataFrame:
    tv = trainval(spark, data_dir).select("customer_id")
    return S.holdout(tv, "customer_id", frac=frac, seed=seed).select("customer_id", "role")


def churn_rotating_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5,
                         seed=HOLDOUT_SEED) -> DataFrame:
    """Rotating test blocks; each fold and role is written as its own CSV folder under ``out_dir`` (by default a new folder)."""
    clean = clean_table(spark, data_dir)
    folds = S.rotating_folds(clean, "customer_id", k=k, seed=seed)
    out_dir = output_dir(spark, out_dir, "rotating-folds")
    if out_dir:
        spec = FeatureSpec.fit(clean)
        wide = folds.select(
            "fold", "role", "customer_id", *[e.alias(n) for n, e in spec.pairs()], F.col("churn_flag").alias("label")
        )
        write_partitioned(wide, os.path.join(out_dir, "folds"), ["fold", "role"], fmt="csv")
    return folds.select("fold", "role", "customer_id")


def churn_shuffle(spark: SparkSession, data_dir: str, seed=HOLDOUT_SEED) -> DataFrame:
    return S.shuffle_positions(clean_table(spark, data_dir), "customer_id", seed=seed).select(
        "customer_id", "position"
    )


def churn_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    tv = trainval(spark, data_dir).select("customer_id", "churn_flag")
    return S.class_weights(tv, "churn_flag").select("customer_id", "churn_flag", "weight")


def churn_weighted_resample(spark: SparkSession, data_dir: str, seed=HOLDOUT_SEED) -> DataFrame:
    weights = churn_class_weights(spark, data_dir)
    return S.weighted_resample(weights, "customer_id", "weight", seed=seed, keep=["churn_flag"]).select(
        "draw", "customer_id", "churn_flag"
    )


#: Draw weights that come with the job: one per churn class, or a column of the customers.
CLASS_DRAW_WEIGHTS = {0: 1.0, 1: 3.0}
DRAW_WEIGHT_COLUMN = "monthly_charges"


def churn_supplied_weight_draws(spark: SparkSession, data_dir: str, class_weights: dict = CLASS_DRAW_WEIGHTS,
                                column: str = DRAW_WEIGHT_COLUMN, seed=HOLDOUT_SEED) -> DataFrame:
    """As many draws of trainval customers as there are, once by class weights and once by a column's values."""
    rows = trainval(spark, data_dir).select("customer_id", "churn_flag", F.col(column).cast("double").alias("weight"))
    weighted = {"class": S.supplied_weights(rows.drop("weight"), "churn_flag", class_weights), "column": rows}
    drawn = [S.weighted_resample(w, "customer_id", "weight", seed=seed, keep=["churn_flag", "weight"]).select(
        F.lit(name).alias("weighting"), "draw", "customer_id", "churn_flag", "weight") for name, w in weighted.items()]
    return drawn[0].union(drawn[1])


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscribers in the train role of the validation carve-out."""
    roles = churn_validation_holdout(spark, data_dir)
    return clean_table(spark, data_dir).join(roles.where(F.col("role") == "train"), "customer_id").drop("role")


def churn_mixup(spark: SparkSession, data_dir: str, p: float = 0.8, seed=HOLDOUT_SEED) -> DataFrame:
    """Mix train feature vectors with random partners; labels stay the row's own."""
    clean = clean_table(spark, data_dir)
    spec = FeatureSpec.fit(clean)
    vectors = spec.vector(train_rows(spark, data_dir))
    return S.mix_rows(vectors, "customer_id", p=p, seed=seed).select(
        "customer_id", "features", "label", "mixed"
    )


def _ranked_sql(salt: str, seed=HOLDOUT_SEED, source: str = "clean") -> str:
    return (
        f"SELECT *, row_number() OVER (ORDER BY {uniform_sql(f"'{seed}:{salt}:' || customer_id")}, customer_id) - 1 AS p, "
        f"count(*) OVER () AS n FROM {source}"
    )


CHURN_HOLDOUT_KFOLD_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), r AS ({_ranked_sql('holdout')})
SELECT customer_id, CASE WHEN p < floor(0.25 * n) THEN 'test' ELSE 'trainval' END AS role,
  CASE WHEN p >= floor(0.25 * n) THEN ((p - floor(0.25 * n)) % 5)::INT END AS fold
FROM r
"""

CHURN_KFOLD_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), r AS ({_ranked_sql('kfold')})
SELECT customer_id, (p % 5)::INT AS fold FROM r
"""

CHURN_SHUFFLE_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), r AS ({_ranked_sql('shuffle')})
SELECT customer_id, p AS position FROM r
"""

CHURN_STRATIFIED_FOLDS_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY churn_flag ORDER BY {uniform_sql(f"'{STRATIFIED_SEED}:stratified:' || customer_id")}, customer_id) - 1 AS p FROM clean),
o AS (SELECT churn_flag, sum(c) OVER (ORDER BY churn_flag NULLS FIRST) - c AS off FROM (SELECT churn_flag, count(*) AS c FROM clean GROUP BY 1))
SELECT customer_id, r.churn_flag, ((p + off) % 5)::INT AS fold
FROM r JOIN o ON r.churn_flag IS NOT DISTINCT FROM o.churn_flag
"""

_TRAINVAL_SQL = f"""
clean AS ({CLEAN_SUBSCRIBERS_SQL}),
hk AS ({_ranked_sql('holdout')}),
trainval AS (SELECT customer_id, churn_flag FROM hk WHERE p >= floor(0.25 * n))
"""

CHURN_VALIDATION_HOLDOUT_SQL = f"""
WITH {_TRAINVAL_SQL}, r AS ({_ranked_sql('holdout-val', source='trainval')})
SELECT customer_id, CASE WHEN p < ceil(0.05 * n) THEN 'val' ELSE 'train' END AS role FROM r
"""

CHURN_CLASS_WEIGHTS_SQL = f"""
WITH {_TRAINVAL_SQL}
SELECT customer_id, churn_flag, 1.0 / count(*) OVER (PARTITION BY churn_flag) AS weight FROM trainval
"""

CHURN_ROTATING_FOLDS_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), r AS ({_ranked_sql('rotating')}),
f AS (SELECT r.*, fold, floor(n / 5) AS b FROM r, range(5) t(fold))
SELECT fold::INT AS fold,
  CASE WHEN p >= fold * b AND p < fold * b + b THEN 'test'
       WHEN (CASE WHEN p < fold * b THEN p ELSE p - b END) < floor(0.75 * (n - b)) THEN 'train'
       ELSE 'val' END AS role,
  customer_id
FROM f
"""
