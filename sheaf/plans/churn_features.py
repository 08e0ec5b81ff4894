"""Churn feature transforms and the models built on them.

Spline knots and basis features for an additive spline model, bin-wise noise
for augmentation, attribution roll-ups from encoded dimensions back to source
fields, one model per target, and masked-feature pre-training. Every fit
collects only small fitted state (knots, moments, coefficients, weights);
every transform is a projection or a keyed aggregation over the table.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.arrays import sigmoid
from sheaf.functions.random import keyed_normal, keyed_uniform
from sheaf.operators import metrics as M
from sheaf.operators.encode import ArrayScaler
from sheaf.operators.splines import bspline_basis, fit_knots, knots_by_feature
from sheaf.operators.stats import unpivot
from sheaf.plans.churn_models import VALIDATION_FOLD, feature_rows, fixed_fold_split, scaled_split
from sheaf.plans.churn_splits import assignments
from sheaf.plans.profile import BIN_FIELDS, fit_scaler, quantile_edges
from sheaf.plans.subscribers import INDICATOR_FIELDS, FeatureSpec, clean_table
from sheaf.session import work_dir

GRID = 5
ORDER = 3


def trainval_long(spark: SparkSession, data_dir: str) -> DataFrame:
    tv = assignments(spark, data_dir).where(F.col("role") == "trainval")
    return unpivot(tv, BIN_FIELDS, name="feature", cast="double")


def subscriber_spline_knots(spark: SparkSession, data_dir: str, grid: int = GRID, order: int = ORDER) -> DataFrame:
    """Knots per numeric feature (tenure, monthly and total charges) fitted on trainval customers."""
    return fit_knots(trainval_long(spark, data_dir), grid=grid, order=order)


def spline_columns(knots: dict[str, list[float]], order: int = ORDER) -> list[tuple[str, object]]:
    cols = []
    for f in BIN_FIELDS:
        for i, b in enumerate(bspline_basis(F.col(f).cast("double"), knots[f], order)):
            cols.append((f"{f}_b{i}", b))
    return cols


def subscriber_spline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """B-spline basis values of each numeric feature per customer, on the fitted knots."""
    knots = knots_by_feature(subscriber_spline_knots(spark, data_dir))
    clean = clean_table(spark, data_dir)
    items = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                 F.array(*bspline_basis(F.col(f).cast("double"), knots[f], ORDER)).alias("basis"))
        for f in BIN_FIELDS
    ])
    return clean.select("customer_id", F.explode(items).alias("e")).select(
        "customer_id", "e.feature", "e.value", "e.basis"
    )


def churn_spline_model(spark: SparkSession, data_dir: str, reg: float = 0.01, mix: float = 0.5) -> DataFrame:
    """Additive spline model: numeric features as spline bases, other features kept, elastic-net logistic fit.

    Trained on trainval folds 1-4, scored on fold 0.
    """
    clean = clean_table(spark, data_dir)
    spec = FeatureSpec.fit(clean)
    roles = assignments(spark, data_dir)
    seen, _ = fixed_fold_split(roles)
    knots = knots_by_feature(fit_knots(unpivot(seen, BIN_FIELDS, name="feature", cast="double"), grid=GRID, order=ORDER))
    kept = [(n, e) for n, e in spec.pairs() if n not in BIN_FIELDS]
    cols = kept + spline_columns(knots)
    rows = roles.select("customer_id", "role", "fold", F.col("churn_flag").alias("label"),
                        F.array(*[e.cast("double") for _, e in cols]).alias("features"))
    train, val = fixed_fold_split(rows)
    lr = LogisticRegression(featuresCol="__x", labelCol="label", regParam=reg, elasticNetParam=mix, maxIter=200)
    model = lr.fit(train.withColumn("__x", array_to_vector("features")))
    scored = model.transform(val.withColumn("__x", array_to_vector("features")))
    return scored.select("customer_id", vector_to_array("probability").getItem(1).alias("score"))


def churn_bin_noise(spark: SparkSession, data_dir: str, theta: dict | None = None, scale: float = 0.1,
                    seed=42) -> DataFrame:
    """Standardised numeric features plus N(0,1) x sigmoid(theta[feature, bin]) x scale noise on trainval rows.

    Quartile bins come from the standardised trainval values, so bins and
    values share a scale; theta defaults to 0 (a factor of one half).
    """
    scaler, roles = fit_scaler(spark, data_dir)
    z = roles.select("customer_id", "role", *[scaler.column(c).alias(c) for c in BIN_FIELDS])
    edges = quantile_edges(z.where(F.col("role") == "trainval"), BIN_FIELDS, 4)
    long = unpivot(z, BIN_FIELDS, keys=["customer_id", "role"], name="feature", value="z")
    # Four bins per feature: a small table joined by feature.
    e = edges.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("bin", "lo", "hi"))).alias("b"))
    j = long.join(F.broadcast(e), "feature", "left")
    inner = F.filter(F.col("b"), lambda s: s["bin"] > 0)
    bin_ = F.size(F.filter(inner, lambda s: s["lo"] <= F.col("z"))).cast("int")
    th = F.lit(0.0)
    for (feat, b), v in (theta or {}).items():
        th = F.when((F.col("feature") == feat) & (F.col("bin") == b), F.lit(float(v))).otherwise(th)
    noise = keyed_normal(F.col("customer_id"), F.col("feature"), seed=seed, salt="bin-noise") * sigmoid(th) * scale
    noise = F.when(F.col("role") == "trainval", noise).otherwise(0.0)
    out = j.withColumn("bin", F.when(F.col("z").isNotNull(), bin_)).withColumn("noise", noise)
    return out.select("customer_id", "role", "feature", "z", "bin", (F.col("z") + F.col("noise")).alias("noisy"))


def source_field(name: str) -> str:
    """The source field of an encoded dimension: indicators map back to their field."""
    for f in INDICATOR_FIELDS:
        if name.startswith(f + "_"):
            return f
    return name


def attribution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer and overall attribution shares by source field for a linear churn model.

    A dimension's attribution for a row is |coefficient x standardised value|
    of a logistic model; dimensions are summed back to their source field
    (indicators to their field) and normalised to 1 per row, and the overall
    shares (customer_id null) normalise the sums over all rows.
    """
    fspec, rows = feature_rows(spark, data_dir)
    scaler = ArrayScaler.fit(fixed_fold_split(rows)[0])
    rows = rows.withColumn("features", scaler.column())
    lr = LogisticRegression(featuresCol="__x", labelCol="label", regParam=0.01, maxIter=200)
    model = lr.fit(fixed_fold_split(rows)[0].withColumn("__x", array_to_vector("features")))
    parts: dict[str, list] = {}
    for i, (name, c) in enumerate(zip(fspec.names, model.coefficients.toArray(), strict=True)):
        parts.setdefault(source_field(name), []).append(F.abs(F.get("features", F.lit(i)) * float(c)))
    per = rows.select("customer_id", *[reduce(add, p).alias(field) for field, p in parts.items()])
    overall = per.agg(*[F.sum(field).alias(field) for field in parts]).select(F.lit(None).cast("string").alias("customer_id"), *parts)

    def shares(table: DataFrame) -> DataFrame:
        total = reduce(add, map(F.col, parts))
        entries = [F.struct(F.lit(field).alias("feature"), F.when(total > 0, F.col(field) / total).otherwise(0.0).alias("share")) for field in parts]
        return table.select("customer_id", F.explode(F.array(*entries)).alias("e")).select("customer_id", "e.*")

    return shares(per).unionByName(shares(overall))


# ---- one model per target ------------------------------------------------------

# Targets predicted together: churn, paperless billing and contract type.
TASKS = {"churn": "churn_flag", "paperless_billing": "paperless_billing", "contract": "contract"}


def churn_multitask(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multinomial logistic model per target on shared features, scored on validation customers.

    The feature list leaves out every dimension derived from a target field.
    Fits are independent jobs submitted side by side from driver threads.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.feature import StringIndexer

    clean = clean_table(spark, data_dir)
    spec = FeatureSpec.fit(clean)
    banned = set(TASKS.values())
    pairs = [(n, e) for n, e in spec.pairs() if source_field(n) not in banned]
    roles = assignments(spark, data_dir)
    rows = roles.select("customer_id", "role", "fold", *[F.col(c).cast("string").alias(f"t_{t}") for t, c in TASKS.items()],
                        F.array(*[e.cast("double") for _, e in pairs]).alias("features"))
    rows = rows.withColumn("__x", array_to_vector("features")).persist()
    tv = rows.where(F.col("role") == "trainval")
    train, val = tv.where(F.col("fold") != VALIDATION_FOLD), tv.where(F.col("fold") == VALIDATION_FOLD)

    def one(task: str) -> DataFrame:
        col = f"t_{task}"
        idx = StringIndexer(inputCol=col, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip").fit(train)
        fit_rows = idx.transform(train.where(F.col(col).isNotNull()))
        model = LogisticRegression(featuresCol="__x", labelCol="label", regParam=0.01, maxIter=200,
                                   family="multinomial").fit(fit_rows)
        labels = F.array(*[F.lit(v) for v in idx.labels])
        out = model.transform(val)
        return out.select(
            F.lit(task).alias("task"), "customer_id", F.col(col).alias("actual"),
            F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"),
            F.array_max(vector_to_array("probability")).alias("probability"),
        )

    with ThreadPoolExecutor(max_workers=len(TASKS)) as pool:
        parts = list(pool.map(one, TASKS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- masked-feature pre-training -----------------------------------------------

def masked(df: DataFrame, ratio: float, seed=42) -> DataFrame:
    """``masked`` features with a keyed random share ``ratio`` of positions set to 0, and the ``mask``."""
    mask = F.transform("features", lambda x, i: (keyed_uniform(F.col("customer_id"), i, seed=seed, salt="pretrain-mask")
                                                  < F.lit(ratio)).cast("int"))
    d = df.withColumn("mask", mask)
    return d.withColumn("masked", F.zip_with("features", "mask", lambda x, m: F.when(m == 1, 0.0).otherwise(x)))


def pretrain(spark: SparkSession, data_dir: str, ratio: float = 0.5, layers=(32, 16), epochs: int = 30, seed=42):
    """Denoising pre-training: rebuild standardised features from their masked copy."""
    from sheaf.operators.network import NetSpec, fit_network

    fspec, train, val = scaled_split(spark, data_dir)
    n_in = len(fspec.names)
    tr = masked(train, ratio, seed).select("customer_id", F.col("masked").alias("x"), F.col("features").alias("target"))
    va = masked(val, ratio, seed).select("customer_id", F.col("masked").alias("x"), F.col("features").alias("target"))
    net = NetSpec(n_in=n_in, n_out=n_in, layers=list(layers), activation="relu", loss="recon")
    res = fit_network(tr, net, "customer_id", features="x", label="target", val=va, lr=1e-3, epochs=epochs,
                      patience=8, seed=seed)
    return fspec, train, val, res


def churn_pretrain(spark: SparkSession, data_dir: str, ratio: float = 0.5, layers=(32, 16), seed=42,
                   out_dir: str | None = None) -> DataFrame:
    """Pre-train on masked features, warm-start the churn network from it, score validation customers."""
    from sheaf.operators.network import NetSpec, fit_network, score_network, warm_start
    from sheaf.plans.churn_models import val_auc_monitor

    fspec, train, val, pre = pretrain(spark, data_dir, ratio, layers, seed=seed)
    net = NetSpec(n_in=len(fspec.names), n_out=1, layers=list(layers), activation="relu", loss="bce")
    init = warm_start(pre.spec, pre.weights, net, seed)
    res = fit_network(train, net, "customer_id", val=val, lr=1e-3, epochs=40, patience=8, seed=seed,
                      monitor=val_auc_monitor(val, net), maximize=True, init=init)
    if out_dir is not None:
        rows = [(h["epoch"], h["train_loss"], h.get("val_loss")) for h in pre.history]
        spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double").write.mode("overwrite").parquet(
            os.path.join(out_dir, "pretrain_history"))
    scored = score_network(val, net, res.weights, ["customer_id", "label"])
    return scored.select("customer_id", "label", F.col("probs").getItem(1).alias("score"))


def reconstruction_loss(rows: DataFrame, x: str = "features", pred: str = "reconstruction", mask: str = "mask",
                        eps: float = 1e-9) -> DataFrame:
    """Mean over rows of sum(mask (pred - x)^2 / v_j) / (masked count + eps).

    v_j is feature j's sample variance over the rows, its mean when the
    variance is 0, and 1 when that is 0 too. Per-feature moments are one
    aggregation; the row sums are array expressions.
    """
    long = rows.select(F.posexplode(x).alias("j", "v"))
    mom = long.groupBy("j").agg(F.var_samp("v").alias("var"), F.avg("v").alias("mean")).orderBy("j").collect()
    scale = []
    for r in mom:
        v = r["var"] if r["var"] not in (None, 0.0) else (r["mean"] if r["mean"] not in (None, 0.0) else 1.0)
        scale.append(float(v))
    sc = F.array(*[F.lit(v) for v in scale])
    err = F.zip_with(F.zip_with(pred, x, lambda p, t: (p - t) * (p - t)), sc, lambda e, s: e / s)
    num = F.aggregate(F.zip_with(err, mask, lambda e, m: e * m), F.lit(0.0), lambda a, b: a + b)
    den = F.aggregate(mask, F.lit(0.0), lambda a, b: a + b) + F.lit(eps)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.avg(num / den).alias("reconstruction_loss"))


def churn_reconstruction_loss(spark: SparkSession, data_dir: str, ratio: float = 0.5, seed=42) -> DataFrame:
    """Masked reconstruction error of the pre-training network on validation customers."""
    from sheaf.operators.network import score_network

    _, _, val, pre = pretrain(spark, data_dir, ratio, seed=seed)
    v = masked(val, ratio, seed)
    rec = score_network(v.select("customer_id", "features", "mask", F.col("masked").alias("x")), pre.spec, pre.weights,
                        ["customer_id", "features", "mask"], features="x")
    return reconstruction_loss(rec.select("features", "mask", F.col("probs").alias("reconstruction")))
