"""Evaluation of logged out-of-fold churn probabilities (six model families)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.operators import metrics as M
from sheaf.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_scores")


def churn_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decisions(_scores(spark, data_dir)).select(
        "model", "customer_id", "label", "score", "prediction", "correct"
    )


def churn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    d = M.with_all_group(M.decisions(_scores(spark, data_dir)), "fold")
    return M.confusion_grid(d, ["model", "fold"], "label", "prediction", [0, 1]).select(
        "model", "fold", F.col("actual").cast("int"), F.col("predicted").cast("int"), "count"
    )


def churn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_points(_scores(spark, data_dir), ["model"]).select("model", "point", "threshold", "fpr", "tpr")


def churn_ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ks_point(_scores(spark, data_dir), ["model"])


def churn_auc_ks_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    d = M.with_all_group(_scores(spark, data_dir).where(F.col("score").isNotNull()), "fold")
    r = M.auc_ks(d, ["model", "fold"])
    return r.select("model", "fold", "n", "auc", "ks_abs", "ks_signed", (100 * F.col("ks_abs")).alias("ks_pct"))


def churn_probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss_binary(_scores(spark, data_dir), ["model"]).select(
        "model", F.col("n").cast("bigint"), "log_loss", "brier"
    )


def churn_metric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """auc, accuracy, log_loss and mse per model and fold, long form named fold<k>_<metric>."""
    s = _scores(spark, data_dir).where(F.col("score").isNotNull())
    auc = M.auc_ks(s, ["model", "fold"]).select("model", "fold", "auc")
    d = M.decisions(s)
    other = M.log_loss_binary(d, ["model", "fold"]).join(
        d.groupBy("model", "fold").agg(F.avg("correct").alias("accuracy")), ["model", "fold"]
    )
    wide = auc.join(other, ["model", "fold"])
    items = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
        for m, c in (("auc", "auc"), ("accuracy", "accuracy"), ("log_loss", "log_loss"), ("mse", "brier"))
    ])
    long = wide.select("model", "fold", F.explode(items).alias("e"))
    return long.select(
        "model",
        F.concat(F.lit("fold"), F.col("fold").cast("string"), F.lit("_"), F.col("e.metric")).alias("name"),
        "fold", F.col("e.metric").alias("metric"), F.col("e.value").alias("value"),
    )


def churn_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(spark, data_dir).where(F.col("score").isNotNull())
    curve = M.auc_ks(s, ["model"]).select("model", "n", "auc", F.col("ks_abs").alias("ks"))
    thr = M.threshold_metrics(M.binary_counts(M.decisions(s), ["model"])).select(
        "model", "accuracy", "precision", "recall", "f1"
    )
    out = curve.join(thr, "model")
    # One row per model: ranking the leaderboard itself is a window over a handful of rows.
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model"))
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "model", "n", "auc", "ks", "accuracy", "precision", "recall", "f1", "rank"
    )


# ---- checks in DuckDB SQL -------------------------------------------------

CHURN_DECISIONS_SQL = """
SELECT model, customer_id, label, score, (score > 0.5)::INT AS prediction,
  ((score > 0.5)::INT = label)::INT AS correct
FROM churn_scores WHERE score IS NOT NULL
"""

CHURN_CONFUSION_SQL = """
WITH d AS (SELECT model, fold, label, (score > 0.5)::INT AS pred FROM churn_scores WHERE score IS NOT NULL),
g AS (SELECT model, fold, label, pred FROM d UNION ALL SELECT model, NULL, label, pred FROM d),
c AS (SELECT model, fold, label AS actual, pred AS predicted, count(*) AS count FROM g GROUP BY ALL),
grid AS (SELECT DISTINCT model, fold, a.actual, p.predicted FROM g, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT grid.model, grid.fold, grid.actual::INT AS actual, grid.predicted::INT AS predicted, coalesce(count, 0)::BIGINT AS count
FROM grid LEFT JOIN c ON grid.model = c.model AND grid.fold IS NOT DISTINCT FROM c.fold
  AND grid.actual = c.actual AND grid.predicted = c.predicted
"""

# Per-threshold counts of the curve metrics, grouped by model (and fold).
_POINTS_SQL = """
pts AS (SELECT {by}, score AS t, sum((label = 1)::INT) AS pos, sum((label <> 1)::INT) AS neg
        FROM src WHERE score IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
          sum(pos) OVER (PARTITION BY {by}) AS P, sum(neg) OVER (PARTITION BY {by}) AS N,
          row_number() OVER w AS idx
        FROM pts WINDOW w AS (PARTITION BY {by} ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

CHURN_AUC_KS_BY_FOLD_SQL = """
WITH src AS (SELECT model, fold, label, score FROM churn_scores UNION ALL SELECT model, NULL, label, score FROM churn_scores),
""" + _POINTS_SQL.format(by="model, fold").replace("PARTITION BY model, fold", "PARTITION BY model, fold") + """,
g AS (SELECT model, fold, max(P) AS P, max(N) AS N, sum(pos * (N - fps + 0.5 * neg)) AS area,
        max(abs(tps * N - fps * P)) AS ga, greatest(max(tps * N - fps * P), 0) AS gs FROM cum GROUP BY ALL)
SELECT model, fold, (P + N)::BIGINT AS n,
  CASE WHEN P > 0 AND N > 0 THEN area / (P * N) END AS auc,
  CASE WHEN P > 0 AND N > 0 THEN ga / (P * N) END AS ks_abs,
  CASE WHEN P > 0 AND N > 0 THEN gs / (P * N) END AS ks_signed,
  CASE WHEN P > 0 AND N > 0 THEN 100 * ga / (P * N) END AS ks_pct
FROM g
"""

CHURN_ROC_CURVE_SQL = """
WITH src AS (SELECT * FROM churn_scores),
""" + _POINTS_SQL.format(by="model") + """,
curve AS (SELECT model, t, tps, fps, P, N, idx FROM cum WHERE P > 0 AND N > 0
          UNION ALL SELECT DISTINCT model, NULL, 0, 0, P, N, 0 FROM cum WHERE P > 0 AND N > 0),
nb AS (SELECT *, lag(tps) OVER w AS tp_prev, lead(tps) OVER w AS tp_next, lag(fps) OVER w AS fp_prev, lead(fps) OVER w AS fp_next
       FROM curve WINDOW w AS (PARTITION BY model ORDER BY idx)),
kept AS (SELECT * FROM nb WHERE tp_prev IS NULL OR tp_next IS NULL
         OR tp_next - 2 * tps + tp_prev <> 0 OR fp_next - 2 * fps + fp_prev <> 0)
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY idx) - 1)::INT AS point, t AS threshold,
  fps / N AS fpr, tps / P AS tpr
FROM kept
"""

CHURN_KS_CURVE_SQL = """
WITH src AS (SELECT * FROM churn_scores),
""" + _POINTS_SQL.format(by="model") + """,
curve AS (SELECT model, t, tps, fps, P, N, idx FROM cum
          UNION ALL SELECT DISTINCT model, NULL, 0, 0, P, N, 0 FROM cum),
b AS (SELECT model, arg_max(struct_pack(t := t, tps := tps, fps := fps, idx := idx, P := P, N := N),
                            struct_pack(g := tps * N - fps * P, i := -idx)) AS s FROM curve GROUP BY 1)
SELECT model,
  CASE WHEN s.P > 0 AND s.N > 0 THEN (s.tps * s.N - s.fps * s.P) / (s.P * s.N) END AS ks,
  CASE WHEN s.P > 0 AND s.N > 0 THEN s.t END AS threshold,
  CASE WHEN s.P > 0 AND s.N > 0 THEN s.tps / s.P END AS tpr,
  CASE WHEN s.P > 0 AND s.N > 0 THEN s.fps / s.N END AS fpr,
  CASE WHEN s.P > 0 AND s.N > 0 THEN (s.tps + s.fps) / (s.P + s.N) END AS population_share,
  CASE WHEN s.P > 0 AND s.N > 0 THEN s.idx END::INT AS point_index
FROM b
"""

CHURN_PROBABILITY_LOSSES_SQL = """
SELECT model, count(*)::BIGINT AS n,
  avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss,
  avg((score - label) ^ 2) AS brier
FROM churn_scores WHERE score IS NOT NULL GROUP BY 1
"""

CHURN_METRIC_PANEL_SQL = """
WITH src AS (SELECT * FROM churn_scores),
""" + _POINTS_SQL.format(by="model, fold") + """,
a AS (SELECT model, fold, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fps + 0.5 * neg)) / (max(P) * max(N)) END AS auc
      FROM cum GROUP BY ALL),
o AS (SELECT model, fold, avg(((score > 0.5)::INT = label)::INT) AS accuracy,
        avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss,
        avg((score - label) ^ 2) AS mse
      FROM churn_scores WHERE score IS NOT NULL GROUP BY ALL),
w AS (SELECT * FROM a JOIN o USING (model, fold))
SELECT model, 'fold' || fold || '_' || metric AS name, fold, metric, value FROM (
  SELECT model, fold, 'auc' AS metric, auc AS value FROM w
  UNION ALL SELECT model, fold, 'accuracy', accuracy FROM w
  UNION ALL SELECT model, fold, 'log_loss', log_loss FROM w
  UNION ALL SELECT model, fold, 'mse', mse FROM w)
"""

CHURN_MODEL_LEADERBOARD_SQL = """
WITH src AS (SELECT * FROM churn_scores),
""" + _POINTS_SQL.format(by="model") + """,
c AS (SELECT model, max(P) AS P, max(N) AS N, sum(pos * (N - fps + 0.5 * neg)) AS area,
        max(abs(tps * N - fps * P)) AS ga FROM cum GROUP BY 1),
k AS (SELECT model, count(*) AS cnt,
        count(*) FILTER (label = 1 AND score > 0.5) AS tp, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
        count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 0 AND score <= 0.5) AS tn
      FROM churn_scores WHERE score IS NOT NULL GROUP BY 1),
m AS (SELECT model, cnt::BIGINT AS n,
        CASE WHEN P > 0 AND N > 0 THEN area / (P * N) END AS auc,
        CASE WHEN P > 0 AND N > 0 THEN ga / (P * N) END AS ks,
        CASE WHEN cnt = 0 THEN 0 ELSE (tp + tn) / cnt END AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
      FROM c JOIN k USING (model))
SELECT model, n, auc, ks, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  (row_number() OVER (ORDER BY auc DESC NULLS LAST, model))::INT AS rank
FROM m
"""
