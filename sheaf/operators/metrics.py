"""Grouped evaluation metrics over prediction tables.

Every metric takes the grouping columns ``by`` so all models, folds and runs
are scored in one job. Curve metrics first reduce the table to one row per
(group, distinct score) with positive and negative counts, then rank those
rows with the bucketed running totals of :mod:`sheaf.operators.prefix`; no
step collects a group into one task. Gaps and curve slopes are compared in
integer counts, so ties between thresholds are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.arrays import argmax, clip_prob, softmax
from sheaf.operators.prefix import DEFAULT_TARGET, attach, bucket_offsets, running_totals
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table


def decisions(df: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """prediction = score > threshold (strict); correct = prediction == label. Null scores dropped."""
    return (
        df.where(F.col(score).isNotNull())
        .withColumn("prediction", (F.col(score) > F.lit(threshold)).cast("int"))
        .withColumn("correct", (F.col("prediction") == F.col(label)).cast("int"))
    )


def with_all_group(df: DataFrame, col: str) -> DataFrame:
    """Each row counted in its own ``col`` group and in the null ('all') group."""
    return df.withColumn(col, F.explode(F.array(F.col(col), F.lit(None).cast(df.schema[col].dataType))))


def score_points(df: DataFrame, by: Sequence[str], label: str, score: str,
                 target: int = DEFAULT_TARGET) -> DataFrame:
    """One row per group and distinct score, descending thresholds.

    Columns: by..., threshold, pos, neg (rows at this score), tps, fps (rows at
    or above it), P, N, idx (1-based position among thresholds).
    """
    by = list(by)
    pts = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
        )
        .withColumn("one", F.lit(1).cast("long"))
    )
    # written once: the totals below read the distinct scores several times, but the predictions only here
    pts = write_table(pts, work_dir(df.sparkSession, "score-points"))
    cum = running_totals(pts, by, "threshold", ["pos", "neg", "one"], descending=True, target=target)
    return cum.select(
        *by, "threshold", "pos", "neg",
        F.col("cum_pos").alias("tps"), F.col("cum_neg").alias("fps"),
        F.col("tot_pos").alias("P"), F.col("tot_neg").alias("N"), F.col("cum_one").alias("idx"),
    )


def auc_ks(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
           target: int = DEFAULT_TARGET) -> DataFrame:
    """n, auc (ties count half), ks_abs = max|tpr - fpr|, ks_signed = max(tpr - fpr, 0)."""
    by = list(by)
    pts = score_points(df, by, label, score, target)
    gap = F.col("tps") * F.col("N") - F.col("fps") * F.col("P")  # (tpr - fpr) * P * N
    g = pts.groupBy(*by).agg(
        F.max("P").alias("P"),
        F.max("N").alias("N"),
        F.sum(F.col("pos") * (F.col("N") - F.col("fps") + 0.5 * F.col("neg"))).alias("__area"),
        F.max(F.abs(gap)).alias("__gap_abs"),
        F.greatest(F.max(gap), F.lit(0)).alias("__gap_signed"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    pn = (F.col("P") * F.col("N")).cast("double")
    return g.select(
        *by,
        (F.col("P") + F.col("N")).cast("bigint").alias("n"),
        F.when(ok, F.col("__area") / pn).alias("auc"),
        F.when(ok, F.col("__gap_abs") / pn).alias("ks_abs"),
        F.when(ok, F.col("__gap_signed") / pn).alias("ks_signed"),
    )


def roc_points(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
               drop_intermediate: bool = True, target: int = DEFAULT_TARGET) -> DataFrame:
    """ROC curve per group: origin then one point per distinct score, descending.

    With ``drop_intermediate`` a point whose second differences in both fps and
    tps are zero is dropped (first and last kept). Curves are cut into blocks
    of ``target`` points; a block also gets the points next to its edges, so
    neighbours need neither a self-join nor a window over the whole group.
    """
    by = list(by)
    pts = score_points(df, by, label, score, target).where((F.col("P") > 0) & (F.col("N") > 0))
    own, origin = F.struct("idx", "threshold", "tps", "fps"), [F.lit(0).cast("long").alias(c) for c in ("idx", "tps", "fps")]
    origin = F.struct(origin[0], F.lit(None).cast("double").alias("threshold"), *origin[1:])
    points = F.when(F.col("idx") == 1, F.array(origin, own)).otherwise(F.array(own))
    curve = pts.select(*by, "P", "N", F.explode(points).alias("point")).select(*by, "P", "N", "point.*")
    block = lambda step: F.expr(f"(idx + {step}) div {int(target)}L")
    near = curve.withColumn("block", F.explode(F.array_distinct(F.array(block(-1), block(0), block(1)))))
    in_order = Window.partitionBy(*by, "block").orderBy("idx")
    bends = lambda c: F.coalesce(F.lead(c).over(in_order) - 2 * F.col(c) + F.lag(c).over(in_order) != 0, F.lit(True))
    near = near.withColumn("kept", bends("tps") | bends("fps") if drop_intermediate else F.lit(True))
    kept = near.where((F.col("block") == block(0)) & F.col("kept")).withColumn("place", F.row_number().over(in_order) - 1)
    kept = write_table(kept, work_dir(df.sparkSession, "roc-points"))
    return attach(kept, bucket_offsets(kept, by, "block"), [*by, "block"]).select(
        *by,
        (F.col("place") + F.col("__off")).cast("int").alias("point"),
        "threshold",
        (F.col("fps") / F.col("N")).alias("fpr"),
        (F.col("tps") / F.col("P")).alias("tpr"),
    )


def ks_point(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
             target: int = DEFAULT_TARGET) -> DataFrame:
    """First threshold (descending) of greatest tpr - fpr, with its population share and index."""
    by = list(by)
    pts = score_points(df, by, label, score, target)
    gap = F.col("tps") * F.col("N") - F.col("fps") * F.col("P")
    best = pts.groupBy(*by).agg(
        F.max("P").alias("P"),
        F.max("N").alias("N"),
        F.max_by(F.struct("threshold", "tps", "fps", "idx"), F.struct(gap, -F.col("idx"))).alias("b"),
        F.max(gap).alias("g"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    # The origin has gap 0; it wins only when no threshold has a positive gap.
    at_origin = F.col("g") <= 0
    pn = (F.col("P") * F.col("N")).cast("double")
    return best.select(
        *by,
        F.when(ok, F.greatest(F.col("g"), F.lit(0)) / pn).alias("ks"),
        F.when(ok & ~at_origin, F.col("b.threshold")).alias("threshold"),
        F.when(ok, F.when(at_origin, 0.0).otherwise(F.col("b.tps") / F.col("P"))).alias("tpr"),
        F.when(ok, F.when(at_origin, 0.0).otherwise(F.col("b.fps") / F.col("N"))).alias("fpr"),
        F.when(ok, F.when(at_origin, 0.0).otherwise((F.col("b.tps") + F.col("b.fps")) / (F.col("P") + F.col("N")))).alias(
            "population_share"
        ),
        F.when(ok, F.when(at_origin, 0).otherwise(F.col("b.idx"))).cast("int").alias("point_index"),
    )


def binary_counts(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    by = list(by)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((F.col(label) == 1) & (F.col(pred) == 1), 1)).alias("tp"),
        F.count(F.when((F.col(label) == 0) & (F.col(pred) == 1), 1)).alias("fp"),
        F.count(F.when((F.col(label) == 1) & (F.col(pred) == 0), 1)).alias("fn"),
        F.count(F.when((F.col(label) == 0) & (F.col(pred) == 0), 1)).alias("tn"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 from binary counts; a zero denominator gives 0."""
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("accuracy", _safe_div(F.col("tp") + F.col("tn"), F.col("n")))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def log_loss_binary(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                    eps: float = 1e-15) -> DataFrame:
    p = clip_prob(F.col(score), eps)
    y = F.col(label)
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return df.where(F.col(score).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(loss).alias("log_loss"),
        F.avg(F.pow(F.col(score) - y, 2)).alias("brier"),
    )


def confusion_grid(df: DataFrame, by: Sequence[str], label: str, pred: str, classes: Sequence[int]) -> DataFrame:
    """Counts of (actual, predicted) per group, every cell of the class grid present."""
    by = list(by)
    counts = df.groupBy(*by, F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(p).alias("p")) for a in classes for p in classes])
    grid = df.select(*by).distinct().select(*by, F.explode(cells).alias("c")).select(
        *by, F.col("c.a").alias("actual"), F.col("c.p").alias("predicted")
    )
    from sheaf.operators.stats import null_safe_join

    out = null_safe_join(grid, counts, by + ["actual", "predicted"], "left")
    return out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))


def multiclass_tallies(df: DataFrame, by: Sequence[str], label: str, pred: str, classes: Sequence[int]) -> DataFrame:
    """Per group and class: support (true rows), predicted rows, correct rows; all classes present."""
    by = list(by)
    items = F.array(
        F.struct(F.col(label).alias("c"), F.lit(1).alias("t"), F.lit(0).alias("p"),
                 (F.col(label) == F.col(pred)).cast("int").alias("k")),
        F.struct(F.col(pred).alias("c"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).alias("k")),
    )
    t = df.select(*by, F.explode(items).alias("e")).groupBy(*by, F.col("e.c").alias("class")).agg(
        F.sum("e.t").alias("support"), F.sum("e.p").alias("predicted"), F.sum("e.k").alias("correct")
    )
    grid = df.select(*by).distinct().select(*by, F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    out = grid.join(t, by + ["class"], "left")
    return out.select(*by, "class", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("support", "predicted", "correct")])


def predicted_class(logits: str) -> Column:
    return argmax(logits)


def softmax_loss(logits: str, label: str, eps: float = 1e-15) -> Column:
    """-ln of the clipped softmax probability of the true class."""
    probs = softmax(logits)
    p = F.try_element_at(probs, F.col(label) + 1)
    return -F.log(clip_prob(p, eps))
