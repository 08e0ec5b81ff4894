"""Hyper-parameter search logs: current trials, leaderboards, pruning and progress.

The trial log is append-only: each save writes a batch of trial snapshots,
some batches were appended twice and some saved late. The current state of
a trial is its latest snapshot (by saved_at, then entry_id), taken by one
keyed aggregation, so it is the same however the log was split into loads.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.random import keyed_uniform
from sheaf.operators.tuning import latest_per_key, rank_top, running_progress
from sheaf.session import output_dir, work_dir
from sheaf.sources.sinks import write_partitioned
from sheaf.sources.tables import read_table

TRIAL_COLUMNS = [
    "study", "number", "state", "value", "datetime_start", "datetime_complete", "duration_s",
    "params_json", "user_attrs_json",
]

# Trial budgets of the searches by study kind (the prefix of the study name).
STUDY_BUDGETS = {"kan": 50, "forecaster": 250}
DEFAULT_BUDGET = 500
# Study kinds whose objective is minimised (validation MSE); all others maximise.
MINIMISED_KINDS = ["forecaster"]


def study_kind(study: Column) -> Column:
    return F.split(study, "-").getItem(0)


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(1e6)


def latest_snapshots(log: DataFrame) -> DataFrame:
    """One row per (study, number): the snapshot with the latest saved_at, then highest entry_id.

    Keeps saved_at and entry_id so the result can be merged with later
    snapshots and give the same answer as merging everything at once.
    """
    return latest_per_key(log, ["study", "number"], [F.col("saved_at"), F.col("entry_id")])


def current_trials(snapshots: DataFrame) -> DataFrame:
    """The trials table: the latest snapshot's columns and its duration in seconds."""
    return snapshots.select(
        "study", "number", "state", "value", "datetime_start", "datetime_complete",
        seconds_between(F.col("datetime_start"), F.col("datetime_complete")).alias("duration_s"),
        "params_json", "user_attrs_json",
    )


def _read_store(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_snapshots(spark: SparkSession, new: DataFrame, store: str) -> DataFrame:
    """Merge new snapshots into the stored latest-snapshot table at ``store``.

    Only the studies present in ``new`` are recomputed; their merged rows are
    staged under the shared checkpoint folder (the store cannot be overwritten
    while it is being read) and then replace those study partitions alone.
    Rerunning with the same snapshots changes nothing.
    """
    latest_new = latest_snapshots(new)
    existing = _read_store(spark, store)
    if existing is not None:
        touched = latest_new.select("study").distinct()
        old = existing.join(touched, "study", "left_semi").select(*latest_new.columns)
        merged = latest_snapshots(old.unionByName(latest_new))
    else:
        merged = latest_new
    stage = work_dir(spark, "trial-merge")
    merged.write.mode("overwrite").parquet(stage)
    write_partitioned(spark.read.parquet(stage), store, ["study"], mode="overwrite", dynamic=True)
    return spark.read.parquet(store)


def upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_trials(latest_snapshots(read_table(spark, data_dir, "trial_log")))


def trial_log_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current trials from the snapshot log, merged into the stored table under ``out_dir`` (by default a new folder)."""
    log = read_table(spark, data_dir, "trial_log")
    out_dir = output_dir(spark, out_dir, "trial-store")
    stored = merge_snapshots(spark, log, os.path.join(out_dir, "trials"))
    return current_trials(stored).select(*TRIAL_COLUMNS)


def _objective_order(direction_min: Column) -> list[Column]:
    # One key sorts both directions: negate the value when the study maximises.
    signed = F.when(direction_min, F.col("value")).otherwise(-F.col("value"))
    return [signed.asc(), F.col("number").asc()]


def _completed(trials: DataFrame) -> DataFrame:
    return trials.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull() & ~F.isnan("value")).withColumn(
        "__min", study_kind(F.col("study")).isin(*MINIMISED_KINDS)
    )


def trial_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` completed trials per study in the study's direction, ties by smaller number."""
    done = _completed(upserted(spark, data_dir))
    top = rank_top(done, ["study"], _objective_order(F.col("__min")), k)
    return top.select("study", "rank", "number", "value", "params_json")


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best completed trial per study with the study's counts of trials per state."""
    trials = upserted(spark, data_dir)
    done = _completed(trials)
    signed = F.when(F.col("__min"), F.col("value")).otherwise(-F.col("value"))
    best = done.groupBy("study").agg(
        F.min_by(F.struct("number", "value"), F.struct(signed, F.col("number"))).alias("b")
    )
    counts = trials.groupBy("study").agg(
        *[F.count(F.when(F.col("state") == s, 1)).alias(n)
          for s, n in (("COMPLETE", "completed"), ("PRUNED", "pruned"), ("FAIL", "failed"), ("RUNNING", "running"))]
    )
    return best.join(counts, "study").select(
        "study", F.col("b.number").alias("number"), F.col("b.value").alias("value"),
        *[F.col(c).cast("bigint").alias(c) for c in ("completed", "pruned", "failed", "running")],
    )


def trial_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, elapsed and mean duration of finished trials, and time left of the budget."""
    trials = upserted(spark, data_dir).where(F.col("datetime_complete").isNotNull())
    prog = running_progress(trials.select("study", "number", "duration_s"), ["study"], "number", "duration_s")
    kind = study_kind(F.col("study"))
    budget = F.lit(DEFAULT_BUDGET)
    for name, b in STUDY_BUDGETS.items():
        budget = F.when(kind == name, F.lit(b)).otherwise(budget)
    left = F.greatest(F.lit(0), budget - F.col("done"))
    return prog.select(
        "study", "number", F.col("done").cast("bigint").alias("done"), "elapsed_s", "mean_s",
        (F.col("mean_s") * left).alias("remaining_s"),
    )


def trials_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long table of trial parameters and extra metrics; wide views per study kind go to ``out_dir``."""
    trials = upserted(spark, data_dir)
    long = trial_entries(trials)
    out_dir = output_dir(spark, out_dir, "trials-table")
    if out_dir:
        wide_views(long, os.path.join(out_dir, "trials_wide"))
    return long


_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def trial_entries(trials: DataFrame) -> DataFrame:
    """One row per (study, number, source, name) from the two JSON object columns."""
    parts = []
    for source, col in (("params", "params_json"), ("user_attrs", "user_attrs_json")):
        text = F.from_json(F.col(col), "map<string,string>")
        typed = F.from_json(F.col(col), "map<string,variant>")
        parts.append(
            trials.select("study", "number", F.lit(source).alias("source"), text.alias("t"), typed.alias("v"))
        )
    both = parts[0].unionByName(parts[1])
    e = both.select("study", "number", "source", "v", F.explode("t").alias("name", "value_text"))
    kind = F.schema_of_variant(F.col("v")[F.col("name")])
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return e.select(
        "study", "number", "source", "name", "value_text",
        F.when(numeric, F.col("value_text").try_cast("double")).alias("value_num"),
    )


def wide_views(long: DataFrame, path: str) -> None:
    """One Parquet folder per study kind with params_NAME / user_attrs_NAME columns, null where unused.

    The column names come from the distinct names per kind (a small table);
    the pivot itself is one grouped aggregation per kind.
    """
    kinds = long.select(study_kind(F.col("study")).alias("k"), "source", "name").distinct().collect()
    by_kind: dict[str, list[str]] = {}
    for r in kinds:
        by_kind.setdefault(r["k"], []).append(f"{r['source']}_{r['name']}")
    for kind, cols in sorted(by_kind.items()):
        part = long.where(study_kind(F.col("study")) == kind).withColumn(
            "col", F.concat_ws("_", "source", "name")
        )
        wide = part.groupBy("study", "number").pivot("col", sorted(cols)).agg(F.first("value_text"))
        wide.write.mode("overwrite").parquet(os.path.join(path, f"kind={kind}"))


def trial_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch loss weighted by batch size, the plain batch mean, and the running best per trial."""
    b = read_table(spark, data_dir, "batch_log")
    ep = b.groupBy("study", "number", "epoch").agg(
        (F.sum(F.col("loss") * F.col("batch_size")) / F.sum("batch_size")).alias("loss"),
        F.avg("loss").alias("batch_mean"),
        F.count(F.lit(1)).alias("batches"),
    )
    # One trial's epochs are bounded by its epoch budget, so a window per trial is small.
    w = Window.partitionBy("study", "number").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    return ep.withColumn("best_so_far", F.min("loss").over(w)).select(
        "study", "number", "epoch", "loss", "batch_mean", F.col("batches").cast("bigint"), "best_so_far"
    )


def early_stop_points(history: DataFrame, metric: str, patience: int = 8, tol: float = 0.0) -> DataFrame:
    """Best and stopping epoch per trial for a metric that is minimised.

    An epoch improves when its value is below the best so far by more than
    ``tol`` (NaN never improves); training stops at the first epoch that
    completes ``patience`` non-improving epochs in a row. The best epoch is the
    last improving one, also after that stop. Windows run per
    trial, whose epochs are bounded by the epoch budget.
    """
    keys = ["study", "number"]
    h = history.select(*keys, "epoch", F.col(metric).alias("v")).where(F.col("v").isNotNull())
    w = Window.partitionBy(*keys).orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    clean_v = F.when(~F.isnan("v"), F.col("v"))
    h = h.withColumn("__pos", F.row_number().over(w) - 1).withColumn("__prev_best", F.min(clean_v).over(before))
    improves = F.when(F.isnan("v"), F.lit(False)).when(F.col("__prev_best").isNull(), F.lit(True)).otherwise(
        F.col("v") < F.col("__prev_best") - F.lit(tol)
    )
    h = h.withColumn("__imp", improves)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("__last_imp_pos", F.max(F.when(F.col("__imp"), F.col("__pos"))).over(upto))
    streak = F.when(F.col("__last_imp_pos").isNull(), F.col("__pos") + 1).otherwise(
        F.col("__pos") - F.col("__last_imp_pos")
    )
    h = h.withColumn("__streak", streak)
    stop = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("epochs"),
        F.min(F.when(F.col("__streak") >= patience, F.col("epoch"))).alias("stop_epoch"),
    )
    best = h.where("__imp").groupBy(*keys).agg(
        F.max_by(F.struct("epoch", "v"), F.col("epoch")).alias("b")
    )
    return stop.join(best, keys, "left").select(
        *keys, F.col("epochs").cast("int"), F.col("b.epoch").cast("int").alias("best_epoch"),
        F.col("b.v").alias("best_val_loss"), F.col("stop_epoch").cast("int"),
    )


def trial_early_stop_points(spark: SparkSession, data_dir: str, patience: int = 8) -> DataFrame:
    """Best and stopping epoch per network trial from its validation-loss history."""
    hist = read_table(spark, data_dir, "epoch_history").where(F.col("val_loss").isNotNull())
    hist = hist.dropDuplicates(["study", "number", "epoch"])
    return early_stop_points(hist, "val_loss", patience=patience)


def median_prune_steps(history: DataFrame, complete: DataFrame, metric: str, startup: int = 5) -> DataFrame:
    """Replay median pruning: first step where a trial's best so far falls below its peers' median.

    ``history`` holds (study, number, step, metric), ``complete`` the (study,
    number) pairs of completed trials. A trial's peers are the completed ones
    with a smaller number, with or without a history; below ``startup`` peers
    nothing is pruned. The median runs over the peers' values at the same step.
    Windows run per study, and per study and step, whose rows are bounded by
    the search budget.
    """
    keys = ["study", "number"]
    h = history.select(*keys, "step", F.when(~F.isnan(metric), F.col(metric)).alias("v"))
    complete = complete.select(*keys).distinct().withColumn("done", F.lit(1))
    earlier = Window.partitionBy("study").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    trials = h.select(*keys).distinct().join(complete, keys, "full").withColumn("peers", F.coalesce(F.sum("done").over(earlier), F.lit(0)))
    so_far = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("study", "step").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    steps = h.join(trials, keys).withColumn("best", F.max("v").over(so_far))
    values = F.array_sort(F.collect_list(F.when(F.col("done") == 1, F.col("v"))).over(before))
    steps = steps.withColumn("values", values).withColumn("k", F.size("values"))
    middle = (F.get("values", F.floor((F.col("k") - 1) / 2).cast("int")) + F.get("values", F.floor(F.col("k") / 2).cast("int"))) / 2
    pruned = (F.col("peers") >= startup) & (F.col("k") > 0) & (F.col("best") < middle)
    return steps.groupBy(*keys).agg(
        F.max("step").cast("int").alias("last_step"), F.min(F.when(pruned, F.col("step"))).cast("int").alias("prune_step")
    )


def trial_median_prune(spark: SparkSession, data_dir: str, startup: int = 5) -> DataFrame:
    """Replay median pruning over the forest studies' per-step validation accuracy."""
    hist = read_table(spark, data_dir, "epoch_history").where(study_kind(F.col("study")) == "forest")
    hist = hist.dropDuplicates(["study", "number", "epoch"]).withColumnRenamed("epoch", "step")
    complete = upserted(spark, data_dir).where(F.col("state") == "COMPLETE")
    return median_prune_steps(hist, complete, "val_accuracy", startup=startup)


def sample_params(space: DataFrame, n: int, seed=42) -> DataFrame:
    """n seeded random configurations of one study kind's space, one row per (trial, param).

    Every draw is a keyed uniform of (trial, param), so the result does not
    depend on partitioning. ``units_i`` is drawn only when i < n_layers.
    """
    spark = space.sparkSession
    # A search space is a handful of rows of configuration, so it is read once
    # and each trial expands to its parameters as literals.
    rows = space.select("param", "kind", "low", "high", "step", "log", "choices").orderBy("param").collect()
    if not rows:
        raise ValueError("empty search space")

    def lit_struct(r):
        choices = F.array(*[F.lit(c) for c in r["choices"]]) if r["choices"] else F.lit(None).cast("array<string>")
        return F.struct(
            F.lit(r["param"]).alias("param"), F.lit(r["kind"]).alias("kind"),
            F.lit(r["low"]).cast("double").alias("low"), F.lit(r["high"]).cast("double").alias("high"),
            F.lit(r["step"]).cast("double").alias("step"), F.lit(bool(r["log"])).alias("log"),
            choices.alias("choices"),
        )

    j = spark.range(n).select(F.col("id").alias("trial"), F.explode(F.array(*[lit_struct(r) for r in rows])).alias("p"))
    j = j.select("trial", "p.*")
    u = keyed_uniform(F.col("trial"), F.col("param"), seed=seed, salt="sample-params")
    step = F.coalesce(F.col("step"), F.when(F.col("kind") == "int", F.lit(1.0)))
    k = F.floor((F.col("high") - F.col("low")) / step + F.lit(1e-9))
    stepped = F.col("low") + step * F.floor(u * (k + 1))
    log_draw = F.exp(F.log(F.col("low")) + u * (F.log(F.col("high")) - F.log(F.col("low"))))
    plain = F.col("low") + u * (F.col("high") - F.col("low"))
    choice = F.element_at(F.col("choices"), (F.floor(u * F.size("choices")) + 1).cast("int"))
    value = (
        F.when(F.col("kind") == "categorical", choice)
        .when(F.col("kind") == "int", stepped.cast("bigint").cast("string"))
        .when(F.col("step").isNotNull(), F.round(stepped, 12).cast("string"))
        .when(F.col("log"), log_draw.cast("string"))
        .otherwise(plain.cast("string"))
    )
    drawn = j.select("trial", "param", value.alias("value"))
    layers = drawn.where(F.col("param") == "n_layers").select("trial", F.col("value").cast("int").alias("__nl"))
    idx = F.regexp_extract(F.col("param"), r"^units_(\d+)$", 1)
    out = drawn.join(layers, "trial", "left")
    keep = (idx == "") | F.col("__nl").isNull() | (idx.try_cast("int") < F.col("__nl"))
    return out.where(keep).select("trial", "param", "value")


def trial_sample_params(spark: SparkSession, data_dir: str, kind: str = "mlp", n: int = 500, seed=42) -> DataFrame:
    """Draw ``n`` configurations of the ``kind`` search space (default: the churn network space)."""
    space = read_table(spark, data_dir, "search_space").where(F.col("study_kind") == kind)
    return sample_params(space, n, seed=seed)


# ---- checks in DuckDB SQL -------------------------------------------------

UPSERT_SQL = """
SELECT study, number, state, value, datetime_start, datetime_complete,
  (epoch_us(datetime_complete) - epoch_us(datetime_start)) / 1e6 AS duration_s, params_json, user_attrs_json
FROM (SELECT DISTINCT * FROM trial_log)
QUALIFY row_number() OVER (PARTITION BY study, number ORDER BY saved_at DESC, entry_id DESC) = 1
"""

TRIAL_LOG_UPSERT_SQL = UPSERT_SQL

_COMPLETED_SQL = f"""
SELECT *, split_part(study, '-', 1) IN ({', '.join(repr(k) for k in MINIMISED_KINDS)}) AS mn
FROM ({UPSERT_SQL}) WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT (value::VARCHAR IN ('nan', '-nan'))
"""

TRIAL_LEADERBOARD_SQL = f"""
SELECT study, rank, number, value, params_json FROM (
  SELECT *, (row_number() OVER (PARTITION BY study ORDER BY CASE WHEN mn THEN value ELSE -value END, number))::INT AS rank
  FROM ({_COMPLETED_SQL})) WHERE rank <= 10
"""

BEST_TRIAL_PER_STUDY_SQL = f"""
WITH b AS (SELECT study, number, value FROM ({_COMPLETED_SQL})
           QUALIFY row_number() OVER (PARTITION BY study ORDER BY CASE WHEN mn THEN value ELSE -value END, number) = 1),
c AS (SELECT study, count(*) FILTER (state = 'COMPLETE') AS completed, count(*) FILTER (state = 'PRUNED') AS pruned,
        count(*) FILTER (state = 'FAIL') AS failed, count(*) FILTER (state = 'RUNNING') AS running
      FROM ({UPSERT_SQL}) GROUP BY 1)
SELECT study, number, value, completed::BIGINT AS completed, pruned::BIGINT AS pruned, failed::BIGINT AS failed,
  running::BIGINT AS running
FROM b JOIN c USING (study)
"""

TRIAL_RUN_PROGRESS_SQL = f"""
WITH t AS (SELECT study, number, coalesce(duration_s, 0.0) AS d FROM ({UPSERT_SQL}) WHERE datetime_complete IS NOT NULL),
c AS (SELECT *, count(*) OVER w AS done, sum(d) OVER w AS elapsed_s FROM t
      WINDOW w AS (PARTITION BY study ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT study, number, done::BIGINT AS done, elapsed_s, elapsed_s / done AS mean_s,
  elapsed_s / done * greatest(0, CASE split_part(study, '-', 1) {' '.join(f"WHEN '{k}' THEN {v}" for k, v in STUDY_BUDGETS.items())}
                                  ELSE {DEFAULT_BUDGET} END - done) AS remaining_s
FROM c
"""

TRIAL_LEARNING_CURVES_SQL = """
WITH e AS (SELECT study, number, epoch, sum(loss * batch_size) / sum(batch_size) AS loss, avg(loss) AS batch_mean,
             count(*)::BIGINT AS batches FROM batch_log GROUP BY ALL)
SELECT *, min(loss) OVER (PARTITION BY study, number ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM e
"""

TRIAL_EARLY_STOP_POINTS_SQL = """
WITH h AS (SELECT DISTINCT study, number, epoch, val_loss AS v FROM epoch_history WHERE val_loss IS NOT NULL),
p AS (SELECT *, row_number() OVER w - 1 AS pos,
        min(CASE WHEN NOT (v::VARCHAR IN ('nan', '-nan')) THEN v END) OVER (PARTITION BY study, number ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM h WINDOW w AS (PARTITION BY study, number ORDER BY epoch)),
i AS (SELECT *, CASE WHEN (v::VARCHAR IN ('nan', '-nan')) THEN false WHEN prev_best IS NULL THEN true ELSE v < prev_best END AS imp FROM p),
l AS (SELECT *, max(CASE WHEN imp THEN pos END) OVER (PARTITION BY study, number ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lip FROM i),
s AS (SELECT *, CASE WHEN lip IS NULL THEN pos + 1 ELSE pos - lip END AS streak FROM l),
st AS (SELECT study, number, count(*) AS epochs, min(epoch) FILTER (streak >= 8) AS stop_epoch FROM s GROUP BY ALL),
b AS (SELECT s.study, s.number, arg_max(struct_pack(e := s.epoch, v := s.v), s.epoch) AS b FROM s WHERE imp GROUP BY ALL)
SELECT st.study, st.number, epochs::INT AS epochs, b.b.e::INT AS best_epoch, b.b.v AS best_val_loss, stop_epoch::INT AS stop_epoch
FROM st LEFT JOIN b USING (study, number)
"""

TRIAL_MEDIAN_PRUNE_SQL = f"""
WITH h AS (SELECT DISTINCT study, number, epoch AS step, CASE WHEN NOT (val_accuracy::VARCHAR IN ('nan', '-nan')) THEN val_accuracy END AS v
           FROM epoch_history WHERE split_part(study, '-', 1) = 'forest'),
done AS (SELECT DISTINCT study, number FROM ({UPSERT_SQL}) WHERE state = 'COMPLETE'),
b AS (SELECT *, max(v) OVER (PARTITION BY study, number ORDER BY step) AS best FROM h),
peers AS (SELECT t.study, t.number, count(d.number) AS n FROM (SELECT DISTINCT study, number FROM h) t
          LEFT JOIN done d ON d.study = t.study AND d.number < t.number GROUP BY ALL),
m AS (SELECT b.study, b.number, b.step, median(p.v) AS med FROM b JOIN h p ON p.study = b.study AND p.step = b.step AND p.number < b.number
      JOIN done d ON d.study = p.study AND d.number = p.number GROUP BY ALL)
SELECT b.study, b.number, max(b.step)::INT AS last_step, min(b.step) FILTER (peers.n >= 5 AND b.best < m.med)::INT AS prune_step
FROM b JOIN peers USING (study, number) LEFT JOIN m USING (study, number, step) GROUP BY ALL
"""
