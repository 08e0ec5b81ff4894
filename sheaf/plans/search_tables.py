"""Tables over all hyper-parameter searches: united trials, forest growth, and which parameters matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.operators.table import union_results
from sheaf.operators.tuning import latest_per_key
from sheaf.plans.trials import _NUMERIC_TYPES, latest_snapshots
from sheaf.sources.tables import read_table

#: Parameters and extra metrics that the searches of each kind log.
SCORES = ["accuracy", "auc", "ks", "f1"]
LOGGED = {
    "forest": (["max_depth", "min_samples_split", "min_samples_leaf", "total_estimators"], SCORES),
    "boosting": (["n_estimators", "learning_rate", "max_depth", "min_samples_split", "min_samples_leaf", "subsample", "max_features"], SCORES),
    "mlp": (["n_layers", "units_0", "units_1", "units_2", "dropout_rate", "learning_rate", "batch_size"], SCORES),
    "transformer": (["head_size", "num_heads", "ff_dim", "num_transformer_blocks", "dropout", "learning_rate", "batch_size"], SCORES),
    "forecaster": (["n_layers", "units_0", "units_1", "units_2", "dropout", "dense_units", "learning_rate", "batch_size"], ["val_mae"]),
    "kan": (["grid_size", "spline_order", "learning_rate", "batch_size"], SCORES),
}
TEXT_PARAMS = ["max_features"]
TRIAL_FIELDS = ["study", "number", "state", "value", "datetime_start", "datetime_complete"]
PARAMS = [
    "max_depth", "min_samples_split", "min_samples_leaf", "total_estimators", "n_estimators", "learning_rate", "subsample", "max_features",
    "n_layers", "units_0", "units_1", "units_2", "dropout_rate", "batch_size", "head_size", "num_heads", "ff_dim", "num_transformer_blocks",
    "dropout", "dense_units", "grid_size", "spline_order",
]
WIDE_COLUMNS = [*TRIAL_FIELDS, *[f"params_{p}" for p in PARAMS], *[f"user_attrs_{m}" for m in ("accuracy", "auc", "ks", "f1", "val_mae")]]


def search_kind(study: str | Column = "study") -> Column:
    return F.split(study, "-search-")[0]


def kind_table(log: DataFrame, kind: str) -> DataFrame:
    """The wide trial table of one kind of search: a column per parameter and metric that it logs."""
    params, metrics = LOGGED[kind]
    schema = lambda names: ", ".join(f"`{n}` {'string' if n in TEXT_PARAMS else 'double'}" for n in names)
    rows = log.where(F.col("study").startswith(f"{kind}-search-"))
    rows = rows.withColumns({"p": F.from_json("params_json", schema(params)), "m": F.from_json("user_attrs_json", schema(metrics))})
    wide = [*[F.col(f"p.{n}").alias(f"params_{n}") for n in params], *[F.col(f"m.{n}").alias(f"user_attrs_{n}") for n in metrics]]
    return rows.select(*TRIAL_FIELDS, *wide, "saved_at", "entry_id")


def unite_trials(*tables: DataFrame, repeats: bool = False) -> DataFrame:
    """Trial tables below each other, columns matched by name; of repeated trials the last saved stays, or all with ``repeats``."""
    united = union_results(*tables)
    return united if repeats else latest_per_key(united, ["study", "number"], [F.col("saved_at"), F.col("entry_id")])


def trial_union_results(spark: SparkSession, data_dir: str, repeats: bool = False) -> DataFrame:
    """One wide row per trial of any search."""
    log = read_table(spark, data_dir, "trial_log")
    return unite_trials(*[kind_table(log, kind) for kind in LOGGED], repeats=repeats).select(*WIDE_COLUMNS)


def forest_growth(history: DataFrame, trials: DataFrame) -> DataFrame:
    """Steps of forest trials with the best validation KS so far and the trial's settings; repeated rows count once."""
    steps = history.where(F.col("study").startswith("forest-")).select(
        "study", "number", "epoch", "n_estimators", "train_accuracy", "val_accuracy", "train_ks", "val_ks").distinct()
    # a trial's steps are bounded by its forest size
    so_far = Window.partitionBy("study", "number").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    best = F.max(F.when(~F.isnan("val_ks"), F.col("val_ks"))).over(so_far)
    names = ["max_depth", "min_samples_split", "min_samples_leaf"]
    setting = lambda name: F.get_json_object("params_json", f"$.{name}").try_cast("double").cast("int").alias(name)
    settings = trials.select("study", "number", "state", *map(setting, names))
    return steps.withColumn("best_val_ks", best).join(settings, ["study", "number"], "left").select(
        "study", "number", "epoch", "n_estimators", "state", *names, "train_accuracy", "val_accuracy", "train_ks", "val_ks", "best_val_ks")


def churn_forest_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth curve of every logged forest trial."""
    return forest_growth(read_table(spark, data_dir, "epoch_history"), latest_snapshots(read_table(spark, data_dir, "trial_log")))


def _numbers(json: str) -> Column:
    """(name, x) of each key of a JSON object that holds a number."""

    def entry(e: Column) -> Column:
        kind = F.schema_of_variant(e["value"])
        number = F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(e["value"], "$", "double"))
        return F.struct(e["key"].alias("name"), number.alias("x"))

    entries = F.transform(F.map_entries(F.from_json(json, "map<string,variant>")), entry)
    return F.filter(F.coalesce(entries, F.array().cast("array<struct<name:string,x:double>>")), lambda e: e["x"].isNotNull() & ~F.isnan(e["x"]))


def param_effects(trials: DataFrame, space: DataFrame) -> DataFrame:
    """Pearson correlation of every numeric parameter with the objective and every metric, per kind of search.

    A trial's parameters and metrics are paired within its row, so each pair
    has its own complete rows and nothing is joined but the names of the
    parameters that are searched on a log scale.
    """
    objective = F.array(F.struct(F.lit("value").alias("name"), F.col("value").alias("x")))
    metrics = F.filter(F.concat(objective, _numbers("user_attrs_json")), lambda e: e["x"].isNotNull() & ~F.isnan(e["x"]))
    rows = trials.where("state = 'COMPLETE'").select(search_kind().alias("kind"), F.explode(_numbers("params_json")).alias("p"), metrics.alias("m"))
    scaled = space.where("log").select(F.col("study_kind").alias("kind"), F.col("param"), F.lit(True).alias("log")).distinct()
    rows = rows.select("kind", F.col("p.name").alias("param"), F.col("p.x").alias("x"), "m").join(scaled, ["kind", "param"], "left")
    rows = rows.withColumn("x", F.when(F.col("log").isNull(), F.col("x")).when(F.col("x") > 0, F.log10("x"))).where("x is not null")
    pairs = rows.select("kind", "param", "x", F.explode("m").alias("e")).select("kind", "param", F.col("e.name").alias("metric"), "x", F.col("e.x").alias("y"))
    sums = pairs.groupBy("kind", "param", "metric").agg(
        F.count("*").alias("n"), F.covar_pop("x", "y").alias("c"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("c", F.col("sx") * F.col("sy"))))
    return sums.select("kind", "param", "metric", "n", F.when(F.col("varied"), r).alias("r"))


def trial_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each search parameter goes with the objective and the metrics of completed trials."""
    return param_effects(latest_snapshots(read_table(spark, data_dir, "trial_log")), read_table(spark, data_dir, "search_space"))


_LATEST_SQL = "SELECT * FROM trial_log QUALIFY row_number() OVER (PARTITION BY study, number ORDER BY saved_at DESC, entry_id DESC) = 1"


def _json_column(source: str, name: str) -> str:
    value = f"json_extract_string({source}_json, '$.{name}')"
    return f"{value if name in TEXT_PARAMS else f'TRY_CAST({value} AS DOUBLE)'} AS {source}_{name}"


TRIAL_UNION_RESULTS_SQL = f"""
SELECT {', '.join(TRIAL_FIELDS)}, {', '.join(_json_column('params', p) for p in PARAMS)},
  {', '.join(_json_column('user_attrs', m) for m in ('accuracy', 'auc', 'ks', 'f1', 'val_mae'))}
FROM ({_LATEST_SQL})
"""

CHURN_FOREST_GROWTH_SQL = f"""
SELECT h.study, h.number, h.epoch, n_estimators, state, {', '.join(f"(params_json->>'$.{p}')::INT AS {p}" for p in ('max_depth', 'min_samples_split', 'min_samples_leaf'))},
  train_accuracy, val_accuracy, train_ks, val_ks,
  max(val_ks) FILTER (NOT isnan(val_ks)) OVER (PARTITION BY h.study, h.number ORDER BY h.epoch) AS best_val_ks
FROM (SELECT DISTINCT * FROM epoch_history WHERE study LIKE 'forest-%') h LEFT JOIN ({_LATEST_SQL}) t ON t.study = h.study AND t.number = h.number
"""
