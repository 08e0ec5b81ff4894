"""Profiles and encoders of the subscriber table.

Column profiles (types, counts, distinct values, summaries, shares, bins),
and the fitted encoders that the churn models use (scaler, vocabulary,
one-hot levels, quantile edges). Encoders fit on trainval customers only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.random import uniform_sql
from sheaf.operators.encode import DummyEncoder, Standardizer, cut_edges_columns, fit_levels, level_counts, long_form
from sheaf.operators.prefix import exact_quantiles
from sheaf.operators.stats import describe_numeric, null_safe_join, shares, table_info, top_values, unpivot
from sheaf.plans.churn_splits import _TRAINVAL_SQL, assignments
from sheaf.plans.subscribers import ADDON_FIELDS, CLEAN_SUBSCRIBERS_SQL, NUMERIC_FIELDS, SHARE_FIELDS, clean_table
from sheaf.session import output_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import SCHEMAS, read_table

BIN_FIELDS = ["tenure", "monthly_charges", "total_charges"]
VOCAB_FIELDS = [
    "gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
] + ADDON_FIELDS + ["contract", "paperless_billing", "payment_method"]
ONE_HOT_FIELDS = ["gender", "multiple_lines", "internet_service"] + ADDON_FIELDS + ["contract", "payment_method"]
TARGET_CANDIDATES = ["churn", "contract", "senior_citizen", "tenure", "monthly_charges"]


def subscriber_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_info(read_table(spark, data_dir, "subscribers"))


def _churn_text():
    return F.when(F.col("churn_flag") == 1, "Yes").when(F.col("churn_flag") == 0, "No")


def subscriber_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each numeric column overall (churn null) and per churn label."""
    clean = clean_table(spark, data_dir)
    long = unpivot(clean.withColumn("__churn", _churn_text()), NUMERIC_FIELDS, keys=["__churn"], cast="double")
    # Each value counts in its class and in the overall group.
    long = long.withColumn("churn", F.explode(F.array(F.col("__churn"), F.lit(None).cast("string")))).drop("__churn")
    stats = describe_numeric(long, ["column", "churn"])
    skeleton = spark.createDataFrame(
        [(c, g) for c in NUMERIC_FIELDS for g in ("Yes", "No", None)], "column string, churn string"
    )
    out = null_safe_join(skeleton, stats, ["column", "churn"], "left")
    return out.select(
        "column", "churn", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", F.col("min").cast("double").alias("min"), "p25", "p50", "p75",
        F.col("max").cast("double").alias("max"),
    )


def subscriber_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "subscribers")
    cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string" and f.name != "customer_id"]
    stats = top_values(unpivot(raw, cols), ["column"])
    skeleton = spark.createDataFrame([(c,) for c in cols], "column string")
    out = skeleton.join(stats, "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top", F.col("freq").cast("bigint").alias("freq"),
    )


def _share_long(clean: DataFrame) -> DataFrame:
    return unpivot(clean.withColumn("churn", _churn_text()), SHARE_FIELDS, keys=["churn"], name="field", cast="string")


def churner_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _share_long(clean_table(spark, data_dir)).where(F.col("churn") == "Yes")
    return shares(long, ["field"]).select("field", "value", F.col("count").cast("bigint"), "share")


def churn_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _share_long(clean_table(spark, data_dir)).where(F.col("churn").isNotNull())
    s = shares(long, ["field", "churn"])
    return s.groupBy("field", "value").agg(
        (100 * F.coalesce(F.max(F.when(F.col("churn") == "Yes", F.col("share"))), F.lit(0.0))).alias("pct_churn"),
        (100 * F.coalesce(F.max(F.when(F.col("churn") == "No", F.col("share"))), F.lit(0.0))).alias("pct_stay"),
    )


def _cut_edges(df: DataFrame, cols, bins: int = 5) -> DataFrame:
    """One row per column with ``edges`` (bins + 1 values), from that column's min and max."""
    long = unpivot(df, cols, cast="double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    mm = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("values"))
    return mm.select("column", "values", F.array(*cut_edges_columns(F.col("lo"), F.col("hi"), bins)).alias("edges"))


def _assign_bins(long: DataFrame, edges: DataFrame, bins: int = 5) -> DataFrame:
    inner = F.slice(F.col("edges"), 2, bins - 1)
    return long.join(edges, "column", "left").withColumn(
        "bin", F.when(F.col("value").isNotNull(), F.size(F.filter(inner, lambda e: e < F.col("value"))).cast("int"))
    )


def churner_binned_shares(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    churners = clean_table(spark, data_dir).where(F.col("churn_flag") == 1)
    edges = _cut_edges(churners, BIN_FIELDS, bins)
    long = unpivot(churners, BIN_FIELDS, cast="double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = _assign_bins(long, edges, bins).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select("column", "values", "edges", F.posexplode(F.slice(F.col("edges"), 1, bins)).alias("bin", "lo_edge"))
    grid = grid.withColumn("hi_edge", F.element_at(F.col("edges"), F.col("bin") + 2)).withColumn(
        "bin", F.col("bin").cast("int")
    )
    out = grid.join(counts, ["column", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return out.select(
        "column", "bin", "lo_edge", "hi_edge", F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.col("values")).alias("share"),
    )


def subscriber_cut_bins(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    clean = clean_table(spark, data_dir)
    edges = _cut_edges(clean, BIN_FIELDS, bins)
    long = unpivot(clean, BIN_FIELDS, keys=["customer_id"], cast="double")
    long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return _assign_bins(long, edges, bins).select("customer_id", "column", "bin")


def quantile_edges(df: DataFrame, cols, n_bins: int = 4) -> DataFrame:
    """(feature, bin, lo, hi) from n_bins + 1 exact quantiles of each column."""
    long = unpivot(df, cols, name="feature", cast="double")
    q = exact_quantiles(long, ["feature"], "value", [i / n_bins for i in range(n_bins + 1)])
    q = q.withColumn("k", F.round(F.col("q") * n_bins).cast("int"))
    lo = q.where(F.col("k") < n_bins).select("feature", F.col("k").alias("bin"), F.col("value").alias("lo"))
    hi = q.where(F.col("k") > 0).select("feature", (F.col("k") - 1).alias("bin"), F.col("value").alias("hi"))
    return lo.join(hi, ["feature", "bin"])


def subscriber_quantile_bins(spark: SparkSession, data_dir: str, n_bins: int = 4) -> DataFrame:
    clean = clean_table(spark, data_dir)
    edges = quantile_edges(clean, BIN_FIELDS, n_bins)
    inner = edges.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("bin", "lo"))).alias("__e")
    ).select("feature", F.transform(F.slice(F.col("__e"), 2, n_bins - 1), lambda s: s["lo"]).alias("inner"))
    long = unpivot(clean, BIN_FIELDS, name="feature", cast="double").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    binned = long.join(inner, "feature").withColumn(
        "bin", F.size(F.filter(F.col("inner"), lambda e: e <= F.col("value"))).cast("int")
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def subscriber_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "subscribers")
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    items = []
    for c in TARGET_CANDIDATES:
        whole = F.lit(True) if types[c] in ("string", "int", "bigint") else (F.col(c) == F.floor(F.col(c)))
        items.append(F.struct(F.lit(c).alias("target"), F.col(c).cast("string").alias("cls"), whole.alias("whole")))
    long = raw.select(F.explode(F.array(*items)).alias("p")).select("p.*").where(F.col("cls").isNotNull())
    per_class = long.groupBy("target", "cls").agg(F.count(F.lit(1)).alias("count"), F.min("whole").alias("whole"))
    per_target = per_class.groupBy("target").agg(
        F.count(F.lit(1)).alias("distinct"), F.min("whole").alias("all_whole"), F.sum("count").alias("nonnull")
    )
    kind = (
        F.when(F.col("distinct") <= 2, "binary").when(F.col("all_whole"), "multiclass").otherwise("continuous")
    )
    per_target = per_target.withColumn("kind", kind)
    classes = per_class.join(per_target.where(F.col("kind") != "continuous"), "target").select(
        "target", "kind", "distinct", F.col("cls").alias("class"), "count"
    )
    cont = per_target.where(F.col("kind") == "continuous").select(
        "target", "kind", "distinct", F.lit(None).cast("string").alias("class"), F.col("nonnull").alias("count")
    )
    return classes.unionByName(cont).select(
        "target", "kind", F.col("distinct").cast("bigint"), "class", F.col("count").cast("bigint")
    )


def fit_scaler(spark: SparkSession, data_dir: str, cols=BIN_FIELDS) -> tuple[Standardizer, DataFrame]:
    """Scaler fitted on trainval customers, and the role assignment it came from."""
    roles = assignments(spark, data_dir)
    return Standardizer.fit(roles.where(F.col("role") == "trainval"), cols), roles


def subscriber_standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    scaler, roles = fit_scaler(spark, data_dir)
    out_dir = output_dir(spark, out_dir, "standard-scale")
    if out_dir:
        write_table(scaler.table(spark), os.path.join(out_dir, "scaler"))
    pairs = [(c, scaler.column(c)) for c in BIN_FIELDS]
    return long_form(roles, ["customer_id"], pairs, name_col="feature", value_col="z")


def subscriber_ordinal_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    tv = assignments(spark, data_dir).where(F.col("role") == "trainval")
    counts = level_counts(tv, VOCAB_FIELDS)
    # One row per distinct level: the window runs over the vocabulary, not the table.
    from pyspark.sql import Window

    w = Window.partitionBy("field").orderBy(F.col("value").cast("binary"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).select(
        "field", "value", "idx", F.col("count").cast("bigint")
    )


def one_hot_encoder(spark: SparkSession, data_dir: str) -> tuple[DummyEncoder, DataFrame]:
    roles = assignments(spark, data_dir)
    levels = fit_levels(roles.where(F.col("role") == "trainval"), ONE_HOT_FIELDS)
    return DummyEncoder(levels, drop_binary=True), roles


def subscriber_one_hot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    enc, roles = one_hot_encoder(spark, data_dir)
    flagged = roles.withColumn("__bad", enc.unseen())
    out_dir = output_dir(spark, out_dir, "one-hot")
    if out_dir:
        write_table(
            flagged.select("customer_id", F.explode("__bad").alias("field")),
            os.path.join(out_dir, "rejects"),
        )
    good = flagged.where(F.size("__bad") == 0)
    return long_form(good, ["customer_id"], enc.columns(), name_col="indicator", value_col="value")


# ---- checks in DuckDB SQL -------------------------------------------------

def _table_info_sql() -> str:
    cols = [c.strip().split(" ")[0] for c in SCHEMAS["subscribers"].split(",")]
    types = [c.strip().split(" ")[1] for c in SCHEMAS["subscribers"].split(",")]
    parts = [
        f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{t}' AS data_type, count(*) AS rows, "
        f"count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM subscribers"
        for i, (c, t) in enumerate(zip(cols, types))
    ]
    return "\nUNION ALL ".join(parts)


SUBSCRIBER_TABLE_INFO_SQL = _table_info_sql()

SUBSCRIBER_NUMERIC_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
l AS (SELECT CASE churn_flag WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS churn, "column", value
      FROM (UNPIVOT (SELECT churn_flag, senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure,
                     monthly_charges, total_charges FROM clean)
            ON senior_citizen, tenure, monthly_charges, total_charges INTO NAME "column" VALUE value)),
g AS (SELECT "column", churn, value FROM l UNION ALL SELECT "column", NULL, value FROM l),
sk AS (SELECT * FROM (VALUES ('senior_citizen'), ('tenure'), ('monthly_charges'), ('total_charges')) a("column"),
       (VALUES ('Yes'), ('No'), (NULL)) b(churn)),
s AS (SELECT "column", churn, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75, max(value) AS max
      FROM g WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT sk."column", sk.churn, coalesce(s.count, 0)::BIGINT AS count, mean, std, min, p25, p50, p75, max
FROM sk LEFT JOIN s ON sk."column" = s."column" AND sk.churn IS NOT DISTINCT FROM s.churn
"""


def _categorical_summary_sql() -> str:
    cols = [
        c.strip().split(" ")[0] for c in SCHEMAS["subscribers"].split(",")
        if c.strip().split(" ")[1] == "string" and c.strip().split(" ")[0] != "customer_id"
    ]
    un = "\nUNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM subscribers" for c in cols)
    sk = ", ".join(f"('{c}')" for c in cols)
    return f"""
WITH l AS ({un}),
c AS (SELECT "column", value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT "column", sum(c) AS count, count(*) AS "unique",
        arg_min(value, (-c, value COLLATE "C")) AS top, max(c) AS freq FROM c GROUP BY 1)
SELECT sk."column", coalesce(count, 0)::BIGINT AS count, coalesce("unique", 0)::BIGINT AS "unique", top, freq::BIGINT AS freq
FROM (VALUES {sk}) sk("column") LEFT JOIN r USING ("column")
"""


SUBSCRIBER_CATEGORICAL_SUMMARY_SQL = _categorical_summary_sql()


def _share_long_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT churn_flag, '{f}' AS field, {f}::VARCHAR AS value FROM clean" for f in SHARE_FIELDS
    )


CHURNER_VALUE_SHARES_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), l AS ({_share_long_sql()}),
c AS (SELECT field, value, count(*) AS count FROM l WHERE churn_flag = 1 AND value IS NOT NULL GROUP BY 1, 2)
SELECT field, value, count::BIGINT AS count, count / sum(count) OVER (PARTITION BY field) AS share FROM c
"""

CHURN_CLASS_SHARES_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), l AS ({_share_long_sql()}),
c AS (SELECT field, churn_flag, value, count(*) AS count FROM l WHERE churn_flag IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY field, churn_flag) AS share FROM c)
SELECT field, value, 100 * coalesce(max(share) FILTER (churn_flag = 1), 0) AS pct_churn,
  100 * coalesce(max(share) FILTER (churn_flag = 0), 0) AS pct_stay
FROM s GROUP BY 1, 2
"""


def _edges_sql(source: str) -> str:
    un = "\nUNION ALL ".join(f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS value FROM {source}" for c in BIN_FIELDS)
    return f"""
l AS (SELECT * FROM ({un}) WHERE value IS NOT NULL AND NOT (value::VARCHAR IN ('nan', '-nan'))),
mm AS (SELECT "column", min(value) AS lo0, max(value) AS hi0, count(*) AS values FROM l GROUP BY 1),
w AS (SELECT "column", values, lo0 = hi0 AS same,
        CASE WHEN lo0 = hi0 THEN lo0 - CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END ELSE hi0 END AS hi
      FROM mm),
e AS (SELECT "column", values,
        [CASE WHEN same THEN lo ELSE lo - (hi - lo) * 0.001 END, lo + (hi - lo) / 5 * 1, lo + (hi - lo) / 5 * 2,
         lo + (hi - lo) / 5 * 3, lo + (hi - lo) / 5 * 4, hi] AS edges FROM w)
"""


CHURNER_BINNED_SHARES_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), ch AS (SELECT * FROM clean WHERE churn_flag = 1), {_edges_sql('ch')},
b AS (SELECT l."column", len(list_filter(e.edges[2:5], lambda x: x < l.value)) AS bin FROM l JOIN e USING ("column")),
c AS (SELECT "column", bin, count(*) AS count FROM b GROUP BY 1, 2),
g AS (SELECT "column", values, k AS bin, edges[k + 1] AS lo_edge, edges[k + 2] AS hi_edge FROM e, range(5) t(k))
SELECT g."column", g.bin::INT AS bin, lo_edge, hi_edge, coalesce(count, 0)::BIGINT AS count, coalesce(count, 0) / values AS share
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
"""

SUBSCRIBER_CUT_BINS_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), {_edges_sql('clean')},
lc AS ({' UNION ALL '.join(f'''SELECT customer_id, '{c}' AS "column", {c}::DOUBLE AS value FROM clean''' for c in BIN_FIELDS)})
SELECT customer_id, lc."column",
  CASE WHEN value IS NOT NULL AND NOT (value::VARCHAR IN ('nan', '-nan')) THEN len(list_filter(e.edges[2:5], lambda x: x < lc.value)) END::INT AS bin
FROM lc LEFT JOIN e USING ("column")
"""

SUBSCRIBER_QUANTILE_BINS_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
l AS (SELECT * FROM ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS value FROM clean" for c in BIN_FIELDS)})
      WHERE value IS NOT NULL AND NOT (value::VARCHAR IN ('nan', '-nan'))),
q AS (SELECT feature, quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]) AS e FROM l GROUP BY 1),
g AS (SELECT feature, k::INT AS bin, e[k + 1] AS lo, e[k + 2] AS hi, e FROM q, range(4) t(k)),
b AS (SELECT l.feature, len(list_filter(q.e[2:4], lambda x: x <= l.value)) AS bin FROM l JOIN q USING (feature)),
c AS (SELECT feature, bin, count(*) AS count FROM b GROUP BY 1, 2)
SELECT g.feature, g.bin, lo, hi, coalesce(count, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
"""

SUBSCRIBER_TARGET_PROFILE_SQL = """
WITH l AS (
  SELECT 'churn' AS target, churn AS cls, true AS whole FROM subscribers
  UNION ALL SELECT 'contract', contract, true FROM subscribers
  UNION ALL SELECT 'senior_citizen', senior_citizen::VARCHAR, true FROM subscribers
  UNION ALL SELECT 'tenure', tenure::VARCHAR, true FROM subscribers
  UNION ALL SELECT 'monthly_charges', monthly_charges::VARCHAR, monthly_charges = floor(monthly_charges) FROM subscribers),
c AS (SELECT target, cls, count(*) AS count, bool_and(whole) AS whole FROM l WHERE cls IS NOT NULL GROUP BY 1, 2),
t AS (SELECT target, count(*) AS "distinct", bool_and(whole) AS w, sum(count) AS nonnull,
        CASE WHEN count(*) <= 2 THEN 'binary' WHEN bool_and(whole) THEN 'multiclass' ELSE 'continuous' END AS kind
      FROM c GROUP BY 1)
SELECT t.target, kind, "distinct"::BIGINT AS "distinct", cls AS class, count::BIGINT AS count
FROM c JOIN t USING (target) WHERE kind <> 'continuous'
UNION ALL SELECT target, kind, "distinct"::BIGINT, NULL, nonnull::BIGINT FROM t WHERE kind = 'continuous'
"""

_TV_FULL_SQL = f"""
clean AS ({CLEAN_SUBSCRIBERS_SQL}),
hk AS (SELECT *, row_number() OVER (ORDER BY {uniform_sql("'42:holdout:' || customer_id")}, customer_id) - 1 AS p,
       count(*) OVER () AS n FROM clean),
tvc AS (SELECT * FROM hk WHERE p >= floor(0.25 * n))
"""

SUBSCRIBER_STANDARD_SCALE_SQL = f"""
WITH {_TV_FULL_SQL},
m AS (SELECT {', '.join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in BIN_FIELDS)} FROM tvc)
{' UNION ALL '.join(f"SELECT customer_id, '{c}' AS feature, ({c} - m_{c}) / s_{c} AS z FROM clean, m" for c in BIN_FIELDS)}
"""

SUBSCRIBER_ORDINAL_VOCAB_SQL = f"""
WITH {_TV_FULL_SQL},
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS field, {c} AS value FROM tvc" for c in VOCAB_FIELDS)}),
c AS (SELECT field, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY value COLLATE "C") - 1)::INT AS idx, count::BIGINT AS count FROM c
"""


def _one_hot_sql() -> str:
    lv = " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS field, {c} AS level FROM tvc WHERE {c} IS NOT NULL" for c in ONE_HOT_FIELDS)
    val = " ".join(f"WHEN '{c}' THEN c.{c}" for c in ONE_HOT_FIELDS)
    ok = " AND ".join(f"{c} IN (SELECT level FROM lv WHERE field = '{c}')" for c in ONE_HOT_FIELDS)
    return f"""
WITH {_TV_FULL_SQL}, lv AS ({lv}),
nl AS (SELECT field, count(*) AS k FROM lv GROUP BY 1),
kept AS (SELECT field, level FROM (SELECT lv.field, level, k,
          row_number() OVER (PARTITION BY lv.field ORDER BY level COLLATE "C") AS r FROM lv JOIN nl USING (field))
         WHERE k <> 2 OR r = 2),
good AS (SELECT * FROM clean WHERE {ok})
SELECT c.customer_id, k.field || '_' || k.level AS indicator,
  CASE WHEN (CASE k.field {val} END) = k.level THEN 1.0 ELSE 0.0 END AS value
FROM good c, kept k
"""


SUBSCRIBER_ONE_HOT_SQL = _one_hot_sql()
