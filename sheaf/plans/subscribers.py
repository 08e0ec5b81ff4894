"""Subscriber churn table: ingest, feature table, fill-nulls.

The raw export has exact repeated rows, flags that differ in case or carry
blanks, and charges stored as text. ``clean_subscribers`` makes one row per
customer in a single keyed aggregation (exact copies collapse map-side, so a
customer repeated a million times costs nothing extra), and sends customers
whose rows disagree or whose flags are not Yes/No to a quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.text import yes_no
from sheaf.operators.encode import DummyEncoder, fit_levels, long_form
from sheaf.sources.sinks import write_table
from sheaf.session import output_dir
from sheaf.sources.tables import SCHEMAS, read_table

FLAG_FIELDS = ["partner", "dependents", "phone_service", "paperless_billing", "churn"]
ADDON_FIELDS = [
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
]
# Fields recoded to -1/0/1 in the model input.
RECODED_FIELDS = ["gender", "partner", "dependents", "phone_service", "multiple_lines"] + ADDON_FIELDS + [
    "paperless_billing"
]
# Multi-level fields that become drop-first indicators.
INDICATOR_FIELDS = ["internet_service", "contract", "payment_method"]
NUMERIC_FIELDS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
# Categorical fields profiled for shares, with senior_citizen as text.
SHARE_FIELDS = (
    ["gender", "senior_citizen", "partner", "dependents", "phone_service", "multiple_lines", "internet_service"]
    + ADDON_FIELDS
    + ["contract", "paperless_billing", "payment_method"]
)
# Recoding of text values to numbers used by the model input.
RECODE_MAP = {
    "Yes": 1.0,
    "Female": 1.0,
    "No": 0.0,
    "Male": 0.0,
    "No internet service": 0.0,
    "No phone service": -1.0,
}

CLEAN_COLUMNS = [
    "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure", "phone_service",
    "multiple_lines", "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "contract", "paperless_billing", "payment_method",
    "monthly_charges", "total_charges", "churn_flag",
]


def _raw_columns() -> list[str]:
    return [c.strip().split(" ")[0] for c in SCHEMAS["subscribers"].split(",")]


def parse_total_charges(c):
    t = F.trim(F.col(c))
    return F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(t == "", F.lit(0.0)).otherwise(
        t.try_cast("double")
    )


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """One row per customer with ``status`` ('ok' or a quarantine reason) and counts.

    Columns: the clean columns, ``reason`` (null when clean), ``rows_read`` and
    ``rows_distinct`` for the customer.
    """
    cols = _raw_columns()
    # Exact copies collapse here; partial aggregation removes them before the shuffle.
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    norm_exprs = []
    for c in cols:
        if c == "customer_id":
            continue
        if c in FLAG_FIELDS:
            norm_exprs.append(yes_no(c).alias(c))
        elif c == "total_charges":
            norm_exprs.append(parse_total_charges(c).alias(c))
        else:
            norm_exprs.append(F.col(c))
    rec = F.struct(*norm_exprs)
    per_customer = distinct_rows.groupBy("customer_id").agg(
        F.min(rec).alias("lo"),
        F.max(rec).alias("hi"),
        F.sum("__copies").alias("rows_read"),
        F.count(F.lit(1)).alias("rows_distinct"),
    )
    bad_flag = F.coalesce(
        *[F.when(F.col(f"lo.{f}").isNotNull() & ~F.col(f"lo.{f}").isin("Yes", "No"), F.lit(f"bad_flag:{f}"))
          for f in FLAG_FIELDS]
    )
    reason = F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.lit("conflicting_rows")).otherwise(bad_flag)
    out = per_customer.select(
        "customer_id",
        *[F.col(f"lo.{c}").alias(c) for c in cols if c not in ("customer_id", "churn")],
        F.when(F.col("lo.churn") == "Yes", 1).when(F.col("lo.churn") == "No", 0).cast("int").alias("churn_flag"),
        reason.alias("reason"),
        "rows_read",
        "rows_distinct",
    )
    return out


def ingest_counts(cleaned: DataFrame) -> DataFrame:
    """Counts of rows read, exact repeats removed, customers quarantined and written."""
    return cleaned.agg(
        F.sum("rows_read").alias("read"),
        (F.sum("rows_read") - F.sum("rows_distinct")).alias("repeated"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("written"),
    )


def subscriber_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean subscriber table; writes the clean, quarantine and counts tables to ``out_dir`` (by default a new folder)."""
    out_dir = output_dir(spark, out_dir, "subscriber-ingest")
    cleaned = clean_subscribers(read_table(spark, data_dir, "subscribers"))
    staged = write_table(cleaned, os.path.join(out_dir, "_staged"))
    write_table(
        staged.where(F.col("reason").isNotNull()).select("customer_id", "reason"),
        os.path.join(out_dir, "quarantine"),
    )
    write_table(ingest_counts(staged), os.path.join(out_dir, "counts"))
    return write_table(staged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS), os.path.join(out_dir, "clean"))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean subscriber table (the rows the ingest writes), computed for downstream jobs."""
    cleaned = clean_subscribers(read_table(spark, data_dir, "subscribers"))
    return cleaned.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def recode(c: str):
    """Yes/Female -> 1, No/Male/'No internet service' -> 0, 'No phone service' -> -1, null -> 0."""
    col = F.col(c)
    expr = F.when(col.isNull(), F.lit(0.0))
    for text, val in RECODE_MAP.items():
        expr = expr.when(col == text, F.lit(val))
    return expr.otherwise(col.try_cast("double"))


def feature_vector(names: list[str]) -> Column:
    """The model input for a saved list of feature names; a category that the list lacks gives 0 in all its field's indicators."""

    def feature(name: str) -> Column:
        if name in RECODED_FIELDS:
            return recode(name)
        if name in NUMERIC_FIELDS:
            return F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        for field in INDICATOR_FIELDS:
            if name.startswith(f"{field}_"):
                return F.coalesce((F.col(field) == name.removeprefix(f"{field}_")).cast("double"), F.lit(0.0))
        raise ValueError(f"unknown feature {name}")

    return F.array(*[feature(name).cast("double") for name in names])


class FeatureSpec:
    """Frozen list of model features for the clean subscriber table."""

    def __init__(self, levels: dict[str, list[str]]):
        self.encoder = DummyEncoder(levels, drop_first=True)

    @classmethod
    def fit(cls, clean: DataFrame) -> "FeatureSpec":
        return cls(fit_levels(clean, INDICATOR_FIELDS))

    @property
    def names(self) -> list[str]:
        return list(RECODED_FIELDS) + self.encoder.names + list(NUMERIC_FIELDS)

    def pairs(self):
        out = [(f, recode(f)) for f in RECODED_FIELDS]
        out += self.encoder.columns()
        out += [(f, F.coalesce(F.col(f).cast("double"), F.lit(0.0))) for f in NUMERIC_FIELDS]
        return out

    def vector(self, clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Wide form: ``features array<double>`` in the frozen order, plus ``label``."""
        keep = keep or ["customer_id"]
        arr = F.array(*[e.cast("double") for _, e in self.pairs()])
        return clean.select(*keep, arr.alias("features"), F.col("churn_flag").alias("label"))

    def long(self, clean: DataFrame) -> DataFrame:
        return long_form(clean, ["customer_id", "churn_flag"], self.pairs()).select(
            "customer_id", "feature", "value", F.col("churn_flag").alias("label")
        )


def subscriber_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric model input in long form: one row per customer and feature."""
    clean = clean_table(spark, data_dir)
    spec = FeatureSpec.fit(clean)
    table = spec.long(clean)
    out_dir = output_dir(spark, out_dir, "subscriber-features")
    if out_dir:
        spark.createDataFrame([(i, n) for i, n in enumerate(spec.names)], "position int, feature string").write.mode(
            "overwrite"
        ).parquet(os.path.join(out_dir, "feature_list"))
        return write_table(table, os.path.join(out_dir, "features"))
    return table


def subscriber_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with every null set to 0 (numbers) or '0' (text)."""
    raw = read_table(spark, data_dir, "subscribers").dropDuplicates()
    filled = []
    for f in raw.schema.fields:
        if f.name == "customer_id":
            filled.append(F.col(f.name))
        elif f.dataType.typeName() == "string":
            filled.append(F.coalesce(F.col(f.name), F.lit("0")).alias(f.name))
        else:
            filled.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
    return raw.select(*filled).select(
        "customer_id", "gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
        "online_security", "tech_support", "contract", "payment_method", "monthly_charges",
    )


# DuckDB statement of the clean subscriber table, shared by the checks of the
# jobs that start from it.
CLEAN_SUBSCRIBERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers),
n AS (
  SELECT customer_id, gender, senior_citizen,
    CASE WHEN lower(trim(partner))='yes' THEN 'Yes' WHEN lower(trim(partner))='no' THEN 'No' ELSE trim(partner) END AS partner,
    CASE WHEN lower(trim(dependents))='yes' THEN 'Yes' WHEN lower(trim(dependents))='no' THEN 'No' ELSE trim(dependents) END AS dependents,
    tenure,
    CASE WHEN lower(trim(phone_service))='yes' THEN 'Yes' WHEN lower(trim(phone_service))='no' THEN 'No' ELSE trim(phone_service) END AS phone_service,
    multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support,
    streaming_tv, streaming_movies, contract,
    CASE WHEN lower(trim(paperless_billing))='yes' THEN 'Yes' WHEN lower(trim(paperless_billing))='no' THEN 'No' ELSE trim(paperless_billing) END AS paperless_billing,
    payment_method, monthly_charges,
    CASE WHEN total_charges IS NULL THEN NULL WHEN trim(total_charges) = '' THEN 0.0
         ELSE TRY_CAST(trim(total_charges) AS DOUBLE) END AS total_charges,
    CASE WHEN lower(trim(churn))='yes' THEN 'Yes' WHEN lower(trim(churn))='no' THEN 'No' ELSE trim(churn) END AS churn
  FROM d),
g AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions FROM (SELECT DISTINCT * FROM n))
SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, phone_service, multiple_lines,
  internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv,
  streaming_movies, contract, paperless_billing, payment_method, monthly_charges, total_charges,
  CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn_flag
FROM g
WHERE versions = 1
  AND coalesce(partner IN ('Yes','No'), true) AND coalesce(dependents IN ('Yes','No'), true)
  AND coalesce(phone_service IN ('Yes','No'), true) AND coalesce(paperless_billing IN ('Yes','No'), true)
  AND coalesce(churn IN ('Yes','No'), true)
"""

SUBSCRIBER_INGEST_SQL = CLEAN_SUBSCRIBERS_SQL


def _recode_sql(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN {v}" for k, v in RECODE_MAP.items())
    return f"CASE WHEN {c} IS NULL THEN 0.0 {whens} ELSE TRY_CAST({c} AS DOUBLE) END"


def _feature_table_sql() -> str:
    recoded = "\n  UNION ALL ".join(
        f"SELECT customer_id, '{f}' AS feature, {_recode_sql(f)} AS value, churn_flag AS label FROM clean"
        for f in RECODED_FIELDS
    )
    numeric = "\n  UNION ALL ".join(
        f"SELECT customer_id, '{f}', coalesce({f}::DOUBLE, 0.0), churn_flag FROM clean" for f in NUMERIC_FIELDS
    )
    levels = "\n  UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS level FROM clean WHERE {f} IS NOT NULL" for f in INDICATOR_FIELDS
    )
    values = " ".join(f"WHEN '{f}' THEN c.{f}" for f in INDICATOR_FIELDS)
    return f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
lv AS (SELECT DISTINCT field, level FROM ({levels})),
kept AS (SELECT field, level FROM (
  SELECT field, level, row_number() OVER (PARTITION BY field ORDER BY level COLLATE "C") AS k FROM lv) WHERE k > 1)
SELECT * FROM ({recoded}
  UNION ALL {numeric}
  UNION ALL SELECT c.customer_id, k.field || '_' || k.level,
    CASE WHEN (CASE k.field {values} END) = k.level THEN 1.0 ELSE 0.0 END, c.churn_flag
  FROM clean c, kept k)
"""


SUBSCRIBER_FEATURE_TABLE_SQL = _feature_table_sql()

SUBSCRIBER_FILL_NULLS_SQL = """
SELECT customer_id, coalesce(gender, '0') AS gender, coalesce(partner, '0') AS partner,
  coalesce(dependents, '0') AS dependents, coalesce(phone_service, '0') AS phone_service,
  coalesce(multiple_lines, '0') AS multiple_lines, coalesce(internet_service, '0') AS internet_service,
  coalesce(online_security, '0') AS online_security, coalesce(tech_support, '0') AS tech_support,
  coalesce(contract, '0') AS contract, coalesce(payment_method, '0') AS payment_method,
  coalesce(monthly_charges, 0) AS monthly_charges
FROM (SELECT DISTINCT * FROM subscribers)
"""


def subscriber_feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules broken by the model input before nulls are filled: NaN, infinite, null values, missing columns.

    The recoded flags, indicators and numeric fields are checked in one
    aggregation over the clean table; an empty result means every feature is
    usable as it is.
    """
    from sheaf.operators.table import validate_features

    clean = clean_table(spark, data_dir)
    spec = FeatureSpec.fit(clean)
    raw_numeric = {f: F.col(f).cast("double") for f in NUMERIC_FIELDS}
    cols = [(n, raw_numeric.get(n, e)) for n, e in spec.pairs()]
    wide = clean.select(*[e.cast("double").alias(n) for n, e in cols])
    return validate_features(wide, [n for n, _ in cols], expected=spec.names)
