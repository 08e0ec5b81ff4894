"""Tabular network input: categories as numbers of a fitted vocabulary, or as trained vectors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.plans.churn_splits import assignments
from sheaf.plans.profile import VOCAB_FIELDS, subscriber_ordinal_vocab
from sheaf.plans.subscribers import clean_table
from sheaf.session import output_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table

NUMBERS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
INPUT_FIELDS = [
    "gender", "senior_citizen", "partner", "dependents", "tenure", "phone_service", "multiple_lines", "internet_service",
    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
    "contract", "paperless_billing", "payment_method", "monthly_charges", "total_charges",
]


def with_levels(df: DataFrame, levels: DataFrame, value: Column) -> DataFrame:
    """Add ``__levels``, a map from field and level to ``value``.

    The levels of categorical fields are few and do not grow with the rows, so
    they fit one broadcast row.
    """
    entry = F.struct(F.struct("field", "value"), value)
    return df.crossJoin(F.broadcast(levels.agg(F.map_from_entries(F.collect_list(entry)).alias("__levels"))))


def level_of(field: str) -> Column:
    """The value of a row's level of ``field``, null if the level is null or unknown."""
    return F.try_element_at("__levels", F.struct(F.lit(field).alias("field"), F.col(field).alias("value")))


def number(field: str) -> Column:
    return F.coalesce(F.col(field).cast("double"), F.lit(0.0))


def subscriber_vocab_encode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category numbers, continuous values and label of every customer, by the vocabulary of the trainval ones.

    Unseen values are null; ``out_dir`` gets a table of them with their customer counts.
    """
    vocabulary = subscriber_ordinal_vocab(spark, data_dir).where(F.col("value").isNotNull())
    rows = with_levels(assignments(spark, data_dir), vocabulary, F.col("idx"))
    missing = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.when(level_of(f).isNull(), F.col(f)).alias("value")) for f in VOCAB_FIELDS
    ])).alias("m")
    unseen = rows.select(missing).where("m.value is not null").groupBy("m.field", "m.value").agg(F.count("*").alias("customers"))
    write_table(unseen, os.path.join(output_dir(spark, out_dir, "vocabulary"), "unseen"))
    return rows.select(
        "customer_id", "role", F.array(*[level_of(f) for f in VOCAB_FIELDS]).alias("categories"),
        F.array(*[number(f) for f in NUMBERS]).alias("continuous"), F.col("churn_flag").cast("int").alias("label"),
    )


def churn_embedding_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Network input with each category replaced by its trained vector and numbers passed through.

    Customers with a category that has no vector are left out; ``out_dir``
    gets them with every offending field.
    """
    vectors = read_table(spark, data_dir, "category_vectors").where("field is not null and value is not null")
    rows = with_levels(clean_table(spark, data_dir), vectors, F.struct("category_id", "vector"))
    known = [f for f in INPUT_FIELDS if f not in NUMBERS]
    rows = rows.withColumn("__missing", F.array_compact(F.array(*[F.when(level_of(f).isNull(), F.lit(f)) for f in known])))
    rejects = rows.select("customer_id", F.explode("__missing").alias("field"))
    write_table(rejects, os.path.join(output_dir(spark, out_dir, "embedding"), "rejects"))
    features = [F.array(number(f)) if f in NUMBERS else level_of(f)["vector"] for f in INPUT_FIELDS]
    return rows.where(F.size("__missing") == 0).select(
        "customer_id", F.array(*[level_of(f)["category_id"] for f in known]).alias("category_ids"),
        F.concat(*features).alias("features"), F.col("churn_flag").cast("int").alias("label"),
    )
