"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) fixes column types
before any data is touched, lets Parquet prune columns and push filters, and
makes a drifted export fail loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "subscribers": (
        "customer_id string, gender string, senior_citizen int, partner string, dependents string, "
        "tenure int, phone_service string, multiple_lines string, internet_service string, "
        "online_security string, online_backup string, device_protection string, tech_support string, "
        "streaming_tv string, streaming_movies string, contract string, paperless_billing string, "
        "payment_method string, monthly_charges double, total_charges string, churn string"
    ),
    "churn_scores": "model string, fold int, customer_id string, label int, score double",
    "price_ticks": (
        "tick_id bigint, feed string, symbol string, ts double, open double, high double, low double, "
        "close double, volume double, received_at timestamp_ntz"
    ),
    "digit_images": "image_id bigint, role string, label int, height int, width int, pixels array<int>",
    "digit_scores": "run_id string, image_id bigint, label int, logits array<double>",
    "grid_sweep_rows": (
        "sheet string, row_no int, iteration string, layers string, activation string, loss string, "
        "learning_rate string, epochs string, dropout string, precision string, recall string, "
        "f1_score string, accuracy string, duration string, mean_duration string, "
        "expected_remaining string, progress string"
    ),
    "trial_log": (
        "entry_id bigint, study string, number bigint, state string, value double, "
        "datetime_start timestamp_ntz, datetime_complete timestamp_ntz, params_json string, "
        "user_attrs_json string, saved_at timestamp_ntz"
    ),
    "epoch_history": (
        "study string, number bigint, epoch int, n_estimators int, train_loss double, val_loss double, "
        "train_accuracy double, val_accuracy double, train_ks double, val_ks double"
    ),
    "category_vectors": "field string, category_id bigint, value string, vector array<double>",
    "batch_log": "study string, number bigint, epoch int, batch int, batch_size int, loss double",
    "search_space": (
        "study_kind string, param string, kind string, low double, high double, step double, "
        "log boolean, choices array<string>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
