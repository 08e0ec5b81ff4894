"""Every operator on tables without rows."""

import os

import pytest
from pyspark.sql import functions as F

from sheaf.llm.credentials import find_secrets
from sheaf.llm.decontaminate import drop_contaminated
from sheaf.llm.line_dedup import drop_repeated_lines
from sheaf.llm.near_duplicates import drop_near_duplicates, near_duplicates
from sheaf.llm.neighbours import nearest_vectors
from sheaf.llm.personal_data import find_personal_data, fit_field
from sheaf.llm.toxicity import drop_toxic


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, n_chars bigint")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    vectors = spark.createDataFrame([], "id bigint, vector array<float>")
    assert near_duplicates(docs).count() == 0
    assert nearest_vectors(vectors, vectors).count() == 0
    assert docs.select(find_secrets(F.col("text"))).count() == 0
    assert docs.select(find_personal_data(F.col("text"), fit_field(docs))).count() == 0
    for left in (drop_near_duplicates(docs), drop_repeated_lines(docs), drop_contaminated(docs, items), drop_toxic(docs, labels)):
        assert left.count() == 0 and left.columns == docs.columns


def test_chat_without_rows(spark):
    from sheaf.llm.chat import conversation_digests

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_digests(spark, turns).count() == 0
