"""Clean a text corpus and turn it into token ids, in five stages.

Each stage takes the session, the documents its predecessor left, and the
folder with the labels and benchmark tables. ``run`` writes every stage's
result below the shared checkpoint folder and reads it back for the next, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.decontaminate import drop_contaminated
from sheaf.llm.line_dedup import drop_repeated_lines
from sheaf.llm.near_duplicates import drop_near_duplicates
from sheaf.llm.pieces import default_model, encode_and_decode
from sheaf.llm.toxicity import drop_toxic
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table
from sheaf.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document has, and count the characters that stay."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = docs.withColumn("__coded", encode_and_decode(F.col("text"), default_model()))
    return coded.withColumns({"ids": F.col("__coded.ids"), "text": F.col("__coded.text")}).drop("__coded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("piece coding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
