"""Churn scores of subscriber export rows while they arrive.

Rows of one customer may come in any batch: again as copies, which add
nothing, or in a second version, which rejects the customer. So each batch
only appends what it says about its customers, cleaned and scored, under its
own number. Replaying a batch after a failure replaces exactly its rows, and
readers bring the batches together, whatever their order and sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheaf.operators.models import load_model, score
from sheaf.plans.subscribers import CLEAN_COLUMNS, clean_subscribers, feature_vector
from sheaf.session import work_dir
from sheaf.sources.sinks import write_table


class SubscriberScorer:
    """The ``foreachBatch`` function: clean a batch as the ingest does, and score its customers with a saved model."""

    def __init__(self, model_dir: str, out_dir: str):
        self.model_dir, self.out_dir, self.loaded = model_dir, out_dir, None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.loaded is None:
            self.loaded = load_model(batch.sparkSession, self.model_dir)
        model, names, _ = self.loaded
        seen = write_table(clean_subscribers(batch).select(*CLEAN_COLUMNS, "reason"), work_dir(batch.sparkSession, "arrived"))
        kept = seen.where(F.col("reason").isNull()).withColumn("features", feature_vector(names))
        rejected = seen.where(F.col("reason").isNotNull()).withColumn("score", F.lit(None).cast("double"))
        write_table(score(model, kept, [*CLEAN_COLUMNS, "reason"]).unionByName(rejected), f"{self.out_dir}/batch={batch_id}")


def run_scoring(stream: DataFrame, model_dir: str, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score the rows of ``stream`` into ``out_dir``; started again with the same folders it goes on where it stopped.

    With ``available_now`` it handles what is there and ends; else it keeps running.
    """
    writer = stream.writeStream.foreachBatch(SubscriberScorer(model_dir, out_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """customer_id, reason (null unless rejected) and score over all batches so far."""
    rows = spark.read.parquet(out_dir)
    record = F.struct(*[F.col(c) for c in CLEAN_COLUMNS if c != "customer_id"])
    seen = rows.groupBy("customer_id").agg(F.min(record).alias("lo"), F.max(record).alias("hi"), F.max("reason").alias("reason"), F.max("score").alias("score"))
    return seen.withColumn("reason", F.when(~F.col("lo").eqNullSafe(F.col("hi")), "conflicting_rows").otherwise(F.col("reason")))


def scored_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per accepted customer: churn probability, and 1 where it is above one half."""
    kept = _customers(spark, out_dir).where(F.col("reason").isNull())
    return kept.select("customer_id", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def rejected_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Customers that the ingest rejects, with the reason."""
    return _customers(spark, out_dir).where(F.col("reason").isNotNull()).select("customer_id", "reason")
