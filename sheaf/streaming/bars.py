"""Daily OHLCV bars maintained from a stream of minute bars.

Bars arrive out of order: up to days late, and replays (exact copies) may
come at any time. A watermark would have to drop some of them, so instead of
keeping aggregation state in memory the job keeps it in tables:

* a tick store, partitioned by day, holding each tick_id once;
* the bar table, partitioned by day.

Each micro-batch (``foreachBatch``) merges its ticks into the tick store for
the days it touches and recomputes only those days' bars. Both writes replace
whole day partitions with a deterministic result, so re-running a batch after
a failure, or restarting from the checkpoint, gives the same tables: no bar is
counted twice and no late bar is lost. The final bar table equals the batch
``daily_ohlcv`` over all ticks.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheaf.plans.prices import daily_ohlcv, utc_day
from sheaf.session import work_dir
from sheaf.sources.sinks import write_partitioned

TICK_FIELDS = ["tick_id", "feed", "symbol", "ts", "open", "high", "low", "close", "volume"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class DailyBarMerger:
    """The ``foreachBatch`` function: merge a batch of ticks and rebuild the days it touches."""

    def __init__(self, tick_store: str, bar_table: str):
        self.tick_store = tick_store
        self.bar_table = bar_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*TICK_FIELDS).withColumn("day", utc_day(F.col("ts")))
        days = new.select("day").distinct()
        if days.limit(1).count() == 0:
            return
        stored = _read_or_none(spark, self.tick_store)
        merged = new
        if stored is not None:
            # The days of one batch are few (bounded by the calendar), so the
            # semi join broadcasts them and prunes the store's day partitions.
            old = stored.join(F.broadcast(days), "day", "left_semi").select(*TICK_FIELDS, "day")
            merged = old.unionByName(merged)
        merged = merged.dropDuplicates(["tick_id"])
        # Stage first: the store cannot be overwritten while it is being read.
        stage = work_dir(spark, f"bars-batch-{batch_id}")
        merged.write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        # Contiguous runs of days per task keep the number of files per day small.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_partitioned(staged.repartitionByRange(parts, "day", "tick_id"), self.tick_store, ["day"],
                          mode="overwrite", dynamic=True)
        bars = daily_ohlcv(staged.drop("day"))
        write_partitioned(bars.repartitionByRange(parts, "day", "symbol"), self.bar_table, ["day"],
                          mode="overwrite", dynamic=True)


def run_daily_bars(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``out_dir``/bars up to date; the tick store is ``out_dir``/ticks.

    With ``available_now`` the query processes everything present and stops,
    which is how a scheduled incremental job runs; otherwise it keeps running.
    """
    merger = DailyBarMerger(os.path.join(out_dir, "ticks"), os.path.join(out_dir, "bars"))
    writer = stream.writeStream.foreachBatch(merger).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    bars = spark.read.parquet(os.path.join(out_dir, "bars"))
    return bars.select("symbol", "day", "open", "high", "low", "close", "volume", F.col("bars").cast("bigint"))
