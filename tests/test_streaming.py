"""Streaming jobs end with the same tables as batch jobs, and a restart counts nothing twice."""

import os

from pyspark.sql import functions as F
from sheaf.plans import prices
from sheaf.sources.tables import SCHEMAS, read_table
from sheaf.streaming.bars import read_bars, run_daily_bars


def _write_arrivals(spark, sf_small, folder, parts):
    t = read_table(spark, sf_small, "price_ticks")
    # Arrival files in received_at order; every replay and late bar lands in some file.
    t.repartitionByRange(parts, "received_at", "tick_id").write.parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.select("symbol", "day", "open", "high", "low", "close", "volume", "bars").collect())


def test_stream_equals_batch_and_restart_is_idempotent(spark, sf_small, scratch):
    source = os.path.join(scratch, "arrivals")
    _write_arrivals(spark, sf_small, source, 5)
    out, ckpt = os.path.join(scratch, "bars"), os.path.join(scratch, "ckpt")

    def stream(max_files):
        s = spark.readStream.schema(SCHEMAS["price_ticks"]).option("maxFilesPerTrigger", max_files).parquet(source)
        run_daily_bars(s, out, ckpt).awaitTermination()

    stream(2)
    want = _rows(prices.daily_bars(spark, sf_small))
    assert _rows(read_bars(spark, out)) == want
    # A restart from the checkpoint with nothing new changes nothing.
    stream(2)
    assert _rows(read_bars(spark, out)) == want
    # Replaying every file into a fresh checkpoint counts replays once.
    ckpt = os.path.join(scratch, "ckpt2")
    stream(5)
    assert _rows(read_bars(spark, out)) == want
    assert read_bars(spark, out).groupBy("symbol", "day").count().where(F.col("count") > 1).count() == 0
