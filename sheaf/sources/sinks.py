"""Writers: whole tables, partitioned tables and append logs.

Writes go to Parquet folders named by the caller. A written table is read
back so later steps start from the files, not from the lineage that made
them; that also cuts lineage for long jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    df.write.mode(mode).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path) if fmt == "parquet" else df


def write_partitioned(df: DataFrame, path: str, cols: list[str], mode: str = "overwrite", fmt: str = "parquet",
                      dynamic: bool = False) -> None:
    """Write one folder per value of ``cols``.

    With ``dynamic`` only the partitions present in ``df`` are replaced, so a
    load that is rerun after a stop rewrites the days it covers and leaves the
    others alone instead of duplicating them.
    """
    writer = df.write.mode(mode).format(fmt).partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def append_table(df: DataFrame, path: str, cols: list[str] | None = None) -> None:
    writer = df.write.mode("append").format("parquet")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)
