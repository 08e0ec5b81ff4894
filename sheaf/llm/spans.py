"""Columns that summarise arrays of text spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest_columns(base: str, kinds: Sequence[str], every: str | None = None) -> list[Column]:
    """Counts per kind and a digest of the ``base`` spans, then ``every`` span (the base ones by default) as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined_spans(F.col(base)), 256).alias("base_sha256")
    return [*map(count, kinds), digest, joined_spans(F.col(every or base)).alias("spans")]
