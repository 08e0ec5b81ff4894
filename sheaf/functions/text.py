"""Parsing and formatting of the text forms found in exported sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_comma_decimal(c) -> Column:
    """'0,9460' -> 0.946; empty or unparsable text -> null."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("double")).otherwise(
        F.regexp_replace(t, ",", ".").try_cast("double")
    )


def parse_dot_decimal(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def parse_int(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("int")).otherwise(t.try_cast("int"))


def format_comma_decimal(c, digits: int = 4) -> Column:
    """0.946 -> '0,9460' (fixed decimals, comma separator)."""
    return F.regexp_replace(F.format_string(f"%.{digits}f", _col(c)), r"\.", ",")


_DURATION = r"^\s*(\d+)h\s+(\d+)m\s+([0-9]+(?:\.[0-9]+)?)s\s*$"


def parse_duration(c) -> Column:
    """'1h 2m 3.45s' -> 3723.45 seconds; anything else -> null."""
    t = _col(c)
    ok = t.rlike(_DURATION)
    h = F.regexp_extract(t, _DURATION, 1).try_cast("double")
    m = F.regexp_extract(t, _DURATION, 2).try_cast("double")
    s = F.regexp_extract(t, _DURATION, 3).try_cast("double")
    return F.when(ok, h * 3600 + m * 60 + s)


def format_duration(c) -> Column:
    """Seconds -> 'Hh Mm S.SSs', rounded to hundredths first so seconds never read 60.00.

    The value is first rounded to microseconds, so sums that differ only in
    the last bits (from a different addition order) format the same.
    """
    cs = F.round(F.round(_col(c), 6) * 100).cast("bigint")
    h = F.floor(cs / 360000)
    m = F.pmod(F.floor(cs / 6000), F.lit(60))
    s = F.pmod(cs, F.lit(6000)) / 100.0
    return F.format_string("%dh %dm %.2fs", h.cast("bigint"), m.cast("bigint"), s)


def format_progress(i, n) -> Column:
    """Run i of n as 'i/n'."""
    return F.concat_ws("/", _col(i).cast("string"), _col(n).cast("string"))


def parse_int_list(c) -> Column:
    """'[20, 40]' -> [20, 40]; unparsable elements make the whole value null."""
    t = F.trim(_col(c))
    inner = F.regexp_extract(t, r"^\[(.*)\]$", 1)
    ok = t.rlike(r"^\[\s*(\d+\s*(,\s*\d+\s*)*)?\]$")
    parts = F.filter(F.split(inner, ","), lambda x: F.trim(x) != "")
    return F.when(ok, F.transform(parts, lambda x: F.trim(x).cast("int")))


def yes_no(c) -> Column:
    """Trim and match Yes/No without regard to case; other text is kept trimmed."""
    t = F.trim(_col(c))
    low = F.lower(t)
    return F.when(low == "yes", "Yes").when(low == "no", "No").otherwise(t)
