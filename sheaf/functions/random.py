"""Keyed pseudo-random numbers.

A keyed uniform is a pure function of (seed, salt, key): the first 13 hex
digits of md5('seed:salt:key') read as a 52-bit integer, plus one half, over
2**52. It lies strictly inside (0, 1), does not depend on partitioning or row
order, and the same formula in SQL engines gives the same numbers, so random
operators (shuffles, folds, samples, noise) are reproducible and checkable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0

# The same uniform as a DuckDB macro, for checking queries against SQL.
UNIFORM_SQL_MACRO = (
    "CREATE OR REPLACE MACRO u(s) AS "
    "((('0x' || substr(md5(s), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0"
)


def uniform_sql(text_expr: str) -> str:
    """The keyed uniform as a DuckDB expression over a text expression 'seed:salt:key'."""
    return f"(((('0x' || substr(md5({text_expr}), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"


def _key_text(seed, salt: str, parts) -> Column:
    cols = [F.lit(str(seed)), F.lit(str(salt))]
    for p in parts:
        cols.append(p.cast("string") if isinstance(p, Column) else F.lit(str(p)))
    return F.concat_ws(":", *cols)


def keyed_uniform(*parts, seed=42, salt: str = "u") -> Column:
    """Uniform in (0, 1) from md5('seed:salt:part1:part2...')."""
    text = _key_text(seed, salt, parts)
    hexdigits = F.substring(F.md5(text), 1, 13)
    as_int = F.conv(hexdigits, 16, 10).cast("bigint").cast("double")
    return (as_int + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_normal(*parts, seed=42, salt: str = "n") -> Column:
    """Standard normal draw by Box-Muller on two keyed uniforms."""
    u1 = keyed_uniform(*parts, seed=seed, salt=salt + ".1")
    u2 = keyed_uniform(*parts, seed=seed, salt=salt + ".2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def keyed_beta_half(*parts, seed=42, salt: str = "b") -> Column:
    """Beta(1/2, 1/2) draw: sin^2(pi u / 2) is arcsine distributed."""
    u = keyed_uniform(*parts, seed=seed, salt=salt)
    return F.pow(F.sin(F.lit(math.pi / 2) * u), 2)


def python_uniform(*parts, seed=42, salt: str = "u") -> float:
    """The keyed uniform computed in Python, for tests and small driver-side tables."""
    import hashlib

    text = ":".join([str(seed), str(salt)] + [str(p) for p in parts])
    value = int(hashlib.md5(text.encode()).hexdigest()[:13], 16)
    return (value + 0.5) / TWO_POW_52
