"""Reproducible randomness from the row key.

``rand()`` depends on partitioning and task order, so a retried task or a different file layout
would change the draw. Hashing ``"{seed}:{key}"`` instead gives every row the same value on every
run, and the same value in DuckDB: ``u`` is the first 8 hex digits of the MD5 digest read as an
unsigned integer and divided by 2**32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_text(part: Column | str | int) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def unit_hash(*parts: Column | str | int) -> Column:
    """Uniform value in [0, 1) from the parts joined with ':'."""
    text = F.concat_ws(":", *[_as_text(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def hashed_label(key: Column, k: Column | int, seed: Column | int) -> Column:
    """Independent uniform label in 1..k, a function of the seed and the key only."""
    k_col = k if isinstance(k, Column) else F.lit(int(k))
    return (F.floor(unit_hash(seed, key) * k_col) + 1).cast("int")
