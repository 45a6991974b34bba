"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointclust.llm.tables import saved

#: A part of a key has at least so many rows, if the key has.
ROWS_OF_A_PART = 256
#: Keys with more than one in so many of all rows can be split, so there are always fewer of them than this.
SPLIT_KEYS = 100_000


def heavy_keys(rows: DataFrame, key: str) -> DataFrame:
    """(key, parts): into how many parts each frequent key is dealt, for fewer than ``SPLIT_KEYS`` keys. ``rows`` is read twice."""
    share = rows.count() / SPLIT_KEYS
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > share)
    return saved(counts.select(key, F.ceil(F.col("n") / max(ROWS_OF_A_PART, share)).cast("int").alias("parts")))


def spread_join(rows: DataFrame, table: DataFrame, key: str, by: str, heavy: DataFrame, how: str = "inner") -> DataFrame:
    """Join of ``rows`` with ``table``, which has one row per key.

    The rows of a heavy key are dealt over its parts by the column ``by``, and its row of ``table`` is copied to each part.
    """
    known = lambda side: side.join(F.broadcast(heavy), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = known(rows).withColumn("part", F.pmod(F.xxhash64(by), "parts").cast("int")).drop("parts")
    copied = known(table).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return dealt.join(copied, [key, "part"], how).drop("part")
