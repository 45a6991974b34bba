"""Synthetic point sets: uniform boxes and the three-blob demonstration sample.

Coordinates are drawn with the key hash, not ``rand()``, so a point's position depends only on
the seed and its id, at any scale and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.hashing import unit_hash

# The demonstration sample: ids in order, count, x range and y range of each segment.
# Three planted blobs of 75, 75 and 20 people and 10 outliers spread over the whole chart.
SAMPLE_SEGMENTS = (
    (75, (0.0, 30.0), (0.0, 30.0)),
    (75, (80.0, 100.0), (0.0, 30.0)),
    (20, (40.0, 60.0), (75.0, 95.0)),
    (10, (0.0, 100.0), (0.0, 100.0)),
)


def generate_box(
    spark: SparkSession,
    n: int,
    x_range: tuple[float, float],
    y_range: tuple[float, float],
    seed: int,
    first_id: int = 1,
) -> DataFrame:
    """n points uniform in a rectangle, with consecutive ids from first_id."""
    (x0, x1), (y0, y1) = x_range, y_range
    ids = spark.range(first_id, first_id + n)
    return ids.select(
        F.col("id"),
        (F.lit(x0) + unit_hash(seed, "x", F.col("id")) * F.lit(x1 - x0)).alias("x_val"),
        (F.lit(y0) + unit_hash(seed, "y", F.col("id")) * F.lit(y1 - y0)).alias("y_val"),
    )


def sample_dataset(spark: SparkSession, seed: int = 42, scale: int = 1) -> DataFrame:
    """The demonstration table: each segment's count multiplied by scale, ids 1..n in order."""
    parts = []
    first = 1
    for count, xr, yr in SAMPLE_SEGMENTS:
        n = count * scale
        parts.append(generate_box(spark, n, xr, yr, seed, first))
        first += n
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
