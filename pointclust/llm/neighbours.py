"""Giving each row columns of the row that comes next in order of a key, without ordering all rows in one task."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pointclust.llm.tables import saved

#: Rows that a range of keys has about, and the most ranges.
RANGE_ROWS, MOST_RANGES = 1_000, 10_000


def with_next(rows: DataFrame, key: str = "doc_id", **columns: str) -> DataFrame:
    """Add columns of the next row by descending ``key``, as ``into=column``; after the lowest comes the highest.

    Keys are cut into ranges with about equal numbers of rows, however the keys are spread, and rows are ordered within
    their range. The highest row of each range is also sent to the range above, where it follows the lowest one; of
    the ranges themselves there are at most ``MOST_RANGES``. Keys are unique numbers. A single row is its own next.
    """
    ranges = max(1, min(MOST_RANGES, rows.count() // RANGE_ROWS))
    cuts = sorted(set(rows.approxQuantile(key, [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)))) if ranges > 1 else []
    if cuts:
        place = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_key", outputCol="_range")
        placed = place.transform(rows.withColumn("_key", F.col(key).cast("double"))).drop("_key")
    else:
        placed = rows.withColumn("_range", F.lit(0.0))
    highest = placed.groupBy("_range").agg(F.max(key).alias(key))
    above = F.coalesce(F.lead("_range").over(W.orderBy("_range")), F.min("_range").over(W.partitionBy()))
    joints = saved(highest.select(key, above.alias("_above")))
    own, sent = F.struct(F.lit(1).alias("own"), "_range"), F.struct(F.lit(0).alias("own"), F.col("_above").alias("_range"))
    places = F.array_compact(F.array(own, F.when(F.col("_above").isNotNull(), sent)))
    both = placed.join(F.broadcast(joints), key, "left").withColumn("_place", F.explode(places))
    order = W.partitionBy("_place._range").orderBy("_place.own", key)
    return both.select(*rows.columns, "_place", *[F.lag(c).over(order).alias(into) for into, c in columns.items()]
                       ).where("_place.own = 1").drop("_place")
