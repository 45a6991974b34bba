"""Labellings: resolving relabels and joining labels to points.

segment_labels may hold several rows per (scheme, point_id); the current one has the latest
assigned_at, ties to the larger label_id. Both inputs are repartitioned by point_id once, so the
per-pair reduction and the join to the points share one partitioning and need no further
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointclust.functions.geometry import usable_xy


def current_labels(segment_labels: DataFrame, scheme: str | None = None) -> DataFrame:
    """scheme, point_id, clust_id (of the latest row, even if NULL), label_rows."""
    sl = segment_labels
    if scheme is not None:
        sl = sl.where(F.col("scheme") == F.lit(scheme))
    latest = sl.repartition("point_id").groupBy("scheme", "point_id").agg(
        F.max(F.struct("assigned_at", "label_id", "clust_id")).alias("_last"),
        F.count(F.lit(1)).alias("label_rows"),
    )
    return latest.select("scheme", "point_id", F.col("_last")["clust_id"].alias("clust_id"), "label_rows")


def labelled_points(segment_labels: DataFrame, survey_raw: DataFrame, scheme: str | None = None,
                    site: bool = False, role: bool = False) -> DataFrame:
    """Current labels joined to survey points (repeats once); unmatched labels drop.

    Columns: scheme, pk_col, clust_id, x_val, y_val[, site_code][, person_role]. Rows keep
    NULL labels and bad coordinates; ``usable_labelled`` filters them.
    """
    extra = (["site_code"] if site else []) + (["person_role"] if role else [])
    pts = survey_raw.select("point_id", "x_val", "y_val", *extra).dropDuplicates(["point_id"])
    cur = current_labels(segment_labels, scheme)
    j = cur.join(pts, "point_id", "inner")
    return j.select("scheme", F.col("point_id").alias("pk_col"), "clust_id", "x_val", "y_val", *extra)


def usable_labelled(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("clust_id").isNotNull() & usable_xy(F.col("x_val"), F.col("y_val")))
