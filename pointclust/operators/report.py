"""Data behind the two scatter charts, and chart-ready aggregates.

A chart draws one marker per distinct x in a series; rows sharing an x collapse to one marker,
whose y is taken from the row with the lowest key so the result is deterministic. Values outside
the 0..100 axes are kept: axis limits are display settings, not filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.functions.text import default_legend


def label_clusters(labeled: DataFrame, names: Sequence[str] | None = None,
                   legend_names: Column | None = None) -> DataFrame:
    """Add legend: element clust_id of the names (1-based) where present, else the default."""
    cid = F.col("clust_id")
    legend = default_legend(cid)
    if names:
        arr = F.array(*[F.lit(n) for n in names])
        legend = F.coalesce(F.when(cid >= 1, F.get(arr, cid - 1)), legend)
    if legend_names is not None:
        legend = F.coalesce(F.when(cid >= 1, F.get(legend_names, cid - 1)), legend)
    return labeled.withColumn("legend", legend)


def scatter_clustered(labeled: DataFrame, names: Sequence[str] | None = None,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """One series per cluster, one marker per distinct x; sorted by cluster then x."""
    group_cols = list(group_cols)
    pts = labeled.groupBy(*group_cols, "clust_id", "x_val").agg(
        F.min_by("y_val", "pk_col").alias("y_val"))
    out = label_clusters(pts, names).select(*group_cols, "clust_id", "legend", "x_val", "y_val")
    return out.orderBy(*group_cols, "clust_id", "x_val")


def scatter_unclustered(labeled: DataFrame, name: str = "People") -> DataFrame:
    """All rows as one series, one marker per distinct x; sorted by x."""
    pts = labeled.groupBy("x_val").agg(F.min_by("y_val", "pk_col").alias("y_val"))
    return pts.select(F.lit(name).alias("legend"), "x_val", "y_val").orderBy("x_val")


def scatter_grid(points: DataFrame, cell: float = 10.0, group_cols: Sequence[str] = ()) -> DataFrame:
    """Point counts per grid cell; cells are not clamped to the axes."""
    return points.groupBy(
        *group_cols,
        F.floor(F.col("x_val") / F.lit(cell)).cast("int").alias("cell_x"),
        F.floor(F.col("y_val") / F.lit(cell)).cast("int").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n"))
