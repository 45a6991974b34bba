"""Turning raw rows into clusterable points.

A point is (pk_col, x_val, y_val). Rows with a NULL, NaN or infinite coordinate cannot be
clustered and drop; coordinates are cast to double and never scaled. Filters and projections
come before any deduplication so the Parquet scan reads three columns and pushes the NULL tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.functions.geometry import usable_xy
from pointclust.functions.hashing import hashed_label
from pointclust.functions.text import norm_site


class DuplicateKeyError(ValueError):
    """The key column has NULLs, or one key carries different coordinates."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prepare_points(
    df: DataFrame,
    pk: str | Column = "point_id",
    x: str | Column = "x_val",
    y: str | Column = "y_val",
    *,
    extra: list[Column] | None = None,
    dedupe: str = "key",
) -> DataFrame:
    """Project to (pk_col, x_val, y_val) and drop rows that cannot be clustered.

    dedupe="key" keeps one row per key, for tables whose repeated keys are exact copies;
    dedupe="exact" keeps one row per distinct (key, x, y) and leaves conflicts for validate_keys;
    dedupe="none" keeps every row.
    """
    cols = [
        _col(pk).alias("pk_col"),
        _col(x).cast("double").alias("x_val"),
        _col(y).cast("double").alias("y_val"),
    ] + list(extra or [])
    pts = df.select(*cols).where(usable_xy(F.col("x_val"), F.col("y_val")))
    if dedupe == "key":
        pts = pts.dropDuplicates(["pk_col"])
    elif dedupe == "exact":
        pts = pts.dropDuplicates(["pk_col", "x_val", "y_val"])
    elif dedupe != "none":
        raise ValueError(f"unknown dedupe mode {dedupe!r}")
    return pts


def validate_keys(points: DataFrame) -> None:
    """Raise if a key is NULL or occurs more than once. One aggregate job over the keys."""
    row = points.groupBy("pk_col").count().agg(
        F.sum(F.when(F.col("pk_col").isNull(), 1).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("count") > 1, 1).otherwise(0)).alias("dups"),
    ).first()
    if row is not None and ((row["nulls"] or 0) > 0 or (row["dups"] or 0) > 0):
        raise DuplicateKeyError(
            f"point keys must be unique and not NULL: {row['nulls'] or 0} NULL, "
            f"{row['dups'] or 0} repeated with different coordinates"
        )


def survey_points(raw: DataFrame, *, with_site: bool = False, with_role: bool = False) -> DataFrame:
    """Usable survey points: one row per point_id, finite coordinates.

    Rows that share a point_id are exact copies, so one row per key is kept.
    """
    extra = []
    if with_site:
        extra.append(norm_site(F.col("site_code")).alias("site_code"))
    if with_role:
        extra.append(F.col("person_role"))
    return prepare_points(raw, "point_id", "x_val", "y_val", extra=extra, dedupe="key")


def distinct_survey_rows(raw: DataFrame) -> DataFrame:
    """survey_points with exact repeats once (coordinates not checked)."""
    return raw.dropDuplicates(["point_id"])


def random_partition(points: DataFrame, k: int | Column, seed: int | Column, key: str = "pk_col") -> DataFrame:
    """Each point gets an independent uniform start label in 1..k from the seed and its key."""
    if isinstance(k, int) and k < 1:
        raise ValueError("k must be at least 1")
    return points.withColumn("clust_id", hashed_label(F.col(key), k, seed))
