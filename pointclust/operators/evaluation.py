"""Evaluating labellings: profiles, outliers, role mix, purity, agreement and margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointclust.functions.geometry import distance
from pointclust.functions.text import KNOWN_ROLES, known_role, role_or_unknown
from pointclust.operators.kmeans import _checked_broadcast, assign_nearest


def cluster_centres(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Mean x, y and count per cluster: groups x k rows."""
    return rows.groupBy(*group_cols, "clust_id").agg(
        F.avg("x_val").alias("clust_x_val"), F.avg("y_val").alias("clust_y_val"),
        F.count(F.lit(1)).alias("n"))


def with_centre_distance(rows: DataFrame, centres: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows with dist to their own cluster's centre; the centre table is small and broadcast."""
    c = centres.select(*group_cols, "clust_id", F.col("clust_x_val").alias("_cx"), F.col("clust_y_val").alias("_cy"))
    j = rows.join(_checked_broadcast(c, "cluster centres"), [*group_cols, "clust_id"], "inner")
    return j.withColumn("dist", distance(F.col("x_val"), F.col("y_val"), F.col("_cx"), F.col("_cy")))


def cluster_profile(rows: DataFrame, group_cols: Sequence[str] = ("scheme",)) -> DataFrame:
    group_cols = list(group_cols)
    centres = cluster_centres(rows, group_cols)
    d = with_centre_distance(rows, centres, group_cols)
    spread = d.groupBy(*group_cols, "clust_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_cx").alias("clust_x_val"), F.first("_cy").alias("clust_y_val"),
        F.min("x_val").alias("min_x"), F.max("x_val").alias("max_x"),
        F.min("y_val").alias("min_y"), F.max("y_val").alias("max_y"),
        F.avg("dist").alias("mean_dist"), F.max("dist").alias("max_dist"),
        F.sum(F.col("dist") * F.col("dist")).alias("wcss"))
    return spread


def farthest_points(rows: DataFrame, m: int = 5, group_cols: Sequence[str] = ("scheme",)) -> DataFrame:
    """The m rows farthest from their cluster centre per cluster, ties to the lower key.

    The rank filter becomes a WindowGroupLimit: each map partition keeps its own top m per
    cluster before the shuffle, so a huge cluster sends only m rows per partition.
    """
    group_cols = list(group_cols)
    centres = cluster_centres(rows, group_cols)
    d = with_centre_distance(rows, centres, group_cols)
    w = Window.partitionBy(*group_cols, "clust_id").orderBy(F.col("dist").desc(), F.col("pk_col").asc())
    ranked = d.select(*group_cols, "clust_id", "pk_col", "dist", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= m).select(
        *group_cols, "clust_id", F.col("rank").cast("int").alias("rank"), "pk_col", "dist")


def role_mix(labelled: DataFrame, group_cols: Sequence[str] = ("scheme",)) -> DataFrame:
    rows = labelled.where(F.col("clust_id").isNotNull()).withColumn(
        "role", role_or_unknown(F.col("person_role")))
    return rows.groupBy(*group_cols, "clust_id", "role").agg(F.count(F.lit(1)).alias("n"))


def purity(labelled: DataFrame, group_cols: Sequence[str] = ("scheme",)) -> DataFrame:
    """Share of people whose cluster's most common known role is their own."""
    group_cols = list(group_cols)
    rows = labelled.where(F.col("clust_id").isNotNull()).withColumn(
        "role", known_role(F.col("person_role"))).where(F.col("role").isNotNull())
    per_role = rows.groupBy(*group_cols, "clust_id", "role").agg(F.count(F.lit(1)).alias("c"))
    per_cluster = per_role.groupBy(*group_cols, "clust_id").agg(
        F.max("c").alias("top"), F.sum("c").alias("m"))
    return per_cluster.groupBy(*group_cols).agg(
        F.sum("m").cast("long").alias("n"),
        (F.sum("top") / F.sum("m")).alias("purity"))


def _pairs(c: str):
    return F.col(c).cast("double") * (F.col(c) - 1) / 2.0


def adjusted_rand(current: DataFrame) -> DataFrame:
    """Adjusted Rand index for every pair of schemes over their common points.

    current: scheme, point_id, clust_id (non-NULL). The self-join is keyed by point_id, so each
    point meets only its own few scheme rows; the contingency table is then aggregated.
    """
    a = current.select(F.col("scheme").alias("scheme_a"), "point_id", F.col("clust_id").alias("i"))
    b = current.select(F.col("scheme").alias("scheme_b"), "point_id", F.col("clust_id").alias("j"))
    pairs = a.join(b, "point_id").where(F.col("scheme_a") < F.col("scheme_b"))
    nij = pairs.groupBy("scheme_a", "scheme_b", "i", "j").agg(F.count(F.lit(1)).alias("nij"))
    keys = ["scheme_a", "scheme_b"]
    # Row and column sums as window sums over the small contingency table, so the self-join
    # runs once: sum over i of C(a_i) equals the sum over cells of n_ij * (a_i - 1) / 2.
    ai = F.sum("nij").over(Window.partitionBy(*keys, "i"))
    bj = F.sum("nij").over(Window.partitionBy(*keys, "j"))
    cells = nij.select(*keys, "nij", ai.alias("ai"), bj.alias("bj"))
    t = cells.groupBy(*keys).agg(
        F.sum(_pairs("nij")).alias("S"), F.sum("nij").alias("n_common"),
        F.sum(F.col("nij").cast("double") * (F.col("ai") - 1) / 2.0).alias("SA"),
        F.sum(F.col("nij").cast("double") * (F.col("bj") - 1) / 2.0).alias("SB"))
    e = F.col("SA") * F.col("SB") / _pairs("n_common")
    mx = (F.col("SA") + F.col("SB")) / 2.0
    ari = F.when((F.col("n_common") < 2) | (mx == e), F.lit(None).cast("double")).otherwise(
        (F.col("S") - e) / (mx - e))
    return t.select(*keys, F.col("n_common").cast("long").alias("n_common"), ari.alias("ari"))


def assignment_margin(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest and second-nearest usable centre per point and the gap between them."""
    lab = assign_nearest(points, centres, with_second=True).where(F.col("second_id").isNotNull())
    return lab.select("pk_col", "clust_id", F.col("dist").alias("d1"), "second_id", "d2",
                      (F.col("d2") - F.col("dist")).alias("margin"))


def nearest_role_centroid(points: DataFrame) -> DataFrame:
    """Predict missing roles from per-site role centroids (ties in the order Teacher, Girl, Boy).

    points: pk_col, site_code, person_role, x_val, y_val. Centroids are sites x 3 rows.
    """
    order = F.lit(None).cast("int")
    for idx, role in reversed(list(enumerate(KNOWN_ROLES, start=1))):
        order = F.when(F.col("role") == role, F.lit(idx)).otherwise(order)
    p = points.withColumn("role", known_role(F.col("person_role")))
    cents = p.where(F.col("role").isNotNull()).groupBy("site_code", "role").agg(
        F.avg("x_val").alias("clust_x_val"), F.avg("y_val").alias("clust_y_val")).select(
        "site_code", order.alias("clust_id"), "clust_x_val", "clust_y_val")
    unknown = p.where(F.col("role").isNull()).select("pk_col", "site_code", "x_val", "y_val")
    lab = assign_nearest(unknown, cents, ["site_code"], keep_unmatched=True)
    names = F.array(*[F.lit(r) for r in KNOWN_ROLES])
    return lab.select("pk_col", "site_code", F.get(names, F.col("clust_id") - 1).alias("predicted_role"), "dist")
