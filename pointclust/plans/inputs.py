"""Loading the project's tables from a folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.operators.labels import labelled_points, usable_labelled
from pointclust.operators.points import survey_points
from pointclust.sources.tables import read_project_table, read_shared, read_survey_points


def survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_survey_points(spark, folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_project_table(spark, folder, name)


def shared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_shared(spark, folder, name)


def usable_points(spark: SparkSession, folder: str, *, with_site: bool = False,
                  with_role: bool = False) -> DataFrame:
    """pk_col, x_val, y_val[, site_code][, person_role]: repeats once, finite coordinates."""
    return survey_points(survey(spark, folder), with_site=with_site, with_role=with_role)


def labelled(spark: SparkSession, folder: str, scheme: str | None = None, *,
             site: bool = False, role: bool = False) -> DataFrame:
    """Current labels joined to points (scheme, pk_col, clust_id, x_val, y_val, ...)."""
    return labelled_points(table(spark, folder, "segment_labels"), survey(spark, folder), scheme,
                           site=site, role=role)


def scored_labelled(spark: SparkSession, folder: str, scheme: str | None = None, **kw) -> DataFrame:
    """Labelled rows a score can use: non-NULL label, finite coordinates."""
    return usable_labelled(labelled(spark, folder, scheme, **kw))


def centre_set(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """clust_id, clust_x_val, clust_y_val of one start-centre set."""
    return table(spark, folder, "start_centres").where(F.col("set_name") == F.lit(set_name)).select(
        "clust_id", "clust_x_val", "clust_y_val")


def centre_set_rows(spark: SparkSession, folder: str, set_name: str) -> list[tuple]:
    """A start set is a handful of rows (one per centre); the k-means driver loop needs them."""
    return [(r["clust_id"], r["clust_x_val"], r["clust_y_val"])
            for r in centre_set(spark, folder, set_name).orderBy("clust_id").collect()]
