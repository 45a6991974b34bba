"""Jobs on raw survey points: loading, cleaning, quality and site summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.hashing import hashed_label
from pointclust.functions.text import norm_site
from pointclust.operators import quality
from pointclust.operators.report import scatter_grid
from pointclust.plans.inputs import survey, table, usable_points
from pointclust.session import fresh_folder
from pointclust.sources.sinks import read_target, write_if_absent, write_new, written_flag
from pointclust.plans.sql_parts import ROLE, USABLE_POINTS, unit_hash_sql


def load_survey_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey row as stored, schema checked against the declaration."""
    return survey(spark, folder)


def prepared_points(spark: SparkSession, folder: str) -> DataFrame:
    """pk_col, x_val, y_val of every clusterable point."""
    return usable_points(spark, folder)


def random_start_labels(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Reproducible uniform start labels 1..k for every clusterable point."""
    if k < 1:
        raise ValueError("k must be at least 1")
    pts = usable_points(spark, folder)
    return pts.select("pk_col", hashed_label(F.col("pk_col"), k, seed).alias("clust_id"))


def quarantine_bad_points(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean points table and the quarantine; return the quarantine as stored."""
    out = out_dir or fresh_folder(spark, "quarantine")
    usable, bad = quality.split_usable(survey(spark, folder))
    write_new(usable, f"{out}/clean_points")
    write_new(bad, f"{out}/quarantine")
    return read_target(spark, f"{out}/quarantine")


def save_points_if_absent(spark: SparkSession, folder: str, site_code: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Store one site's usable points under target unless it exists; one row: written."""
    target = target or f"{fresh_folder(spark, 'saved_points')}/site_points"
    if site_code is None:
        site_code = table(spark, folder, "sites").agg(F.min("site_code")).first()[0]
    pts = usable_points(spark, folder, with_site=True).where(
        F.col("site_code") == norm_site(F.lit(site_code))).select("pk_col", "x_val", "y_val")
    return written_flag(spark, write_if_absent(pts, target))


def point_quality_by_site(spark: SparkSession, folder: str, lag_hours: float = 48.0) -> DataFrame:
    return quality.point_quality_by_site(survey(spark, folder), lag_hours)


def role_counts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return quality.role_counts_by_site(survey(spark, folder))


def late_loaded_points(spark: SparkSession, folder: str, lag_hours: float = 48.0) -> DataFrame:
    return quality.late_loaded(survey(spark, folder), lag_hours)


def approx_distinct_points_per_site(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_points_per_site(survey(spark, folder))


def approx_coordinate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_quantiles(usable_points(spark, folder, with_site=True))


def site_scatter_grid(spark: SparkSession, folder: str, cell: float = 10.0) -> DataFrame:
    return scatter_grid(usable_points(spark, folder, with_site=True), cell, ["site_code"])


# -- what the jobs return, as DuckDB statements over the same tables ----------------------

SURVEY_ROWS_SQL = "SELECT * FROM survey_points"

USABLE_POINTS_SQL = f"WITH {USABLE_POINTS} SELECT DISTINCT pk_col, x_val, y_val FROM usable"

START_LABELS_K3_SEED42_SQL = f"""WITH {USABLE_POINTS}
SELECT DISTINCT pk_col, CAST(floor({unit_hash_sql("'42:' || CAST(pk_col AS VARCHAR)")} * 3) + 1 AS INTEGER) AS clust_id
FROM usable"""

QUARANTINE_SQL = """SELECT DISTINCT point_id, site_code,
    CASE WHEN x_val IS NULL OR y_val IS NULL THEN 'null_coordinate' ELSE 'nonfinite_coordinate' END AS reason
FROM survey_points WHERE NOT (coalesce(isfinite(x_val), false) AND coalesce(isfinite(y_val), false))"""

POINT_QUALITY_SQL = f"""WITH per AS (
    SELECT upper(trim(site_code)) AS site_code, point_id, count(*) AS copies,
           any_value(x_val) AS x_val, any_value(y_val) AS y_val, any_value(person_role) AS person_role,
           any_value(recorded_at) AS recorded_at, any_value(loaded_at) AS loaded_at
    FROM survey_points GROUP BY 1, 2)
SELECT site_code, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_points,
       (sum(copies) - count(*))::BIGINT AS n_repeat_rows,
       count(*) FILTER (WHERE x_val IS NULL OR y_val IS NULL)::BIGINT AS n_null_coord,
       count(*) FILTER (WHERE x_val IS NOT NULL AND y_val IS NOT NULL
                        AND NOT (isfinite(x_val) AND isfinite(y_val)))::BIGINT AS n_nonfinite,
       count(*) FILTER (WHERE {ROLE} IS NULL)::BIGINT AS n_no_role,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(recorded_at) > 172800000000)::BIGINT AS n_late
FROM per GROUP BY site_code"""

ROLE_COUNTS_SQL = f"""SELECT upper(trim(site_code)) AS site_code, coalesce({ROLE}, 'unknown') AS role,
       count(DISTINCT point_id)::BIGINT AS n
FROM survey_points GROUP BY 1, 2"""

LATE_LOADED_SQL = """WITH r AS (SELECT DISTINCT point_id, site_code, recorded_at, loaded_at FROM survey_points)
SELECT upper(trim(site_code)) AS site_code, CAST(date_trunc('month', recorded_at) AS DATE) AS month,
       count(*)::BIGINT AS n_late,
       max(epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000.0 AS max_lag_hours
FROM r WHERE epoch_us(loaded_at) - epoch_us(recorded_at) > 172800000000 GROUP BY 1, 2"""

SCATTER_GRID_SQL = f"""WITH {USABLE_POINTS}
SELECT site_code, CAST(floor(x_val / 10.0) AS INTEGER) AS cell_x, CAST(floor(y_val / 10.0) AS INTEGER) AS cell_y,
       count(*)::BIGINT AS n
FROM (SELECT DISTINCT * FROM usable) GROUP BY 1, 2, 3"""
