"""Batch jobs over the change feed: redeliveries, current points and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointclust.operators import changes as ch
from pointclust.plans.inputs import survey, table
from pointclust.session import fresh_folder
from pointclust.sources.sinks import read_target, store_current, write_new


def dedupe_change_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ch.first_deliveries(table(spark, folder, "point_changes"))


def merge_point_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the feed to the survey points and store the current points table."""
    out = out_dir or f"{fresh_folder(spark, 'current_points')}/points"
    merged = ch.merge_point_changes(survey(spark, folder), table(spark, folder, "point_changes"))
    return store_current(merged, out)


def point_version_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{fresh_folder(spark, 'versions')}/versions"
    hist = ch.version_history(survey(spark, folder), table(spark, folder, "point_changes"))
    write_new(hist, out)
    return read_target(spark, out)


# -- what the jobs return, as DuckDB statements over the same tables ----------------------

FIRST_DELIVERIES_SQL = """SELECT change_id, delivery_id, point_id, site_code, lower(trim(op)) AS op, x_val, y_val,
       person_role, changed_at, arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, delivery_id) AS rn FROM point_changes)
WHERE rn = 1"""

# Deciding change per point: latest changed_at, ties to the larger change_id.
LATEST_CHANGES = """firsts AS (
    SELECT * FROM (SELECT *, lower(trim(op)) AS op_n,
                          row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, delivery_id) AS delivery_no
                   FROM point_changes) WHERE delivery_no = 1),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) AS rn
                   FROM firsts) WHERE rn = 1)"""
_LATEST = LATEST_CHANGES + """,
base AS (SELECT DISTINCT point_id, site_code, person_role, x_val, y_val FROM survey_points)"""

MERGED_POINTS_SQL = f"""WITH {_LATEST}
SELECT coalesce(b.point_id, l.point_id) AS point_id,
       CASE WHEN l.op_n = 'upsert' THEN l.site_code ELSE b.site_code END AS site_code,
       CASE WHEN l.op_n = 'upsert' THEN l.person_role ELSE b.person_role END AS person_role,
       CASE WHEN l.op_n = 'upsert' THEN l.x_val ELSE b.x_val END AS x_val,
       CASE WHEN l.op_n = 'upsert' THEN l.y_val ELSE b.y_val END AS y_val,
       CASE WHEN l.op_n = 'upsert' THEN l.changed_at END AS last_changed_at
FROM base b FULL OUTER JOIN latest l ON b.point_id = l.point_id
WHERE l.op_n IS NULL OR l.op_n = 'upsert'"""

VERSION_HISTORY_SQL = """WITH ch AS (
    SELECT change_id, point_id, site_code, lower(trim(op)) AS op, x_val, y_val, person_role, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, delivery_id) AS rn FROM point_changes)
    WHERE rn = 1),
v AS (
    SELECT point_id, 0 AS version, recorded_at AS valid_from, false AS is_deleted, site_code, person_role, x_val, y_val
    FROM (SELECT DISTINCT point_id, recorded_at, site_code, person_role, x_val, y_val FROM survey_points)
    UNION ALL
    SELECT point_id, CAST(row_number() OVER (PARTITION BY point_id ORDER BY changed_at, change_id) AS INTEGER),
           changed_at, op = 'delete', site_code,
           CASE WHEN op = 'delete' THEN NULL ELSE person_role END,
           CASE WHEN op = 'delete' THEN NULL ELSE x_val END,
           CASE WHEN op = 'delete' THEN NULL ELSE y_val END
    FROM ch)
SELECT point_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY point_id ORDER BY version) AS valid_to,
       is_deleted, site_code, person_role, x_val, y_val
FROM v"""
