"""Jobs on centre sets: centres of labellings, distances, nearest centres, one Lloyd pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.operators import kmeans as km
from pointclust.operators.evaluation import assignment_margin as margin_op
from pointclust.operators.labels import usable_labelled
from pointclust.plans.inputs import centre_set, labelled, table, usable_points
from pointclust.plans.sql_parts import LABELLED, USABLE_POINTS


def labelling_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheme and clust_id 1..k (k = the scheme's largest label): mean x, y and n."""
    rows = usable_labelled(labelled(spark, folder))
    means = rows.groupBy("scheme", "clust_id").agg(
        F.avg("x_val").alias("clust_x_val"), F.avg("y_val").alias("clust_y_val"),
        F.count(F.lit(1)).alias("n"))
    ks = table(spark, folder, "segment_labels").groupBy("scheme").agg(F.max("clust_id").alias("_k"))
    ids = ks.where(F.col("_k") >= 1).select(
        "scheme", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("clust_id"))
    out = ids.join(means, ["scheme", "clust_id"], "left")
    return out.select("scheme", F.col("clust_id").cast("int").alias("clust_id"), "clust_x_val", "clust_y_val",
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def point_centre_distances(spark: SparkSession, folder: str, set_name: str = "start_k3") -> DataFrame:
    return km.center_distances(usable_points(spark, folder), centre_set(spark, folder, set_name))


def nearest_centre_labels(spark: SparkSession, folder: str, set_name: str = "start_k4") -> DataFrame:
    lab = km.assign_nearest(usable_points(spark, folder), centre_set(spark, folder, set_name))
    return lab.select("pk_col", "clust_id", "dist")


def empty_centres(spark: SparkSession, folder: str) -> DataFrame:
    sc = table(spark, folder, "start_centres")
    return km.empty_clusters(sc, ["set_name"])


def moved_centres(spark: SparkSession, folder: str, old_set: str = "start_k4",
                  new_set: str = "gapped_k4") -> DataFrame:
    return km.moved_centers(centre_set(spark, folder, old_set), centre_set(spark, folder, new_set),
                            old_set, new_set)


def lloyd_step(spark: SparkSession, folder: str, set_name: str = "start_k3") -> DataFrame:
    return km.lloyd_step(usable_points(spark, folder), centre_set(spark, folder, set_name))


def assignment_margin(spark: SparkSession, folder: str, set_name: str = "start_k3") -> DataFrame:
    return margin_op(usable_points(spark, folder), centre_set(spark, folder, set_name))


# -- what the jobs return, as DuckDB statements over the same tables ----------------------

LABELLING_CENTRES_SQL = f"""WITH {LABELLED},
ks AS (SELECT scheme, max(clust_id) AS k FROM segment_labels GROUP BY scheme HAVING max(clust_id) >= 1),
ids AS (SELECT scheme, CAST(unnest(range(1, k + 1)) AS INTEGER) AS clust_id FROM ks),
m AS (SELECT scheme, clust_id, avg(x_val) AS cx, avg(y_val) AS cy, count(*) AS n FROM scored GROUP BY 1, 2)
SELECT i.scheme, i.clust_id, m.cx AS clust_x_val, m.cy AS clust_y_val, coalesce(m.n, 0)::BIGINT AS n
FROM ids i LEFT JOIN m ON i.scheme = m.scheme AND i.clust_id = m.clust_id"""

def _set_sql(name: str) -> str:
    return f"SELECT clust_id, clust_x_val, clust_y_val FROM start_centres WHERE set_name = '{name}'"

CENTRE_DISTANCES_K3_SQL = f"""WITH {USABLE_POINTS}, c AS ({_set_sql('start_k3')})
SELECT u.pk_col, c.clust_id,
       sqrt((u.x_val - c.clust_x_val) * (u.x_val - c.clust_x_val) + (u.y_val - c.clust_y_val) * (u.y_val - c.clust_y_val)) AS dist
FROM (SELECT DISTINCT pk_col, x_val, y_val FROM usable) u CROSS JOIN c"""

def _nearest_sql(set_name: str) -> str:
    return f"""WITH {USABLE_POINTS}, c AS ({_set_sql(set_name)} AND clust_x_val IS NOT NULL AND clust_y_val IS NOT NULL),
d AS (SELECT u.pk_col, u.x_val, u.y_val, c.clust_id,
             sqrt((u.x_val - c.clust_x_val) * (u.x_val - c.clust_x_val) + (u.y_val - c.clust_y_val) * (u.y_val - c.clust_y_val)) AS dist
      FROM (SELECT DISTINCT pk_col, x_val, y_val FROM usable) u CROSS JOIN c),
r AS (SELECT *, row_number() OVER (PARTITION BY pk_col ORDER BY dist, clust_id) AS rn FROM d)"""

NEAREST_CENTRE_K4_SQL = _nearest_sql("start_k4") + "\nSELECT pk_col, clust_id, dist FROM r WHERE rn = 1"

ASSIGNMENT_MARGIN_K3_SQL = _nearest_sql("start_k3") + """
SELECT a.pk_col, a.clust_id, a.dist AS d1, b.clust_id AS second_id, b.dist AS d2, b.dist - a.dist AS margin
FROM r a JOIN r b ON a.pk_col = b.pk_col AND a.rn = 1 AND b.rn = 2"""

LLOYD_STEP_K3_SQL = _nearest_sql("start_k3") + """,
m AS (SELECT clust_id, avg(x_val) AS cx, avg(y_val) AS cy, count(*) AS n FROM r WHERE rn = 1 GROUP BY 1)
SELECT s.clust_id, m.cx AS clust_x_val, m.cy AS clust_y_val, coalesce(m.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT clust_id FROM start_centres WHERE set_name = 'start_k3') s LEFT JOIN m ON s.clust_id = m.clust_id"""

EMPTY_CENTRES_SQL = """SELECT set_name, clust_id FROM start_centres
WHERE clust_x_val IS NULL OR clust_y_val IS NULL"""

MOVED_CENTRES_SQL = """WITH o AS (SELECT clust_id, clust_x_val, clust_y_val FROM start_centres WHERE set_name = 'start_k4'),
n AS (SELECT clust_id, clust_x_val, clust_y_val FROM start_centres WHERE set_name = 'gapped_k4')
SELECT 'start_k4' AS set_name, * FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
UNION ALL
SELECT 'gapped_k4' AS set_name, * FROM (SELECT * FROM n EXCEPT SELECT * FROM o)"""
