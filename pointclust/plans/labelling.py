"""Jobs describing and comparing the labelling schemes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.text import default_legend
from pointclust.operators import evaluation as ev
from pointclust.operators.labels import current_labels, usable_labelled
from pointclust.plans.inputs import labelled, survey, table
from pointclust.plans.sql_parts import CURRENT_LABELS, LABELLED, ROLE, USABLE_POINTS


def current_segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Current label per (scheme, point_id), its number of label rows, and whether the point exists."""
    cur = current_labels(table(spark, folder, "segment_labels"))
    known = survey(spark, folder).select("point_id").distinct().withColumn("point_known", F.lit(True))
    j = cur.join(known, "point_id", "left")
    return j.select("scheme", "point_id", "clust_id", F.col("label_rows").cast("long").alias("label_rows"),
                    F.coalesce(F.col("point_known"), F.lit(False)).alias("point_known"))


def cluster_legends(spark: SparkSession, folder: str) -> DataFrame:
    ids = table(spark, folder, "segment_labels").where(F.col("clust_id").isNotNull()).select(
        "scheme", "clust_id").distinct()
    return ids.withColumn("legend", default_legend(F.col("clust_id")))


def role_mix_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return ev.role_mix(labelled(spark, folder, role=True))


def cluster_purity_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    return ev.purity(labelled(spark, folder, role=True))


def scheme_agreement(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_labels(table(spark, folder, "segment_labels")).where(F.col("clust_id").isNotNull())
    return ev.adjusted_rand(cur)


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ev.cluster_profile(usable_labelled(labelled(spark, folder))).select(
        "scheme", "clust_id", "n", "clust_x_val", "clust_y_val", "min_x", "max_x", "min_y", "max_y",
        "mean_dist", "max_dist", "wcss")


def farthest_points_per_cluster(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    return ev.farthest_points(usable_labelled(labelled(spark, folder)), m)


def nearest_role_centroid(spark: SparkSession, folder: str) -> DataFrame:
    from pointclust.plans.inputs import usable_points

    return ev.nearest_role_centroid(usable_points(spark, folder, with_site=True, with_role=True))


# -- what the jobs return, as DuckDB statements over the same tables ----------------------

CURRENT_LABELS_SQL = f"""WITH {CURRENT_LABELS}
SELECT c.scheme, c.point_id, c.clust_id, c.label_rows::BIGINT AS label_rows,
       c.point_id IN (SELECT point_id FROM survey_points) AS point_known
FROM cur c"""

CLUSTER_LEGENDS_SQL = """SELECT DISTINCT scheme, clust_id,
    CASE WHEN clust_id <= 1 THEN 'Teachers' WHEN clust_id = 2 THEN 'Girls' ELSE 'Boys' END AS legend
FROM segment_labels WHERE clust_id IS NOT NULL"""

ROLE_MIX_SQL = f"""WITH {LABELLED}
SELECT scheme, clust_id, coalesce({ROLE}, 'unknown') AS role, count(*)::BIGINT AS n
FROM lab WHERE clust_id IS NOT NULL GROUP BY 1, 2, 3"""

PURITY_SQL = f"""WITH {LABELLED},
r AS (SELECT scheme, clust_id, {ROLE} AS role FROM lab WHERE clust_id IS NOT NULL AND {ROLE} IS NOT NULL),
c AS (SELECT scheme, clust_id, role, count(*) AS c FROM r GROUP BY 1, 2, 3),
t AS (SELECT scheme, clust_id, max(c) AS top, sum(c) AS m FROM c GROUP BY 1, 2)
SELECT scheme, sum(m)::BIGINT AS n, sum(top) / sum(m) AS purity FROM t GROUP BY 1"""

SCHEME_AGREEMENT_SQL = f"""WITH {CURRENT_LABELS},
c AS (SELECT scheme, point_id, clust_id FROM cur WHERE clust_id IS NOT NULL),
nij AS (SELECT a.scheme AS scheme_a, b.scheme AS scheme_b, a.clust_id AS i, b.clust_id AS j, count(*) AS nij
        FROM c a JOIN c b ON a.point_id = b.point_id AND a.scheme < b.scheme GROUP BY 1, 2, 3, 4),
s AS (SELECT scheme_a, scheme_b, sum(nij * (nij - 1) / 2.0) AS s, sum(nij) AS n FROM nij GROUP BY 1, 2),
ai AS (SELECT scheme_a, scheme_b, sum(x * (x - 1) / 2.0) AS sa FROM
         (SELECT scheme_a, scheme_b, i, sum(nij) AS x FROM nij GROUP BY 1, 2, 3) GROUP BY 1, 2),
bj AS (SELECT scheme_a, scheme_b, sum(x * (x - 1) / 2.0) AS sb FROM
         (SELECT scheme_a, scheme_b, j, sum(nij) AS x FROM nij GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT s.scheme_a, s.scheme_b, s.n::BIGINT AS n_common,
       CASE WHEN s.n < 2 OR (sa + sb) / 2.0 = sa * sb / (s.n * (s.n - 1) / 2.0) THEN NULL
            ELSE (s.s - sa * sb / (s.n * (s.n - 1) / 2.0)) / ((sa + sb) / 2.0 - sa * sb / (s.n * (s.n - 1) / 2.0)) END AS ari
FROM s JOIN ai USING (scheme_a, scheme_b) JOIN bj USING (scheme_a, scheme_b)"""

_CENTRED = f"""WITH {LABELLED},
m AS (SELECT scheme, clust_id, avg(x_val) AS cx, avg(y_val) AS cy FROM scored GROUP BY 1, 2),
d AS (SELECT s.*, m.cx, m.cy,
             sqrt((s.x_val - m.cx) * (s.x_val - m.cx) + (s.y_val - m.cy) * (s.y_val - m.cy)) AS dist
      FROM scored s JOIN m ON s.scheme = m.scheme AND s.clust_id = m.clust_id)"""

CLUSTER_PROFILE_SQL = _CENTRED + """
SELECT scheme, clust_id, count(*)::BIGINT AS n, any_value(cx) AS clust_x_val, any_value(cy) AS clust_y_val,
       min(x_val) AS min_x, max(x_val) AS max_x, min(y_val) AS min_y, max(y_val) AS max_y,
       avg(dist) AS mean_dist, max(dist) AS max_dist, sum(dist * dist) AS wcss
FROM d GROUP BY 1, 2"""

FARTHEST_POINTS_SQL = _CENTRED + """
SELECT scheme, clust_id, rank, pk_col, dist FROM (
    SELECT scheme, clust_id, pk_col, dist,
           CAST(row_number() OVER (PARTITION BY scheme, clust_id ORDER BY dist DESC, pk_col) AS INTEGER) AS rank
    FROM d) WHERE rank <= 5"""

NEAREST_ROLE_CENTROID_SQL = f"""WITH {USABLE_POINTS},
p AS (SELECT DISTINCT pk_col, site_code, {ROLE} AS role, x_val, y_val FROM usable),
c AS (SELECT site_code, role, avg(x_val) AS cx, avg(y_val) AS cy,
             CASE role WHEN 'Teacher' THEN 1 WHEN 'Girl' THEN 2 ELSE 3 END AS ord
      FROM p WHERE role IS NOT NULL GROUP BY 1, 2),
u AS (SELECT * FROM p WHERE role IS NULL),
d AS (SELECT u.pk_col, u.site_code, c.role, c.ord,
             sqrt((u.x_val - c.cx) * (u.x_val - c.cx) + (u.y_val - c.cy) * (u.y_val - c.cy)) AS dist
      FROM u JOIN c ON u.site_code = c.site_code),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk_col ORDER BY dist, ord) AS rn FROM d) WHERE rn = 1)
SELECT u.pk_col, u.site_code, best.role AS predicted_role, best.dist
FROM u LEFT JOIN best ON u.pk_col = best.pk_col"""
