"""Silhouette jobs over the labelling schemes, the sites' roles and the shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.geometry import usable_xy
from pointclust.functions.text import known_role, norm_site
from pointclust.operators import silhouette as sil
from pointclust.operators.labels import usable_labelled
from pointclust.plans.inputs import labelled, shared, table, usable_points
from pointclust.session import fresh_folder
from pointclust.sources.sinks import read_target, write_new
from pointclust.plans.sql_parts import LABELLED, ROLE, SCHEME_K, SCHEME_SAMPLES, SCHEME_PAIR_SUMS, USABLE_POINTS


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table of their own: a score reads them several times."""
    out = fresh_folder(rows.sparkSession, "scored")
    write_new(rows, out)
    return read_target(rows.sparkSession, out)


def _scheme_scored(spark, folder):
    rows = usable_labelled(labelled(spark, folder))
    return _stored(rows.select("scheme", "pk_col", F.col("clust_id").alias("label"), "x_val", "y_val"))


def _scheme_k(spark, folder) -> DataFrame:
    """scheme, k for every scheme in segment_labels: distinct non-NULL labels of its labelled
    rows, counted before the coordinate filter (0 if none match a point)."""
    schemes = table(spark, folder, "segment_labels").select("scheme").distinct()
    k = labelled(spark, folder).groupBy("scheme").agg(F.count_distinct("clust_id").alias("_k"))
    return schemes.join(k, "scheme", "left").select(
        "scheme", F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("k"))


def label_count(spark: SparkSession, folder: str) -> DataFrame:
    return _scheme_k(spark, folder)


def intra_cluster_distance(spark: SparkSession, folder: str) -> DataFrame:
    s = sil.silhouette_samples(_scheme_scored(spark, folder), ["scheme"])
    return s.select("scheme", "pk_col", "clust_id", "a")


def inter_cluster_distance(spark: SparkSession, folder: str) -> DataFrame:
    sums = sil.pair_sums(_scheme_scored(spark, folder), ["scheme"])
    return sums.where((F.col("other") != F.col("label")) & (F.col("cnt") > 0)).select(
        "scheme", "pk_col", F.col("label").alias("clust_id"), F.col("other").alias("other_id"),
        (F.col("sum_d") / F.col("cnt")).alias("avg_dist"))


def nearest_other_cluster(spark: SparkSession, folder: str) -> DataFrame:
    s = sil.silhouette_samples(_scheme_scored(spark, folder), ["scheme"])
    return s.where(F.col("b").isNotNull()).select("scheme", "pk_col", "other_id", "b")


def silhouette_samples(spark: SparkSession, folder: str) -> DataFrame:
    s = sil.silhouette_samples(_scheme_scored(spark, folder), ["scheme"])
    return s.select("scheme", "pk_col", "clust_id", "a", "b", "s")


def silhouette_by_scheme(spark: SparkSession, folder: str, include_self: bool = True) -> DataFrame:
    score = sil.silhouette_score(_scheme_scored(spark, folder), _scheme_k(spark, folder), ["scheme"],
                                 include_self=include_self)
    return score.select("scheme", "k", "silhouette")


def silhouette_textbook_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    return silhouette_by_scheme(spark, folder, include_self=False)


def silhouette_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    s = sil.silhouette_samples(_scheme_scored(spark, folder), ["scheme"])
    return s.groupBy("scheme", "clust_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("silhouette"))


def silhouette_sampled_estimate(spark: SparkSession, folder: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    est = sil.sampled_silhouette(_scheme_scored(spark, folder), ["scheme"], fraction=fraction, seed=seed)
    out = _scheme_k(spark, folder).join(est, "scheme", "left")
    return out.select("scheme", "k", "silhouette",
                      F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"))


def silhouette_by_site_for_run(spark: SparkSession, folder: str) -> DataFrame:
    """How well each labelling fits the people of each site.

    ``silhouette`` averages the scores that a site's people have within the whole labelling, so weighted by
    ``n_points`` the sites add up to its overall score. ``silhouette_within`` measures them against people of their own site
    only; these pairs are a small part of all.
    """
    rows = usable_labelled(labelled(spark, folder, site=True))
    rows = _stored(rows.select("scheme", norm_site(F.col("site_code")).alias("site_code"), "pk_col", F.col("clust_id").alias("label"), "x_val", "y_val"))
    overall = sil.silhouette_samples(rows, ["scheme"]).select("scheme", "pk_col", "s")
    by_site = rows.select("scheme", "site_code", "pk_col", "label").join(overall, ["scheme", "pk_col"]).groupBy("scheme", "site_code").agg(
        F.count("*").alias("n_points"), F.count_distinct("label").alias("k"), F.avg("s").alias("silhouette"))
    # A site without a code is a site too; scores are grouped by a code that is never NULL.
    within = sil.silhouette_samples(rows.fillna("", ["site_code"]), ["scheme", "site_code"]).groupBy("scheme", "site_code").agg(
        F.avg("s").alias("silhouette_within"))
    found = by_site.withColumn("_site", F.coalesce("site_code", F.lit(""))).join(
        within.withColumnRenamed("site_code", "_site"), ["scheme", "_site"], "left")
    return found.select("scheme", "site_code", "n_points", "k", "silhouette", "silhouette_within")


def silhouette_by_role_per_site(spark: SparkSession, folder: str) -> DataFrame:
    pts = usable_points(spark, folder, with_site=True, with_role=True)
    rows = pts.select("site_code", "pk_col", known_role(F.col("person_role")).alias("label"),
                      "x_val", "y_val").where(F.col("label").isNotNull())
    return sil.silhouette_score(_stored(rows), None, ["site_code"]).select("site_code", "k", "silhouette")


def _score_labelled_table(df: DataFrame) -> DataFrame:
    """(k, silhouette) of rows pk_col, label, x_val, y_val: NULL labels drop before k is
    counted, bad coordinates after."""
    labelled_rows = df.where(F.col("label").isNotNull())
    k = sil.label_counts(labelled_rows)
    scored = labelled_rows.where(usable_xy(F.col("x_val"), F.col("y_val")))
    return sil.silhouette_score(scored, k)


def silhouette_customer_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    c = shared(spark, folder, "customer")
    return _score_labelled_table(c.select(
        F.col("c_custkey").alias("pk_col"), F.col("c_mktsegment").alias("label"),
        F.col("c_acctbal").cast("double").alias("x_val"), F.col("c_nationkey").cast("double").alias("y_val")))


def silhouette_embeddings_by_label(spark: SparkSession, folder: str) -> DataFrame:
    e = shared(spark, folder, "embeddings")
    return _score_labelled_table(e.select(
        F.col("vec_id").alias("pk_col"), F.col("label"),
        F.get(F.col("embedding"), 0).cast("double").alias("x_val"),
        F.get(F.col("embedding"), 1).cast("double").alias("y_val")))


# -- what the jobs return, as DuckDB statements over the same tables ----------------------

LABEL_COUNT_SQL = f"""WITH {LABELLED}, {SCHEME_K} SELECT scheme, k::BIGINT AS k FROM kk"""

INTRA_DISTANCE_SQL = f"WITH {SCHEME_SAMPLES} SELECT scheme, pk_col, clust_id, a FROM samples"

INTER_DISTANCE_SQL = f"""WITH {SCHEME_PAIR_SUMS}
SELECT scheme, pk_col, clust_id, other AS other_id, sd / n AS avg_dist FROM pair WHERE other <> clust_id"""

NEAREST_OTHER_SQL = f"""WITH {SCHEME_SAMPLES}
SELECT scheme, pk_col, other_id, b FROM samples WHERE b IS NOT NULL"""

SILHOUETTE_SAMPLES_SQL = f"WITH {SCHEME_SAMPLES} SELECT scheme, pk_col, clust_id, a, b, s FROM samples"

SILHOUETTE_BY_SCHEME_SQL = f"""WITH {SCHEME_SAMPLES}, {SCHEME_K}
SELECT kk.scheme, kk.k::BIGINT AS k, (SELECT avg(s) FROM samples WHERE samples.scheme = kk.scheme) AS silhouette
FROM kk"""

TEXTBOOK_BY_SCHEME_SQL = f"""WITH {SCHEME_SAMPLES}, {SCHEME_K},
tb AS (SELECT scheme, CASE WHEN b IS NULL THEN NULL WHEN n <= 1 THEN 0.0
                           WHEN sd / (n - 1) = 0 AND b = 0 THEN 0.0
                           ELSE (b - sd / (n - 1)) / greatest(sd / (n - 1), b) END AS s FROM samples)
SELECT kk.scheme, kk.k::BIGINT AS k, (SELECT avg(s) FROM tb WHERE tb.scheme = kk.scheme) AS silhouette FROM kk"""

SILHOUETTE_PER_CLUSTER_SQL = f"""WITH {SCHEME_SAMPLES}
SELECT scheme, clust_id, count(*)::BIGINT AS n, avg(s) AS silhouette FROM samples GROUP BY 1, 2"""

ROLE_SILHOUETTE_BY_SITE_SQL = f"""WITH {USABLE_POINTS},
r AS (SELECT DISTINCT pk_col, site_code, {ROLE} AS label, x_val, y_val FROM usable WHERE {ROLE} IS NOT NULL),
pair AS (SELECT a.site_code, a.pk_col, a.label, b.label AS other,
                sum(sqrt((a.x_val - b.x_val) * (a.x_val - b.x_val) + (a.y_val - b.y_val) * (a.y_val - b.y_val))) AS sd,
                count(*) AS n
         FROM r a JOIN r b ON a.site_code = b.site_code GROUP BY 1, 2, 3, 4),
per AS (SELECT site_code, pk_col, max(CASE WHEN other = label THEN sd / n END) AS a,
               min(CASE WHEN other <> label THEN sd / n END) AS b FROM pair GROUP BY 1, 2),
s AS (SELECT site_code, CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0
                             ELSE (b - a) / greatest(a, b) END AS s FROM per)
SELECT k.site_code, k.k::BIGINT AS k, avg(s.s) AS silhouette
FROM (SELECT site_code, count(DISTINCT label) AS k FROM r GROUP BY 1) k JOIN s ON k.site_code = s.site_code
GROUP BY k.site_code, k.k"""

def _table_silhouette_sql(rows: str) -> str:
    """(k, silhouette) of rows pk_col, label, x_val, y_val: NULL labels drop before k is counted."""
    return f"""WITH rows AS ({rows}),
l AS (SELECT * FROM rows WHERE label IS NOT NULL),
sc AS (SELECT * FROM l WHERE isfinite(x_val) AND isfinite(y_val)),
pair AS (SELECT a.pk_col, a.label, b.label AS other,
                sum(sqrt((a.x_val - b.x_val) * (a.x_val - b.x_val) + (a.y_val - b.y_val) * (a.y_val - b.y_val))) AS sd,
                count(*) AS n
         FROM sc a CROSS JOIN sc b GROUP BY 1, 2, 3),
per AS (SELECT pk_col, max(CASE WHEN other = label THEN sd / n END) AS a,
               min(CASE WHEN other <> label THEN sd / n END) AS b FROM pair GROUP BY 1),
s AS (SELECT CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0
                  ELSE (b - a) / greatest(a, b) END AS s FROM per)
SELECT (SELECT count(DISTINCT label) FROM l)::BIGINT AS k, (SELECT avg(s) FROM s) AS silhouette"""

CUSTOMER_SEGMENT_SILHOUETTE_SQL = _table_silhouette_sql(
    "SELECT c_custkey AS pk_col, c_mktsegment AS label, CAST(c_acctbal AS DOUBLE) AS x_val, "
    "CAST(c_nationkey AS DOUBLE) AS y_val FROM customer")

EMBEDDING_LABEL_SILHOUETTE_SQL = _table_silhouette_sql(
    "SELECT vec_id AS pk_col, label, CAST(embedding[1] AS DOUBLE) AS x_val, "
    "CAST(embedding[2] AS DOUBLE) AS y_val FROM embeddings")

# Score of each site's people within the whole labelling and within their site.
SILHOUETTE_BY_SITE_SQL = f"""WITH {LABELLED},
sited AS (SELECT scheme, pk_col, clust_id, x_val, y_val, upper(trim(site_code)) AS site FROM scored),
pair AS (
    SELECT a.scheme, a.site, a.pk_col, a.clust_id, b.clust_id AS other,
           avg(sqrt((a.x_val - b.x_val) ** 2 + (a.y_val - b.y_val) ** 2)) AS d,
           avg(sqrt((a.x_val - b.x_val) ** 2 + (a.y_val - b.y_val) ** 2)) FILTER (WHERE a.site = b.site) AS own_d
    FROM sited a JOIN sited b ON a.scheme = b.scheme GROUP BY ALL),
per AS (
    SELECT scheme, site, pk_col, clust_id,
           max(d) FILTER (WHERE other = clust_id) AS a, min(d) FILTER (WHERE other <> clust_id) AS b,
           max(own_d) FILTER (WHERE other = clust_id) AS own_a, min(own_d) FILTER (WHERE other <> clust_id) AS own_b
    FROM pair GROUP BY ALL)
SELECT scheme, site AS site_code, count(*) AS n_points, count(DISTINCT clust_id) AS k,
       avg(CASE WHEN a = 0 AND b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       avg(CASE WHEN own_a = 0 AND own_b = 0 THEN 0 WHEN own_b IS NOT NULL THEN (own_b - own_a) / greatest(own_a, own_b) END) AS silhouette_within
FROM per GROUP BY scheme, site"""
