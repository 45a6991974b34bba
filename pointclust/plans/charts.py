"""Chart data and exports for a labelling scheme, and the end-to-end demonstration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.schemas import ddl
from pointclust.functions.text import norm_site
from pointclust.operators.labels import usable_labelled
from pointclust.operators.points import prepare_points
from pointclust.operators.report import label_clusters, scatter_clustered, scatter_unclustered
from pointclust.operators.silhouette import sampled_silhouette, scored_rows
from pointclust.plans.inputs import labelled, survey, table
from pointclust.plans.jobs import kmeans_random_start
from pointclust.session import fresh_folder
from pointclust.sources.samples import SAMPLE_SEGMENTS, sample_dataset
from pointclust.sources.sinks import replace_folder
from pointclust.plans.sql_parts import LABELLED
from pointclust.operators.joins import broadcast_if_small


def _scheme_rows(spark, folder, scheme, site=False):
    return usable_labelled(labelled(spark, folder, scheme, site=site))


def clustered_chart_series(spark: SparkSession, folder: str, scheme: str = "manual_2025") -> DataFrame:
    return scatter_clustered(_scheme_rows(spark, folder, scheme))


def unclustered_chart_series(spark: SparkSession, folder: str, scheme: str = "manual_2025") -> DataFrame:
    return scatter_unclustered(_scheme_rows(spark, folder, scheme))


def site_legend_series(spark: SparkSession, folder: str, scheme: str = "manual_2025") -> DataFrame:
    """Clustered series per site, legends from the site's own names where it has them."""
    rows = _scheme_rows(spark, folder, scheme, site=True).withColumn(
        "site_code", norm_site(F.col("site_code")))
    pts = rows.groupBy("site_code", "clust_id", "x_val").agg(F.min_by("y_val", "pk_col").alias("y_val"))
    sites = table(spark, folder, "sites").select(
        norm_site(F.col("site_code")).alias("site_code"), "legend_names").dropDuplicates(["site_code"])
    j = pts.join(broadcast_if_small(sites), "site_code", "left")
    out = label_clusters(j, legend_names=F.col("legend_names"))
    return out.select("site_code", "clust_id", "legend", "x_val", "y_val")


def export_labelled_points(spark: SparkSession, folder: str, scheme: str = "manual_2025",
                           out_dir: str | None = None) -> DataFrame:
    """Write the scheme's labelled rows to <out_dir>/<scheme>, one subfolder per site, in place of an earlier export."""
    root = out_dir or fresh_folder(spark, "exports")
    rows = _scheme_rows(spark, folder, scheme, site=True).select(
        "pk_col", "x_val", "y_val", "clust_id", norm_site(F.col("site_code")).alias("site_code"))
    replace_folder(rows, f"{root.rstrip('/')}/{scheme}", ["site_code"])
    return read_export(spark, root, scheme).groupBy("site_code").agg(F.count(F.lit(1)).alias("n_rows"))


def read_export(spark: SparkSession, out_dir: str, scheme: str) -> DataFrame:
    """The rows of a scheme's export."""
    columns = ddl("pk_col long, x_val double, y_val double, clust_id int, site_code string")
    return spark.read.schema(columns).parquet(f"{out_dir.rstrip('/')}/{scheme}")


def demo_sample_to_report(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """The demonstration end to end, sized from the survey: generate the three-blob sample with
    as many people as the survey has points, cluster with k = 3, score, and emit both series.

    Returns series ('clustered' or 'unclustered'), clust_id, legend, x_val, y_val and the score
    (k, silhouette, n_scored) on every row.
    """
    n = survey(spark, folder).select("point_id").distinct().count()
    base = sum(c for c, _x, _y in SAMPLE_SEGMENTS)
    scale = max(1, math.ceil(n / base))
    sample = sample_dataset(spark, seed, scale)
    pts = prepare_points(sample, "id", "x_val", "y_val", dedupe="none")
    run = kmeans_random_start(pts, k, seed)
    lab = run.labeled().select("pk_col", "x_val", "y_val", "clust_id")
    score = sampled_silhouette(scored_rows(lab).withColumn("run", F.lit(1)), ["run"], seed=seed).first()
    k_used = lab.agg(F.count_distinct("clust_id")).first()[0]
    clustered = scatter_clustered(lab).select(F.lit("clustered").alias("series"), "clust_id", "legend",
                                              "x_val", "y_val")
    unclustered = scatter_unclustered(lab).select(F.lit("unclustered").alias("series"),
                                                  F.lit(None).cast("int").alias("clust_id"), "legend",
                                                  "x_val", "y_val")
    out = clustered.unionByName(unclustered).select(
        "*", F.lit(int(k_used)).cast("long").alias("k"),
        F.lit(score["silhouette"]).cast("double").alias("silhouette"),
        F.lit(int(score["n_scored"])).cast("long").alias("n_scored"))
    run.release()
    return out


# -- what the jobs return, as DuckDB statements over the same tables ----------------------

_SCHEME_ROWS = LABELLED.replace("FROM segment_labels)", "FROM segment_labels WHERE scheme = 'manual_2025')")

CLUSTERED_SERIES_SQL = f"""WITH {_SCHEME_ROWS}
SELECT clust_id, CASE WHEN clust_id <= 1 THEN 'Teachers' WHEN clust_id = 2 THEN 'Girls' ELSE 'Boys' END AS legend,
       x_val, arg_min(y_val, pk_col) AS y_val
FROM scored GROUP BY clust_id, x_val ORDER BY clust_id, x_val"""

UNCLUSTERED_SERIES_SQL = f"""WITH {_SCHEME_ROWS}
SELECT 'People' AS legend, x_val, arg_min(y_val, pk_col) AS y_val FROM scored GROUP BY x_val ORDER BY x_val"""

SITE_LEGEND_SERIES_SQL = f"""WITH {_SCHEME_ROWS},
g AS (SELECT upper(trim(site_code)) AS site_code, clust_id, x_val, arg_min(y_val, pk_col) AS y_val
      FROM scored GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT upper(trim(site_code)) AS site_code, legend_names FROM sites)
SELECT g.site_code, g.clust_id,
       coalesce(CASE WHEN g.clust_id >= 1 THEN s.legend_names[g.clust_id] END,
                CASE WHEN g.clust_id <= 1 THEN 'Teachers' WHEN g.clust_id = 2 THEN 'Girls' ELSE 'Boys' END) AS legend,
       g.x_val, g.y_val
FROM g LEFT JOIN s ON g.site_code = s.site_code"""

EXPORT_COUNTS_SQL = f"""WITH {_SCHEME_ROWS}
SELECT upper(trim(site_code)) AS site_code, count(*)::BIGINT AS n_rows FROM scored GROUP BY 1"""
