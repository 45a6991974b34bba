"""Jobs that keep stored clusterings and tables up to date: comparing runs, monthly refreshes, erasure and the report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.geometry import nearest_centre
from pointclust.functions.literals import literal_table
from pointclust.functions.schemas import ddl
from pointclust.functions.text import default_legend
from pointclust.operators.changes import latest_change_per_point, merge_point_changes
from pointclust.operators.kmeans import KMeansRun, _usable, run_kmeans
from pointclust.operators.matching import matched_clusters
from pointclust.operators.points import prepare_points
from pointclust.operators.report import scatter_clustered, scatter_unclustered
from pointclust.operators.silhouette import scored_rows, silhouette_samples
from pointclust.plans.changes import LATEST_CHANGES
from pointclust.plans.inputs import centre_set_rows, survey, table
from pointclust.plans.jobs import LABELLED_COLUMNS, kmeans_random_start
from pointclust.session import fresh_folder
from pointclust.sources.sheets import person_of_sheet_row
from pointclust.sources.sinks import publish_tables, read_target, write_new


def _label(run: KMeansRun) -> Column:
    """The cluster that a finished run gives to any point."""
    return nearest_centre("x_val", "y_val", _usable(run.assign.get((), [])))["clust_id"]


def kmeans_point_moves(spark: SparkSession, folder: str, k: int = 3, seeds: tuple[int, int] = (1, 2),
                       loaded_before: tuple[datetime | None, datetime | None] = (None, None)) -> DataFrame:
    """Which people two runs put in different clusters, once the second run's clusters are matched with the first's.

    The runs differ in their seed or in the date before which people had to be loaded. Both label the same
    stored points, so their labels meet without a join.
    """
    when = F.col("loaded_at")
    points = prepare_points(survey(spark, folder), extra=[when]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        used = [F.lit(True) if until is None else when < F.lit(until) for until in loaded_before]
        a, b = (kmeans_random_start(points.where(rows), k, seed) for rows, seed in zip(used, seeds))
        out = fresh_folder(spark, "moves")
        write_new(points.where(used[0] & used[1]).select("pk_col", "x_val", "y_val", _label(a).alias("clust_a"), _label(b).alias("clust_b")), out)
        a.release()
        b.release()
    finally:
        points.unpersist()
    both = read_target(spark, out)
    matched = F.lit(None).cast("int")
    for label, to in matched_clusters(both, "clust_a", "clust_b").items():
        matched = F.when(F.col("clust_b") == label, F.lit(to).cast("int")).otherwise(matched)
    return both.withColumn("matched_clust", matched).withColumn("moved", ~F.col("clust_a").eqNullSafe(F.col("matched_clust")))


def monthly_cluster_refresh(spark: SparkSession, folder: str, set_name: str = "start_k3", out_dir: str | None = None) -> DataFrame:
    """One clustering kept up to date: a refresh for each month in which people were loaded.

    A refresh starts from the centres where the one before ended, so clusters keep their ids, and publishes its
    labelled table under ``out_dir`` in place of the last. Returned are each month's centres, their sizes and how
    many people loaded earlier came to them from another cluster.
    """
    root = out_dir or fresh_folder(spark, "monthly_clusters")
    month = F.trunc("loaded_at", "month").alias("month")
    points = prepare_points(survey(spark, folder), extra=[month]).persist(StorageLevel.MEMORY_AND_DISK)
    centres = _usable(centre_set_rows(spark, folder, set_name))
    rows: list[tuple[date, int, float, float, int, int]] = []
    before: Column | None = None
    try:
        months = [r.month for r in points.select("month").distinct().orderBy("month").collect()]
        for now in months if centres else []:
            loaded = points.where(F.col("month") <= F.lit(now))
            run = run_kmeans(loaded, start_centres={(): centres}, persist=False)
            labelled = loaded.withColumn("clust_id", _label(run))
            moved = {}
            if before is not None:
                known = labelled.where((F.col("month") < F.lit(now)) & (F.col("clust_id") != before))
                moved = {r.clust_id: r["count"] for r in known.groupBy("clust_id").count().collect()}
            publish_tables(spark, root, {"labels": labelled.select(*LABELLED_COLUMNS)})
            rows += [(now, i, x, y, n, moved.get(i, 0)) for i, x, y, n in run.final[()]]
            centres, before = [(i, x, y) for i, x, y, _n in run.final[()]], _label(run)
    finally:
        points.unpersist()
    return literal_table(spark, rows, ddl("month date, clust_id int, clust_x_val double, clust_y_val double, n_points long, n_moved long"))


def erase_deleted_people(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Remove people whose latest change is a delete from all tables that hold rows about them.

    The cleaned tables are published together under ``out_dir``, as a folder that other jobs can read; the source stays
    as it is. Returned is what each table lost and kept.
    """
    root = out_dir or fresh_folder(spark, "erased")
    gone_at = fresh_folder(spark, "erased_people")
    write_new(latest_change_per_point(table(spark, folder, "point_changes")).where("op = 'delete'").select(F.col("point_id").alias("_gone")), gone_at)
    gone = read_target(spark, gone_at)
    person = {"survey_points": F.col("point_id"), "segment_labels": F.col("point_id"), "point_changes": F.col("point_id"),
              "sheet_rows": person_of_sheet_row(F.col("id_cell"))}
    sources = {name: table(spark, folder, name) for name in person}
    place = publish_tables(spark, root, {name: rows.join(gone, person[name] == F.col("_gone"), "left_anti") for name, rows in sources.items()})
    counts = [(name, rows.count(), table(spark, place, name).count()) for name, rows in sources.items()]
    return literal_table(spark, [(name, before - kept, kept) for name, before, kept in counts], ddl("table_name string, n_removed long, n_kept long"))


def changes_to_report(spark: SparkSession, folder: str, set_name: str = "start_k3", out_dir: str | None = None) -> DataFrame:
    """From the survey and its change feed to the report: current points clustered and scored, with the data of both charts.

    The labelled points, both chart series and the summary of clusters are published together under ``out_dir``, so
    a rerun replaces the earlier report as a whole.
    """
    root = out_dir or fresh_folder(spark, "report")
    current = prepare_points(merge_point_changes(survey(spark, folder), table(spark, folder, "point_changes")), dedupe="none")
    run = run_kmeans(current, start_centres={(): _usable(centre_set_rows(spark, folder, set_name))})
    stored = fresh_folder(spark, "labels")
    try:
        write_new(run.labeled().select(*LABELLED_COLUMNS).where("clust_id is not null"), stored)
    finally:
        run.release()
    labels = read_target(spark, stored)
    scores = silhouette_samples(scored_rows(labels)).groupBy("clust_id").agg(F.avg("s").alias("silhouette"))
    sizes = labels.groupBy("clust_id").agg(F.count("*").alias("n_points"), F.count_distinct("x_val").alias("n_markers"))
    summary = sizes.join(scores, "clust_id").select("clust_id", default_legend(F.col("clust_id")).alias("legend"), "n_points", "n_markers", "silhouette")
    place = publish_tables(spark, root, {"labelled_points": labels, "clustered_series": scatter_clustered(labels),
                                         "unclustered_series": scatter_unclustered(labels), "clusters": summary})
    return read_target(spark, f"{place}/clusters.parquet")


# What each table loses and keeps when people whose latest change is a delete are erased.
ERASED_COUNTS_SQL = f"""WITH {LATEST_CHANGES},
gone AS (SELECT point_id FROM latest WHERE op_n = 'delete'),
people AS (
    SELECT 'survey_points' AS table_name, point_id FROM survey_points
    UNION ALL SELECT 'segment_labels', point_id FROM segment_labels
    UNION ALL SELECT 'point_changes', point_id FROM point_changes
    UNION ALL SELECT 'sheet_rows', CASE WHEN regexp_full_match(trim(id_cell), '[0-9]+(\\.0)?')
                                        THEN TRY_CAST(split_part(trim(id_cell), '.', 1) AS BIGINT) END FROM sheet_rows)
SELECT table_name, count(*) FILTER (WHERE g.point_id IS NOT NULL) AS n_removed, count(*) FILTER (WHERE g.point_id IS NULL) AS n_kept
FROM people p LEFT JOIN gone g ON p.point_id = g.point_id GROUP BY table_name"""
