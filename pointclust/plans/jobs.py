"""Table-to-table jobs: cluster a table into a new one, and cluster-then-score."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.hashing import hashed_label
from pointclust.operators.kmeans import KMeansRun, run_kmeans
from pointclust.operators.points import prepare_points, validate_keys
from pointclust.operators.silhouette import scored_rows, silhouette_score
from pointclust.sources.sinks import table_exists, write_new
from pointclust.sources.tables import read_table

log = logging.getLogger(__name__)

LABELLED_COLUMNS = ["pk_col", "x_val", "y_val", "clust_id"]


def kmeans_random_start(points: DataFrame, k: int, seed: int = 42, *, max_iter: int | None = None,
                        on_empty: str = "keep", init_col: str | None = None) -> KMeansRun:
    """K-means from a random partition: label = hash of (seed, key) in 1..k, or init_col."""
    if k < 1:
        raise ValueError("k must be at least 1")
    start = F.col(init_col).cast("int") if init_col else hashed_label(F.col("pk_col"), k, seed)
    return run_kmeans(points, start_label=start, k=k, max_iter=max_iter, on_empty=on_empty)


def kmeans(df: DataFrame, pk: str, x: str, y: str, k: int, seed: int = 42, *, max_iter: int | None = None,
           on_empty: str = "keep", init_col: str | None = None, dedupe: str = "none",
           validate: bool = True) -> KMeansRun:
    """K-means over any DataFrame with a key and two numeric columns.

    Rows with a NULL, NaN or infinite coordinate drop. With validate, NULL or repeated keys
    raise instead of silently sharing labels.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    extra = [F.col(init_col)] if init_col else []
    pts = prepare_points(df, pk, x, y, extra=extra, dedupe=dedupe)
    if validate:
        validate_keys(pts)
    return kmeans_random_start(pts, k, seed, max_iter=max_iter, on_empty=on_empty, init_col=init_col)


def cluster_table(spark: SparkSession, source: str | DataFrame, pk: str, x: str, y: str, target: str,
                  k: int = 3, seed: int = 42, **options) -> bool:
    """Cluster a table into a new table (pk_col, x_val, y_val, clust_id).

    The target is checked before anything is computed: if it exists, nothing is written and
    the call returns False.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if table_exists(spark, target):
        log.warning("table %s already exists; not clustering", target)
        return False
    df = read_table(spark, source) if isinstance(source, str) else source
    run = kmeans(df, pk, x, y, k, seed, **options)
    try:
        write_new(run.labeled().select(*LABELLED_COLUMNS), target)
    finally:
        run.release()
    return True


@dataclass
class ClusterAndScore:
    labeled: DataFrame
    score: DataFrame
    written: bool
    run: KMeansRun


def cluster_and_score(df: DataFrame, pk: str, x: str, y: str, k: int = 3, seed: int = 42, *,
                      target: str | None = None, **options) -> ClusterAndScore:
    """Cluster, store the labels (unless the target exists), and score this run's labels."""
    spark = df.sparkSession
    exists = target is not None and table_exists(spark, target)
    run = kmeans(df, pk, x, y, k, seed, **options)
    labeled = run.labeled().select(*LABELLED_COLUMNS)
    written = False
    if target is not None and not exists:
        write_new(labeled, target)
        written = True
    score = silhouette_score(scored_rows(labeled))
    return ClusterAndScore(labeled, score, written, run)
