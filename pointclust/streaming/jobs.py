"""Streaming jobs over the change feed.

Each job keeps its progress (file offsets and operator state) in a checkpoint folder and writes
its results with an exactly-once sink, so it can be stopped and restarted at any point. The
functions return the job's final result as a batch DataFrame read back from its sink.

Order independence: every rule that picks "the latest change" compares (changed_at, change_id),
never arrival order, so a late change can never override a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.geometry import nearest_centre, usable_xy
from pointclust.functions.schemas import ddl
from pointclust.functions.text import norm_site
from pointclust.operators.changes import base_points, merge_point_changes
from pointclust.operators.kmeans import _usable
from pointclust.plans.changes import LATEST_CHANGES
from pointclust.plans.inputs import centre_set_rows, survey
from pointclust.session import fresh_folder
from pointclust.sources.sinks import path_exists
from pointclust.streaming.feeds import change_stream, run_available

def _folders(spark, out_dir, purpose):
    root = out_dir or fresh_folder(spark, purpose)
    return root, f"{root}/checkpoint", f"{root}/table"


# -- first deliveries ----------------------------------------------------------------------

def _first_of_each_change(deliveries: DataFrame) -> DataFrame:
    rest = [c for c in deliveries.columns if c not in ("change_id", "arrived_at", "delivery_id")]
    first = deliveries.groupBy("change_id").agg(F.min(F.struct("arrived_at", "delivery_id", *rest)).alias("_f"))
    return first.select("change_id", "_f.*")


def first_results(deliveries: DataFrame, ckpt: str, tbl: str) -> DataFrame:
    """What each change's first delivery (earliest arrival, then smallest delivery_id) gave, from a stream of deliveries.

    Every micro-batch appends its rows to the table, one per change, also those that say "nothing to report": a
    delivery that is read late but arrived first must be able to replace what a later one gave. Readers take
    the first per change, so neither the order of reading nor a repeated micro-batch matters, and the stream itself
    needs no state.
    """
    spark = deliveries.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        _first_of_each_change(batch).write.mode("append").parquet(tbl)

    run_available(deliveries.writeStream.foreachBatch(sink), ckpt)
    if not path_exists(spark, tbl):
        return _first_of_each_change(spark.createDataFrame([], deliveries.schema))
    return _first_of_each_change(spark.read.schema(deliveries.schema).parquet(tbl))


# -- current points ------------------------------------------------------------------------

def stream_current_points(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Survey points with every change that has arrived so far applied; the feed's changes are kept in a table."""
    _root, ckpt, tbl = _folders(spark, out_dir, "stream_current_points")
    changes = first_results(change_stream(spark, folder), ckpt, tbl)
    return merge_point_changes(survey(spark, folder), changes)


# -- late changes --------------------------------------------------------------------------

def stream_late_changes(spark: SparkSession, folder: str, lag_hours: float = 1.0,
                        out_dir: str | None = None) -> DataFrame:
    """Changes whose first delivery came late; each delivery is judged, and its lag stored, as it is read."""
    _root, ckpt, tbl = _folders(spark, out_dir, "stream_late_changes")
    lag = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("arrived_at"))
    judged = change_stream(spark, folder).select(
        "change_id", "arrived_at", "delivery_id", "point_id", norm_site(F.col("site_code")).alias("site_code"), "changed_at",
        (lag / F.lit(1e6)).alias("lag_seconds"), (lag > F.lit(int(lag_hours * 3_600_000_000))).alias("late"))
    return first_results(judged, ckpt, tbl).where("late").select(
        "change_id", "point_id", "site_code", "changed_at", "arrived_at", "lag_seconds")


# -- hourly counts -------------------------------------------------------------------------

def stream_site_hourly_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upserts and deletes per site and hour of change time, updated as late changes arrive.

    Redeliveries are dropped by change_id (stateful); the window aggregate has no watermark, so
    a change arriving weeks late still lands in its own hour. Each micro-batch appends the new
    counts of the windows it touched; the newest row per window is its count.
    """
    root, ckpt, tbl = _folders(spark, out_dir, "stream_site_hourly")
    ch = change_stream(spark, folder).dropDuplicates(["change_id"])
    op = F.lower(F.trim(F.col("op")))
    counts = ch.groupBy(norm_site(F.col("site_code")).alias("site_code"),
                        F.window("changed_at", "1 hour").alias("w")).agg(
        F.sum(F.when(op == "upsert", 1).otherwise(0)).cast("long").alias("n_upserts"),
        F.sum(F.when(op == "delete", 1).otherwise(0)).cast("long").alias("n_deletes"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select("site_code", F.col("w.start").alias("window_start"), "n_upserts", "n_deletes")
         .withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(tbl))

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), ckpt)
    if not path_exists(spark, tbl):
        return spark.createDataFrame([], "site_code string, window_start timestamp_ntz, n_upserts long, n_deletes long")
    rows = spark.read.parquet(tbl)
    last = rows.groupBy("site_code", "window_start").agg(
        F.max(F.struct("batch_id", "n_upserts", "n_deletes")).alias("_r"))
    return last.select("site_code", "window_start", F.col("_r.n_upserts").alias("n_upserts"),
                       F.col("_r.n_deletes").alias("n_deletes"))


# -- labelling incoming points -------------------------------------------------------------

def stream_assign_new_points(spark: SparkSession, folder: str, set_name: str = "start_k3",
                             out_dir: str | None = None) -> DataFrame:
    """Nearest start centre of every upsert with usable coordinates, one row per change."""
    _root, ckpt, tbl = _folders(spark, out_dir, "stream_assign")
    near = _nearest_usable(_usable(centre_set_rows(spark, folder, set_name)))
    labelled = change_stream(spark, folder).select(
        "change_id", "arrived_at", "delivery_id", "point_id", F.when(_op() == "upsert", near).alias("near"))
    return first_results(labelled, ckpt, tbl).where("near is not null").select("change_id", "point_id", "near.clust_id", "near.dist")


def _op() -> Column:
    return F.lower(F.trim(F.col("op")))


def _nearest_usable(centres: list[tuple[int, float, float]]) -> Column:
    """(dist, clust_id) of a row's nearest centre; NULL without usable coordinates or centres."""
    return F.when(usable_xy(F.col("x_val"), F.col("y_val")), nearest_centre(F.col("x_val"), F.col("y_val"), centres))


# -- live cluster sizes --------------------------------------------------------------------

#: Parts by hash of the point that the stored clusters are kept in; a micro-batch reads those that it touches.
PARTS = 64
_CHANGED = ddl("change_id long, arrived_at timestamp_ntz, delivery_id long, point_id long, changed_at timestamp_ntz, "
               "clust_id int, batch_id long, part int")


def _cluster_of_points(changed: DataFrame) -> DataFrame:
    """(point_id, clust_id) after the given deliveries: the latest change of each point, as first delivered, decides."""
    latest = F.max(F.struct("changed_at", "change_id", "clust_id")).alias("_c")
    return _first_of_each_change(changed).groupBy("point_id").agg(latest).select("point_id", "_c.clust_id")


def stream_cluster_sizes(spark: SparkSession, folder: str, set_name: str = "start_k3",
                         out_dir: str | None = None) -> DataFrame:
    """Points per nearest start centre, kept as the feed arrives.

    The survey points are labelled once and stored as (point, cluster). Every micro-batch stores its deliveries
    with their nearest centre and how they change the sizes: -1 for the old cluster of each point it touches, +1
    for the new one. Both are worked out from what is stored in the parts that hold these points. Sizes are
    the sums of these changes, the survey's counts being the first. A repeated micro-batch stores equal rows,
    which count once. All deliveries of a change have to name the same point.
    """
    root, ckpt, deltas = _folders(spark, out_dir, "stream_sizes")
    surveyed, changed = f"{root}/surveyed", f"{root}/changed"
    centres = _usable(centre_set_rows(spark, folder, set_name))
    own = _nearest_usable(centres)["clust_id"].cast("int")
    part = F.pmod(F.xxhash64("point_id"), F.lit(PARTS)).cast("int").alias("part")
    delta_schema = ddl("clust_id int, delta long, batch_id long")

    def store_deltas(moves: DataFrame, batch_id: int) -> None:
        (moves.where("clust_id is not null").groupBy("clust_id").agg(F.sum("step").cast("long").alias("delta"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(deltas))

    def labelled_survey() -> DataFrame:
        # A stopped first run may have stored some rows twice; they are equal.
        return spark.read.schema(ddl("point_id long, clust_id int, part int")).parquet(surveyed).distinct()

    if not path_exists(spark, deltas):
        (base_points(survey(spark, folder)).select("point_id", own.alias("clust_id"), part).repartition("part")
         .write.mode("append").partitionBy("part").parquet(surveyed))
        store_deltas(labelled_survey().withColumn("step", F.lit(1)), -1)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("part").write.mode("append").partitionBy("part").parquet(changed)
        stored = spark.read.schema(_CHANGED).parquet(changed).where(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == batch_id
        parts = [r.part for r in stored.where(new).select("part").distinct().collect()]  # at most PARTS
        stored = stored.where(F.col("part").isin(parts))
        points = stored.where(new).select("point_id").distinct()
        after = _cluster_of_points(stored.join(points, "point_id", "left_semi"))
        before = _cluster_of_points(stored.where(~new).join(points, "point_id", "left_semi"))
        first_seen = points.join(before, "point_id", "left_anti")
        old = before.union(labelled_survey().where(F.col("part").isin(parts)).join(first_seen, "point_id", "left_semi").select("point_id", "clust_id"))
        store_deltas(old.withColumn("step", F.lit(-1)).union(after.withColumn("step", F.lit(1))), batch_id)

    placed = change_stream(spark, folder).select(
        "change_id", "arrived_at", "delivery_id", "point_id", "changed_at", F.when(_op() == "upsert", own).alias("clust_id"), part)
    run_available(placed.writeStream.foreachBatch(update), ckpt)
    ids = spark.createDataFrame([(int(i),) for i, _x, _y in centres], "clust_id int")
    sizes = spark.read.schema(delta_schema).parquet(deltas).distinct().groupBy("clust_id").agg(F.sum("delta").alias("n"))
    return ids.join(sizes, "clust_id", "left").select("clust_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# -- online centres ------------------------------------------------------------------------

def stream_centre_updates(spark: SparkSession, folder: str, set_name: str = "start_k3",
                          prior_weight: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Sequential (online) k-means: each micro-batch of new upserts moves the centres.

    A centre starts at the set's position with weight prior_weight; a batch assigns its points
    to the nearest current centre and moves each centre to the weighted mean of its old position
    and its new points. Centres (k rows) are stored after every batch, keyed by batch id, so a
    replayed batch finds its result already stored and a restart continues from the last one.
    Returns clust_id, clust_x_val, clust_y_val, weight, batches.
    """
    root, ckpt, tbl = _folders(spark, out_dir, "stream_centres")
    start = _usable(centre_set_rows(spark, folder, set_name))
    schema = ddl("clust_id int, clust_x_val double, clust_y_val double, weight double, "
                                  "batch_id long")

    def latest_centres():
        if not path_exists(spark, tbl):
            return [(i, x, y, float(prior_weight)) for i, x, y in start], -1
        df = spark.read.schema(schema).parquet(tbl)
        last = df.agg(F.max("batch_id")).first()[0]
        rows = df.where(F.col("batch_id") == last).collect()
        return [(r["clust_id"], r["clust_x_val"], r["clust_y_val"], r["weight"]) for r in rows], last

    ch = change_stream(spark, folder)
    ups = ch.where((F.lower(F.trim(F.col("op"))) == "upsert") & usable_xy(F.col("x_val"), F.col("y_val"))
                   ).dropDuplicates(["change_id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        cur, last = latest_centres()
        if batch_id <= last or not cur:
            return
        near = nearest_centre(F.col("x_val"), F.col("y_val"), [(i, x, y) for i, x, y, _w in cur])
        sums = {r["c"]: r for r in batch.select(near["clust_id"].alias("c"), "x_val", "y_val").groupBy("c").agg(
            F.sum("x_val").alias("sx"), F.sum("y_val").alias("sy"), F.count(F.lit(1)).alias("m")).collect()}
        new = []
        for i, x, y, w in cur:
            if i in sums:
                s = sums[i]
                tot = w + s["m"]
                new.append((i, (w * x + s["sx"]) / tot, (w * y + s["sy"]) / tot, tot, batch_id))
            else:
                new.append((i, x, y, w, batch_id))
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(tbl)

    run_available(ups.writeStream.foreachBatch(update), ckpt)
    cur, last = latest_centres()
    return spark.createDataFrame(
        [(int(i), float(x), float(y), float(w), int(last + 1)) for i, x, y, w in cur],
        "clust_id int, clust_x_val double, clust_y_val double, weight double, batches long")


# -- what the jobs return once the whole feed has arrived, as DuckDB statements ---------------

LATE_CHANGES_SQL = """SELECT change_id, point_id, upper(trim(site_code)) AS site_code, changed_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6 AS lag_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, delivery_id) AS rn FROM point_changes)
WHERE rn = 1 AND epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000"""

SITE_HOURLY_CHANGES_SQL = """WITH ch AS (
    SELECT change_id, site_code, lower(trim(op)) AS op, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, delivery_id) AS rn FROM point_changes)
    WHERE rn = 1)
SELECT upper(trim(site_code)) AS site_code, date_trunc('hour', changed_at) AS window_start,
       count(*) FILTER (WHERE op = 'upsert')::BIGINT AS n_upserts,
       count(*) FILTER (WHERE op = 'delete')::BIGINT AS n_deletes
FROM ch GROUP BY 1, 2"""

ASSIGN_NEW_POINTS_K3_SQL = """WITH ch AS (
    SELECT change_id, point_id, x_val, y_val FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at, delivery_id) AS rn FROM point_changes)
    WHERE rn = 1 AND lower(trim(op)) = 'upsert' AND isfinite(x_val) AND isfinite(y_val)),
c AS (SELECT clust_id, clust_x_val, clust_y_val FROM start_centres
      WHERE set_name = 'start_k3' AND clust_x_val IS NOT NULL AND clust_y_val IS NOT NULL),
d AS (SELECT ch.change_id, ch.point_id, c.clust_id,
             sqrt((ch.x_val - c.clust_x_val) * (ch.x_val - c.clust_x_val)
                  + (ch.y_val - c.clust_y_val) * (ch.y_val - c.clust_y_val)) AS dist
      FROM ch CROSS JOIN c)
SELECT change_id, point_id, clust_id, dist FROM
    (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY dist, clust_id) AS rn FROM d) WHERE rn = 1"""

CLUSTER_SIZES_K3_SQL = f"""WITH {LATEST_CHANGES},
base AS (SELECT DISTINCT point_id, x_val, y_val FROM survey_points),
cur AS (SELECT coalesce(b.point_id, l.point_id) AS point_id,
               CASE WHEN l.op_n = 'upsert' THEN l.x_val ELSE b.x_val END AS x_val,
               CASE WHEN l.op_n = 'upsert' THEN l.y_val ELSE b.y_val END AS y_val
        FROM base b FULL OUTER JOIN latest l ON b.point_id = l.point_id
        WHERE l.op_n IS NULL OR l.op_n = 'upsert'),
c AS (SELECT clust_id, clust_x_val, clust_y_val FROM start_centres
      WHERE set_name = 'start_k3' AND clust_x_val IS NOT NULL AND clust_y_val IS NOT NULL),
d AS (SELECT cur.point_id, c.clust_id,
             sqrt((cur.x_val - c.clust_x_val) * (cur.x_val - c.clust_x_val)
                  + (cur.y_val - c.clust_y_val) * (cur.y_val - c.clust_y_val)) AS dist
      FROM cur CROSS JOIN c WHERE isfinite(cur.x_val) AND isfinite(cur.y_val)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist, clust_id) AS rn FROM d)
         WHERE rn = 1)
SELECT c.clust_id, count(best.point_id)::BIGINT AS n FROM c LEFT JOIN best ON c.clust_id = best.clust_id
GROUP BY c.clust_id"""
