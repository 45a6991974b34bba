"""K-means jobs over the survey points and the shared tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.geometry import usable_xy
from pointclust.functions.hashing import hashed_label
from pointclust.functions.literals import literal_table
from pointclust.functions.schemas import ddl
from pointclust.functions.text import norm_site
from pointclust.operators import changes as ch
from pointclust.operators.kmeans import PassState, SharedScan, _usable, run_kmeans
from pointclust.operators.points import prepare_points
from pointclust.operators.silhouette import sampled_silhouette, scored_rows, silhouette_score
from pointclust.plans.inputs import centre_set_rows, shared, survey, table, usable_points
from pointclust.plans.changes import MERGED_POINTS_SQL
from pointclust.plans.sql_parts import unit_hash_sql
from pointclust.plans.jobs import LABELLED_COLUMNS, cluster_and_score, cluster_table, kmeans_random_start
from pointclust.session import fresh_folder, table_path
from pointclust.sources.sinks import read_target, store_current, write_new
from pointclust.operators.joins import broadcast_if_small


def _labelled_rows(run) -> DataFrame:
    return run.labeled().select(*LABELLED_COLUMNS)


def _finish(run, df: DataFrame) -> DataFrame:
    """Store the result while the run's points are persisted, then release them."""
    out = fresh_folder(df.sparkSession, "labels")
    try:
        write_new(df, out)
    finally:
        run.release()
    return read_target(df.sparkSession, out)


# -- runs from an analyst's start centres --------------------------------------------------

def _run_from_set(spark, folder, set_name, max_passes=None, state=None, stop_after=None, points=None):
    pts = points if points is not None else usable_points(spark, folder)
    cs = _usable(centre_set_rows(spark, folder, set_name))
    return run_kmeans(pts, start_centres={(): cs}, max_iter=max_passes, state=state, stop_after=stop_after)


def kmeans_from_start_centres(spark: SparkSession, folder: str, set_name: str = "start_k3",
                              max_passes: int = 300) -> DataFrame:
    """Final cluster and distance to the final centre of every point."""
    run = _run_from_set(spark, folder, set_name, max_passes)
    return _finish(run, run.labeled().select("pk_col", "clust_id", "dist"))


def kmeans_final_centres(spark: SparkSession, folder: str, set_name: str = "start_k3",
                         max_passes: int = 300) -> DataFrame:
    """Final centres with size, within-cluster sum of squares, passes and convergence."""
    run = _run_from_set(spark, folder, set_name, max_passes)
    out = run.centres(with_wcss=True)
    rows = out.collect()
    run.release()
    return literal_table(spark, rows, out.schema)


def resume_kmeans_after_stop(spark: SparkSession, folder: str, set_name: str = "start_k3",
                             state_dir: str | None = None, out_dir: str | None = None,
                             stop_after: int | None = None) -> DataFrame:
    """K-means that saves its state after every pass; rerun with the same state_dir to resume."""
    base = fresh_folder(spark, "resume") if state_dir is None or out_dir is None else None
    state = PassState(spark, state_dir or f"{base}/state")
    out = out_dir or f"{base}/labels"
    run = _run_from_set(spark, folder, set_name, state=state, stop_after=stop_after)
    try:
        return store_current(run.labeled().select("pk_col", "clust_id"), out)
    finally:
        run.release()


# -- runs from a random partition ----------------------------------------------------------

def cluster_points_table(spark: SparkSession, folder: str, k: int = 3, seed: int = 42,
                         target: str | None = None) -> DataFrame:
    """Cluster all survey points into a new table; returns the stored table's rows."""
    target = target or f"{fresh_folder(spark, 'clustered')}/points_k{k}"
    raw = survey(spark, folder)
    cluster_table(spark, raw, "point_id", "x_val", "y_val", target, k, seed, dedupe="key", validate=False)
    return read_target(spark, target)


def cluster_and_score_points(spark: SparkSession, folder: str, k: int = 3, seed: int = 42,
                             target: str | None = None) -> DataFrame:
    """The documented workflow on the survey points; one row (k, silhouette) of this run."""
    target = target or f"{fresh_folder(spark, 'clustered')}/points_k{k}"
    res = cluster_and_score(survey(spark, folder), "point_id", "x_val", "y_val", k, seed,
                            target=target, dedupe="key", validate=False)
    rows = res.score.collect()
    res.run.release()
    return literal_table(spark, rows, ddl("k long, silhouette double"))


def _shared_kmeans(spark, folder, table_name, pk, x, y, k, seed, dedupe="none"):
    pts = prepare_points(shared(spark, folder, table_name), pk, x, y, dedupe=dedupe)
    run = kmeans_random_start(pts, k, seed)
    return _finish(run, _labelled_rows(run))


def kmeans_customer_balance_nation(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    return _shared_kmeans(spark, folder, "customer", "c_custkey", "c_acctbal", "c_nationkey", k, seed)


def kmeans_orders_price_customer(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    return _shared_kmeans(spark, folder, "orders", "o_orderkey", "o_totalprice", "o_custkey", k, seed)


def kmeans_part_size_price(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    return _shared_kmeans(spark, folder, "part", "p_partkey", "p_size", "p_retailprice", k, seed)


def segment_customers_by_spend(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Customers grouped by what they spent in the latest year (x_val) and in the year before (y_val)."""
    orders = shared(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    latest = orders.agg(F.max("o_orderdate")).first()[0]
    within = lambda days: F.col("o_orderdate") > F.lit(latest) - F.make_dt_interval(F.lit(days))
    recent = orders.where(F.col("o_custkey").isNotNull() & within(730)).select("o_orderkey", "o_custkey", within(365).alias("this_year"))
    items = shared(spark, folder, "lineitem")
    # The join deals the rows by order, which also brings equal rows together.
    sold = recent.join(items.where(usable_xy(F.col("l_extendedprice").cast("double"), F.col("l_discount").cast("double"))),
                       F.col("o_orderkey") == F.col("l_orderkey")).dropDuplicates(["o_orderkey", *items.columns])
    spend = F.col("l_extendedprice").cast("double") * (1 - F.col("l_discount").cast("double"))
    spent = sold.groupBy("o_custkey").agg(F.sum(F.when(F.col("this_year"), spend)).alias("x"), F.sum(F.when(~F.col("this_year"), spend)).alias("y"))
    people = shared(spark, folder, "customer").select("c_custkey").join(spent, F.col("c_custkey") == F.col("o_custkey"), "left")
    run = kmeans_random_start(prepare_points(people, "c_custkey", F.coalesce("x", F.lit(0.0)), F.coalesce("y", F.lit(0.0)), dedupe="none"), k, seed)
    return _finish(run, _labelled_rows(run))


def kmeans_events_value_user(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """events may repeat an event_id: identical repeats count once, differing ones are points of their own."""
    return _shared_kmeans(spark, folder, "events", "event_id", "value", "user_id", k, seed, dedupe="exact")


def cluster_table_outcome(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42,
                          calls: Sequence[tuple[str, int]] = (("points_k3", 3), ("points_k4", 4), ("POINTS_K3", 5))) -> DataFrame:
    """Cluster the survey points into each named table in turn, and say for each call whether it wrote the table.

    Names differ by more than case. A call whose table exists computes nothing and reports that table's figures.
    """
    root = out_dir or fresh_folder(spark, "named_tables")
    rows = []
    for number, (name, k) in enumerate(calls, 1):
        target = table_path(root, name)
        written = cluster_table(spark, survey(spark, folder), "point_id", "x_val", "y_val", target, k, seed, dedupe="key", validate=False)
        size = read_target(spark, target).agg(F.count("*"), F.count_distinct("clust_id")).first()
        rows.append((number, name, k, written, None if written else f"{name} already exists", *size))
    return literal_table(spark, rows, ddl("call_no int, target_name string, k int, written boolean, message string, n_points long, n_clusters long"))


def kmeans_per_site(spark: SparkSession, folder: str, seed: int = 42, out_dir: str | None = None,
                    default_k: int = 3) -> DataFrame:
    """Each site clustered on its own with its preferred k; all rows stored in one table."""
    out = out_dir or f"{fresh_folder(spark, 'per_site')}/labels"
    sites = table(spark, folder, "sites").select(
        norm_site(F.col("site_code")).alias("site_code"),
        F.coalesce(F.col("default_k"), F.lit(default_k)).alias("_k")).dropDuplicates(["site_code"])
    # People at a site that is not listed are clustered with the default k.
    pts = usable_points(spark, folder, with_site=True).join(broadcast_if_small(sites), "site_code", "left").withColumn(
        "_k", F.coalesce("_k", F.lit(default_k)))
    k_of = {(r["site_code"],): int(r["_k"]) for r in pts.select("site_code", "_k").distinct().collect()}
    run = run_kmeans(pts, group_cols=["site_code"], start_label=hashed_label(F.col("pk_col"), F.col("_k"), seed),
                     k=k_of)
    try:
        write_new(run.labeled().select("site_code", *LABELLED_COLUMNS), out)
    finally:
        run.release()
    return read_target(spark, out)


def _global_sets(spark, folder, site_sets: bool):
    sc = table(spark, folder, "start_centres")
    sc = sc.where(F.col("site_code").isNotNull() if site_sets else F.col("site_code").isNull())
    rows = sc.select("set_name", "site_code", "clust_id", "clust_x_val", "clust_y_val").collect()
    sets: dict[str, list] = {}
    sites: dict[str, str] = {}
    for r in rows:
        sets.setdefault(r["set_name"], []).append((r["clust_id"], r["clust_x_val"], r["clust_y_val"]))
        sites[r["set_name"]] = r["site_code"]
    return {s: sorted(cs) for s, cs in sets.items()}, sites


def elbow_by_start_sets(spark: SparkSession, folder: str, max_passes: int | None = None) -> DataFrame:
    """Within-cluster spread for every start set meant for any site, all runs in one loop."""
    sets, _ = _global_sets(spark, folder, site_sets=False)
    base = usable_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    names = literal_table(spark, [(s,) for s in sets], ddl("set_name string"))
    rep = base.crossJoin(F.broadcast(names))
    run = run_kmeans(rep, group_cols=["set_name"],
                     start_centres={(s,): _usable(cs) for s, cs in sets.items()},
                     max_iter=max_passes, persist=False, scan=SharedScan(base, None, {(s,): None for s in sets}))
    cent = run.centres(with_wcss=True)
    agg = cent.groupBy("set_name").agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).cast("int").alias("n_nonempty"),
        F.sum("wcss").alias("wcss"), F.max("passes").cast("int").alias("passes"))
    rows = agg.collect()
    base.unpersist()
    got = {r["set_name"] for r in rows}
    rows = [tuple(r) for r in rows] + [(s, 0, 0, 0.0, 0) for s in sets if s not in got]
    return literal_table(spark, rows, ddl("set_name string, k int, n_nonempty int, wcss double, passes int"))


def site_set_kmeans_silhouette(spark: SparkSession, folder: str, max_passes: int | None = None) -> DataFrame:
    """Every site's own start set: cluster that site's points from it and score the labels."""
    sets, set_site = _global_sets(spark, folder, site_sets=True)
    sets_df = literal_table(spark, [(s, set_site[s]) for s in sets],
                            ddl("set_name string, set_site string"))
    base = usable_points(spark, folder, with_site=True).persist(StorageLevel.MEMORY_AND_DISK)
    rep = base.join(F.broadcast(sets_df.withColumn("_site", norm_site(F.col("set_site")))),
                    base["site_code"] == F.col("_site"), "inner").select("set_name", "pk_col", "x_val", "y_val")
    run = run_kmeans(rep, group_cols=["set_name"],
                     start_centres={(s,): _usable(cs) for s, cs in sets.items()},
                     max_iter=max_passes, persist=False,
                     scan=SharedScan(base, "site_code", {(s,): set_site[s].strip().upper() for s in sets}))
    lab = run.labeled()
    scored = scored_rows(lab.select("set_name", "pk_col", "clust_id", "x_val", "y_val"))
    score = silhouette_score(scored, group_cols=["set_name"])
    sizes = lab.groupBy("set_name").agg(F.count(F.lit(1)).alias("n_points"))
    out = sets_df.join(sizes, "set_name", "left").join(score, "set_name", "left").select(
        "set_name", F.col("set_site").alias("site_code"),
        F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("k"),
        F.when(F.col("k") >= 2, F.col("silhouette")).alias("silhouette"))
    rows = out.collect()
    base.unpersist()
    return literal_table(spark, rows, out.schema)


def choose_k_by_silhouette(spark: SparkSession, folder: str, ks=(2, 3, 4, 5, 6), seed: int = 42) -> DataFrame:
    """K-means for each k in one loop, each scored by the silhouette of a sample of its points; best marks the top score.

    With under 10,000 points the scores are exact.
    """
    base = usable_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    kdf = literal_table(spark, [(int(k),) for k in ks], ddl("k int"))
    rep = base.crossJoin(F.broadcast(kdf))
    run = run_kmeans(rep, group_cols=["k"], start_label=hashed_label(F.col("pk_col"), F.col("k"), seed),
                     k={(int(k),): int(k) for k in ks}, persist=False, scan=SharedScan(base, None, {(int(k),): None for k in ks}))
    lab = scored_rows(run.labeled().select("k", "pk_col", "clust_id", "x_val", "y_val"))
    est = sampled_silhouette(lab, ["k"], seed=seed)
    cent = run.centres(with_wcss=True).groupBy("k").agg(
        F.sum("wcss").alias("wcss"), F.max("passes").alias("passes"), F.max("converged").alias("converged"))
    rows = cent.join(est, "k", "left").collect()
    base.unpersist()
    best = max((r for r in rows if r["silhouette"] is not None), key=lambda r: (r["silhouette"], -r["k"]),
               default=None)
    out = [(int(r["k"]), r["silhouette"], int(r["n_scored"] or 0), r["wcss"], int(r["passes"]), bool(r["converged"]),
            best is not None and r["k"] == best["k"]) for r in rows]
    return literal_table(spark, out, ddl("k int, silhouette double, n_scored long, wcss double, passes int, "
                                      "converged boolean, best boolean"))


def kmeans_best_of_restarts(spark: SparkSession, folder: str, k: int = 3, n_starts: int = 5,
                            seed: int = 42) -> DataFrame:
    """Several random starts in one loop; the labelling with the smallest WCSS wins.

    Start 0 uses the seed itself, so it equals a single run; start r uses '<seed>/<r>'.
    """
    base = usable_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    starts = literal_table(spark, [(r,) for r in range(n_starts)], ddl("start int"))
    rep = base.crossJoin(F.broadcast(starts))
    seed_col = F.when(F.col("start") == 0, F.lit(str(seed))).otherwise(
        F.concat(F.lit(f"{seed}/"), F.col("start").cast("string")))
    run = run_kmeans(rep, group_cols=["start"], start_label=hashed_label(F.col("pk_col"), k, seed_col),
                     k={(r,): k for r in range(n_starts)}, persist=False, scan=SharedScan(base, None, {(r,): None for r in range(n_starts)}))
    w = run.centres(with_wcss=True).groupBy("start").agg(F.sum("wcss").alias("wcss")).collect()
    best = min(w, key=lambda r: (r["wcss"], r["start"]))
    lab = run.labeled().where(F.col("start") == best["start"]).select(
        *LABELLED_COLUMNS, "start", F.lit(best["wcss"]).alias("wcss"))
    out_dir = f"{fresh_folder(spark, 'best_of_restarts')}/labels"
    write_new(lab, out_dir)
    base.unpersist()
    return read_target(spark, out_dir)


def refresh_clusters_after_changes(spark: SparkSession, folder: str, set_name: str = "start_k3",
                                   out_dir: str | None = None, max_passes: int | None = None) -> DataFrame:
    """Apply the change feed, store the current points, and re-cluster them from a start set."""
    out = out_dir or fresh_folder(spark, "refresh")
    merged = ch.merge_point_changes(survey(spark, folder), table(spark, folder, "point_changes"))
    write_new(merged, f"{out}/current_points")
    current = read_target(spark, f"{out}/current_points")
    pts = prepare_points(current, "point_id", "x_val", "y_val", dedupe="none")
    run = _run_from_set(spark, folder, set_name, max_passes, points=pts)
    try:
        write_new(_labelled_rows(run), f"{out}/labels")
    finally:
        run.release()
    return read_target(spark, f"{out}/labels")


def cluster_and_score_customers(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Customers grouped by account balance and nation key; one row (k, silhouette)."""
    res = cluster_and_score(shared(spark, folder, "customer"), "c_custkey", "c_acctbal", "c_nationkey",
                            k, seed)
    rows = res.score.collect()
    res.run.release()
    return literal_table(spark, rows, ddl("k long, silhouette double"))


# -- what the jobs return, as DuckDB statements over the same tables ----------------------
#
# K-means as a recursive CTE: one row per pass carries the list of centres; a pass assigns every
# point to its nearest centre (ties to the lowest id, by sorting (distance, id) pairs) and moves
# each centre to its points' mean, an empty centre staying put. Passes after convergence change
# nothing, so a fixed number of passes reaches the same fixed point.

_KMEANS_PASSES = 150


def _nearest_sql(cs: str) -> str:
    return (f"list_sort(list_transform({cs}, lambda c: struct_pack("
            "d := sqrt((p.x_val - c.x) * (p.x_val - c.x) + (p.y_val - c.y) * (p.y_val - c.y)), i := c.i)))[1]")


def kmeans_sql(points_sql: str, start_sql: str, select_sql: str, passes: int = _KMEANS_PASSES) -> str:
    """points_sql: pk_col, x_val, y_val; start_sql: one row with cs = list of {i, x, y}.
    select_sql reads pts, it (n, cs) and fin (the last centres) and lab (pk_col, x_val, y_val,
    best = {d, i} nearest final centre)."""
    return f"""WITH RECURSIVE pts AS ({points_sql}),
start AS ({start_sql}),
it(n, cs) AS (
    SELECT 0, cs FROM start
    UNION ALL
    SELECT it.n + 1, (
        SELECT list(struct_pack(i := c.i, x := coalesce(m.mx, c.x), y := coalesce(m.my, c.y)) ORDER BY c.i)
        FROM (SELECT unnest(it.cs) AS c) u
        LEFT JOIN (
            SELECT lab, avg(x_val) AS mx, avg(y_val) AS my FROM (
                SELECT p.x_val, p.y_val, {_nearest_sql("it.cs")}.i AS lab FROM pts p) GROUP BY lab) m
        ON m.lab = u.c.i)
    FROM it WHERE it.n < {passes}),
fin AS (SELECT cs FROM it WHERE n = {passes}),
lab AS (SELECT p.pk_col, p.x_val, p.y_val, {_nearest_sql("fin.cs")} AS best FROM pts p, fin)
{select_sql}"""


def _set_start_sql(set_name: str) -> str:
    return ("SELECT list(struct_pack(i := clust_id, x := clust_x_val, y := clust_y_val) ORDER BY clust_id) AS cs "
            f"FROM start_centres WHERE set_name = '{set_name}' AND clust_x_val IS NOT NULL AND clust_y_val IS NOT NULL")


def _random_start_sql(k: int, seed: int) -> str:
    text = f"'{seed}:' || CAST(pk_col AS VARCHAR)"
    label = f"CAST(floor({unit_hash_sql(text)} * {k}) + 1 AS INTEGER)"
    return ("SELECT list(struct_pack(i := l, x := mx, y := my) ORDER BY l) AS cs FROM ("
            f"SELECT {label} AS l, avg(x_val) AS mx, avg(y_val) AS my FROM pts GROUP BY 1)")


_SURVEY_POINTS_SQL = ("SELECT DISTINCT point_id AS pk_col, x_val, y_val FROM survey_points "
                      "WHERE isfinite(x_val) AND isfinite(y_val)")


def _shared_points_sql(table_name: str, pk: str, x: str, y: str) -> str:
    return (f"SELECT DISTINCT {pk} AS pk_col, CAST({x} AS DOUBLE) AS x_val, CAST({y} AS DOUBLE) AS y_val "
            f"FROM {table_name} WHERE isfinite(CAST({x} AS DOUBLE)) AND isfinite(CAST({y} AS DOUBLE))")


_LABELLED_ROWS = "SELECT pk_col, x_val, y_val, best.i AS clust_id FROM lab"

KMEANS_FROM_START_K3_SQL = kmeans_sql(_SURVEY_POINTS_SQL, _set_start_sql("start_k3"),
                                      "SELECT pk_col, best.i AS clust_id, best.d AS dist FROM lab")

RESUMED_KMEANS_K3_SQL = kmeans_sql(_SURVEY_POINTS_SQL, _set_start_sql("start_k3"),
                                   "SELECT pk_col, best.i AS clust_id FROM lab")

KMEANS_FINAL_CENTRES_K3_SQL = kmeans_sql(_SURVEY_POINTS_SQL, _set_start_sql("start_k3"), """,
moved AS (SELECT a.n FROM it a JOIN it b ON a.n = b.n + 1
          WHERE a.n >= 2 AND list_transform(a.cs, lambda c: [round(c.x, 9), round(c.y, 9)])
                           = list_transform(b.cs, lambda c: [round(c.x, 9), round(c.y, 9)])),
stop AS (SELECT min(n) AS passes FROM moved),
cent AS (SELECT unnest(cs) AS c FROM fin),
per AS (SELECT best.i AS i, count(*) AS n, sum(best.d * best.d) AS wcss FROM lab GROUP BY 1)
SELECT c.i AS clust_id, c.x AS clust_x_val, c.y AS clust_y_val, coalesce(per.n, 0)::BIGINT AS n,
       coalesce(per.wcss, 0.0) AS wcss, CAST(stop.passes AS INTEGER) AS passes, stop.passes IS NOT NULL AS converged
FROM cent JOIN stop ON true LEFT JOIN per ON per.i = c.i""")

CLUSTER_POINTS_K3_SQL = kmeans_sql(_SURVEY_POINTS_SQL, _random_start_sql(3, 42), _LABELLED_ROWS)

KMEANS_CUSTOMER_K3_SQL = kmeans_sql(_shared_points_sql("customer", "c_custkey", "c_acctbal", "c_nationkey"),
                                    _random_start_sql(3, 42), _LABELLED_ROWS)
KMEANS_ORDERS_K3_SQL = kmeans_sql(_shared_points_sql("orders", "o_orderkey", "o_totalprice", "o_custkey"),
                                  _random_start_sql(3, 42), _LABELLED_ROWS)
KMEANS_PART_K3_SQL = kmeans_sql(_shared_points_sql("part", "p_partkey", "p_size", "p_retailprice"),
                                _random_start_sql(3, 42), _LABELLED_ROWS)
KMEANS_EVENTS_K3_SQL = kmeans_sql(_shared_points_sql("events", "event_id", "value", "user_id"),
                                  _random_start_sql(3, 42), _LABELLED_ROWS)

CLUSTER_AND_SCORE_K3_SQL = kmeans_sql(_SURVEY_POINTS_SQL, _random_start_sql(3, 42), """,
pair AS (SELECT a.pk_col, a.best.i AS label, b.best.i AS other,
                sum(sqrt((a.x_val - b.x_val) * (a.x_val - b.x_val) + (a.y_val - b.y_val) * (a.y_val - b.y_val))) AS sd,
                count(*) AS n
         FROM lab a CROSS JOIN lab b GROUP BY 1, 2, 3),
per AS (SELECT pk_col, max(CASE WHEN other = label THEN sd / n END) AS a,
               min(CASE WHEN other <> label THEN sd / n END) AS b FROM pair GROUP BY 1),
s AS (SELECT CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
      FROM per)
SELECT (SELECT count(DISTINCT best.i) FROM lab)::BIGINT AS k, (SELECT avg(s) FROM s) AS silhouette""")

REFRESHED_LABELS_K3_SQL = kmeans_sql(
    "SELECT point_id AS pk_col, x_val, y_val FROM (" + MERGED_POINTS_SQL + ") "
    "WHERE isfinite(x_val) AND isfinite(y_val)",
    _set_start_sql("start_k3"), _LABELLED_ROWS)
