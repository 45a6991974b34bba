import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pointclust.functions.hashing import hashed_label
from pointclust.operators import kmeans as km
from pointclust.operators.points import prepare_points
from pointclust.plans.jobs import kmeans, kmeans_random_start
from pointclust.sources.samples import sample_dataset


def _line(spark, xs, labels=None):
    rows = [(i + 1, float(x), 0.0, None if labels is None else labels[i]) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "pk_col long, x_val double, y_val double, init int")


def _labels(run):
    return [r.clust_id for r in run.labeled().orderBy("pk_col").collect()]


@pytest.mark.parametrize("k,passes,sizes", [(2, 3, [101, 79]), (3, 4, [78, 25, 77]),
                                            (4, 3, [77, 2, 25, 76]), (5, 10, [16, 41, 10, 77, 36])])
def test_sample_runs(spark, k, passes, sizes):
    pts = prepare_points(sample_dataset(spark, 42), "id", "x_val", "y_val", dedupe="none")
    run = kmeans_random_start(pts, k, 42)
    try:
        assert run.passes[()] == passes and run.converged[()]
        got = {r.clust_id: r["count"] for r in run.labeled().groupBy("clust_id").count().collect()}
        assert [got.get(i, 0) for i in range(1, k + 1)] == sizes
    finally:
        run.release()


def test_sample_k3_centres(spark):
    pts = prepare_points(sample_dataset(spark, 42), "id", "x_val", "y_val", dedupe="none")
    run = kmeans_random_start(pts, 3, 42)
    cs = {i: (round(x, 6), round(y, 6)) for i, x, y, _n in run.final[()]}
    run.release()
    assert cs == {1: (16.341167, 17.111373), 2: (50.251066, 84.268664), 3: (88.681416, 14.420233)}


def test_converges_from_given_labels(spark):
    run = kmeans_random_start(_line(spark, [0, 2, 10, 12], [1, 2, 1, 2]), 2, init_col="init")
    assert _labels(run) == [1, 1, 2, 2] and run.passes[()] == 2 and run.converged[()]
    assert sorted((i, x) for i, x, _y, _n in run.final[()]) == [(1, 1.0), (2, 11.0)]
    run.release()


def test_emptied_cluster_keep_and_stop(spark):
    df = _line(spark, [0, 1, 9, 10], [1, 2, 2, 3])
    keep = kmeans_random_start(df, 3, init_col="init", on_empty="keep")
    assert _labels(keep) == [1, 1, 3, 3] and keep.converged[()]
    assert sorted((i, round(x, 6)) for i, x, _y, _n in keep.final[()]) == [(1, 0.5), (2, 5.0), (3, 9.5)]
    keep.release()
    stop = kmeans_random_start(df, 3, init_col="init", on_empty="stop")
    assert stop.passes[()] == 1 and not stop.converged[()]
    stop.release()


def test_empty_from_start(spark):
    df = _line(spark, [0, 2, 10, 12], [1, 2, 1, 2])
    keep = kmeans_random_start(df, 3, init_col="init", on_empty="keep")
    assert _labels(keep) == [1, 1, 2, 2]
    keep.release()
    stop = kmeans_random_start(df, 3, init_col="init", on_empty="stop")
    assert _labels(stop) == [1, 2, 1, 2] and stop.passes[()] == 0 and not stop.converged[()]
    stop.release()
    centres = spark.createDataFrame([(1, 6.0, 0.0), (2, 6.0, 0.0), (3, None, None)],
                                    "clust_id int, clust_x_val double, clust_y_val double")
    assert [r.clust_id for r in km.empty_clusters(centres).collect()] == [3]


def test_tie_goes_to_lowest_id(spark):
    pts = _line(spark, [1]).drop("init")
    centres = spark.createDataFrame([(2, 2.0, 0.0), (1, 0.0, 0.0)], "clust_id int, clust_x_val double, clust_y_val double")
    assert km.assign_nearest(pts, centres).first().clust_id == 1
    lab = pts.withColumn("c", km.nearest_centre(F.col("x_val"), F.col("y_val"), [(2, 2.0, 0.0), (1, 0.0, 0.0)])["clust_id"])
    assert lab.first().c == 1


def test_integer_input_average(spark):
    df = spark.createDataFrame([(1, 1, 0, 1), (2, 2, 0, 1)], "id long, x int, y int, init int")
    run = kmeans(df, "id", "x", "y", 1, init_col="init")
    assert run.final[()][0][1] == 1.5
    run.release()


def test_limits_of_k(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "id long, x double, y double")
    run = kmeans(df, "id", "x", "y", 1)
    assert set(_labels(run)) == {1}
    run.release()
    with pytest.raises(ValueError):
        kmeans(df, "id", "x", "y", 0)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "id long, x double, y double")
    run = kmeans(df, "id", "x", "y", 3)
    assert run.labeled().count() == 0
    run.release()


def test_moved_centres(spark):
    old = spark.createDataFrame([(1, 5.0, 0.0), (2, 7.0, 0.0)], "clust_id int, clust_x_val double, clust_y_val double")
    new = spark.createDataFrame([(1, 5.0, 0.0), (2, 11.0, 0.0)], "clust_id int, clust_x_val double, clust_y_val double")
    rows = km.moved_centers(old, new).collect()
    assert len(rows) == 2 and {r.clust_id for r in rows} == {2}
    assert km.moved_centers(old, old).count() == 0


def _numpy_lloyd(x, y, c, max_iter=300):
    pts = np.stack([x, y], axis=1)
    c = np.array(c, dtype=float)
    prev = None
    for p in range(1, max_iter + 1):
        d = np.sqrt(((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
        lab = d.argmin(axis=1)
        for j in range(len(c)):
            if (lab == j).any():
                c[j] = pts[lab == j].mean(axis=0)
        if prev is not None and (lab == prev).all():
            return lab, c, p
        prev = lab
    return lab, c, max_iter


def test_against_numpy_and_fixed_point(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(10, 3, 300), rng.normal(40, 5, 200), rng.uniform(0, 60, 50)])
    y = np.concatenate([rng.normal(10, 3, 300), rng.normal(30, 4, 200), rng.uniform(0, 60, 50)])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "pk_col long, x_val double, y_val double")
    start = [(1, 5.0, 5.0), (2, 30.0, 30.0), (3, 50.0, 50.0)]
    run = km.run_kmeans(df, start_centres={(): start})
    lab = np.array([r.clust_id for r in run.labeled().orderBy("pk_col").collect()]) - 1
    ref, c, passes = _numpy_lloyd(x, y, [s[1:] for s in start])
    assert (lab == ref).all() and run.passes[()] == passes
    final = np.array([[fx, fy] for _i, fx, fy, _n in sorted(run.final[()])])
    assert np.allclose(final, c)
    d = np.sqrt(((np.stack([x, y], 1)[:, None, :] - final[None]) ** 2).sum(2))
    assert (d.argmin(1) == lab).all()
    run.release()


def test_labels_do_not_depend_on_partitioning(spark, sf01):
    from pointclust.plans.inputs import usable_points

    pts = usable_points(spark, sf01)
    a = kmeans_random_start(pts.repartition(3), 3, 11)
    b = kmeans_random_start(pts.repartition(17), 3, 11)
    la = a.labeled().select("pk_col", F.col("clust_id").alias("a"))
    lb = b.labeled().select("pk_col", F.col("clust_id").alias("b"))
    assert la.join(lb, "pk_col").where("a != b").count() == 0
    a.release()
    b.release()


def test_grouped_run_equals_separate_runs(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), "A" if i % 3 else "B", float(v), float(w))
            for i, (v, w) in enumerate(zip(rng.uniform(0, 100, 600), rng.uniform(0, 100, 600)))]
    df = spark.createDataFrame(rows, "pk_col long, g string, x_val double, y_val double")
    grouped = km.run_kmeans(df, group_cols=["g"], start_label=hashed_label(F.col("pk_col"), 4, 3),
                            k={("A",): 4, ("B",): 4})
    glab = {r.pk_col: r.clust_id for r in grouped.labeled().collect()}
    for g in ("A", "B"):
        one = kmeans_random_start(df.where(F.col("g") == g).drop("g"), 4, 3)
        assert all(glab[r.pk_col] == r.clust_id for r in one.labeled().collect())
        assert one.passes[()] == grouped.passes[(g,)]
        one.release()
    grouped.release()


def test_large_k_uses_array_path(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in
                                enumerate(zip(rng.uniform(0, 100, 2000), rng.uniform(0, 100, 2000)))],
                               "pk_col long, x_val double, y_val double")
    start = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(0, 100, 70), rng.uniform(0, 100, 70)))]
    run = km.run_kmeans(df, start_centres={(): start}, max_iter=5)
    lab = np.array([r.clust_id for r in run.labeled().orderBy("pk_col").collect()])
    assert len(lab) == 2000 and lab.min() >= 1 and lab.max() <= 70
    run.release()


def test_resume_after_stop_matches_uninterrupted(spark, sf01, scratch):
    from pointclust.plans.clustering import resume_kmeans_after_stop

    with pytest.raises(km.RunStopped):
        resume_kmeans_after_stop(spark, sf01, state_dir=f"{scratch}/state", out_dir=f"{scratch}/labels",
                                 stop_after=3)
    resumed = resume_kmeans_after_stop(spark, sf01, state_dir=f"{scratch}/state", out_dir=f"{scratch}/labels")
    whole = resume_kmeans_after_stop(spark, sf01)
    a = resumed.select("pk_col", F.col("clust_id").alias("a"))
    b = whole.select("pk_col", F.col("clust_id").alias("b"))
    assert a.count() == b.count() == a.join(b, "pk_col").where("a = b").count()


def test_a_run_goes_on_until_no_label_changes(spark):
    # Centres that start together at one end of a long, even row of points move apart slowly.
    points = spark.range(0, 3000, 1, 1).select(F.col("id").alias("pk_col"), F.col("id").cast("double").alias("x_val"), F.lit(0.0).alias("y_val"))
    start = [(i, float(i), 0.0) for i in range(1, 16)]
    free = km.run_kmeans(points, start_centres={(): start}, max_iter=None)
    capped = km.run_kmeans(points, start_centres={(): start}, max_iter=5)
    assert free.converged[()] and free.passes[()] > 300 and not capped.converged[()]


def test_one_scan_covers_many_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x, y = rng.uniform(0, 100, (2, 6_000))
    pts = spark.createDataFrame([(i, "ab"[i % 3 == 0], float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "pk_col long, part string, x_val double, y_val double")
    start = [(1, 0.0, 0.0), (2, 5.0, 0.0), (3, 0.0, 5.0), (4, 5.0, 5.0)]
    scans, scan = [], km._scanned_passes
    monkeypatch.setattr(km, "_scanned_passes", lambda *a: scans.append(1) or scan(*a))
    run = km.run_kmeans(pts, group_cols=["part"], start_centres={("a",): start, ("b",): start})
    got = {r.pk_col: r.clust_id for r in run.labeled().collect()}
    run.release()
    for part in "ab":
        own = np.flatnonzero((np.arange(len(x)) % 3 == 0) == (part == "b"))
        centres, before, passes = np.array([c[1:] for c in start]), None, 0
        while True:
            at = np.hypot(x[own, None] - centres[:, 0], y[own, None] - centres[:, 1]).argmin(axis=1)
            passes += 1
            if before is not None and (at == before).all():
                break
            before, centres = at, np.array([(x[own][at == i].mean(), y[own][at == i].mean()) for i in range(4)])
        assert run.passes[(part,)] == passes and run.converged[(part,)]
        assert [got[i] for i in own] == (at + 1).tolist()
    assert len(scans) < max(run.passes.values()) / 2


def test_points_of_many_small_keys_are_scanned_in_large_pieces():
    few = np.arange(20.0)
    packed = pa.RecordBatch.from_pydict({"key": [f"site {i}" for i in range(1_999)] + [None], "x": [few.tobytes()] * 2_000, "y": [(-few).tobytes()] * 2_000})
    found = list(km._pieces(iter([packed, packed]), every=True))
    whole = [(x, y) for key, x, y in found if key is None]
    assert len(found) - len(whole) == 2 * 1_999 and len(whole) <= 1 + 80_000 // km._SLICE_ROWS
    assert all((np.concatenate(v) == np.tile(s * few, 4_000)).all() for v, s in zip(zip(*whole), (1, -1)))
