import numpy as np
import pytest

from pointclust.operators.kmeans import RunStopped
from pointclust.plans.changes import merge_point_changes
from pointclust.streaming import jobs as streams


def _fixed_point(rows):
    """Every non-empty cluster's centre is its mean and every row is nearest its own centre."""
    x = np.array([r.x_val for r in rows])
    y = np.array([r.y_val for r in rows])
    lab = np.array([r.clust_id for r in rows])
    ids = sorted(set(lab))
    cs = np.array([[x[lab == i].mean(), y[lab == i].mean()] for i in ids])
    d = np.sqrt((x[:, None] - cs[None, :, 0]) ** 2 + (y[:, None] - cs[None, :, 1]) ** 2)
    best = np.array(ids)[d.argmin(1)]
    return (best == lab).all() or np.allclose(d.min(1), d[np.arange(len(lab)), [ids.index(v) for v in lab]])


def test_stream_restart_neither_loses_nor_repeats(spark, sf01, scratch):
    feed = f"{scratch}/feed"
    changes = spark.read.parquet(f"{sf01}/point_changes.parquet")
    spark.read.parquet(f"{sf01}/survey_points.parquet").write.parquet(f"{feed}/survey_points.parquet")
    half = changes.count() // 2
    pdf = changes.orderBy("delivery_id").toPandas()
    # New feed files land in the folder one at a time, as a sender would deliver them.
    pdf.iloc[:half].to_parquet(f"{feed}/point_changes_part1.parquet", index=False, coerce_timestamps="us")
    out = f"{scratch}/stream"
    streams.stream_current_points(spark, feed, out_dir=out)
    pdf.iloc[half:].to_parquet(f"{feed}/point_changes_part2.parquet", index=False, coerce_timestamps="us")
    streamed = streams.stream_current_points(spark, feed, out_dir=out)
    batch = merge_point_changes(spark, sf01)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_streams_read_a_table_of_part_files(spark, sf01, scratch):
    feed = f"{scratch}/feed"
    spark.read.parquet(f"{sf01}/point_changes.parquet").repartition(3).write.parquet(f"{feed}/point_changes.parquet")
    for name in ("survey_points", "start_centres"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{feed}/{name}.parquet")
    for job in (streams.stream_late_changes, streams.stream_assign_new_points, streams.stream_site_hourly_changes):
        parts, single = job(spark, feed), job(spark, sf01)
        assert single.count() > 0 and parts.exceptAll(single).isEmpty() and single.exceptAll(parts).isEmpty()


def test_merging_again_into_the_same_folder_changes_nothing(spark, sf001, scratch):
    first = merge_point_changes(spark, sf001, out_dir=f"{scratch}/points")
    again = merge_point_changes(spark, sf001, out_dir=f"{scratch}/points")
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()


def test_live_sizes_follow_moved_deleted_and_new_points(spark, scratch):
    at = "timestamp_ntz'2025-01-0{} 00:00:00'"
    change = "{}L delivery_id, {}L change_id, {}L point_id, 'A' site_code, '{}' op, {} x_val, 0D y_val, 'Boy' person_role, " + \
        at + " changed_at, " + at + " arrived_at"
    rows = lambda *changes: spark.sql(" union all ".join("select " + change.format(*c) for c in changes))
    spark.sql(" union all ".join(
        f"select {i}L point_id, 'A' site_code, 'Boy' person_role, {x} x_val, 0D y_val, {at.format(1)} recorded_at, "
        f"{at.format(1)} loaded_at, '' remarks" for i, x in [(1, "0D"), (2, "0D"), (3, "9D"), (3, "9D")])
    ).write.parquet(f"{scratch}/survey_points.parquet")
    spark.sql("select i centre_id, 'two' set_name, 'A' site_code, int(i) clust_id, double(10 * i - 10) clust_x_val, 0D clust_y_val "
              "from (select explode(array(1L, 2L)) i)").write.parquet(f"{scratch}/start_centres.parquet")
    sizes = lambda: {r.clust_id: r.n for r in streams.stream_cluster_sizes(spark, scratch, "two", f"{scratch}/out").collect()}
    rows((1, 1, 1, "upsert", "9D", 3, 3), (2, 2, 4, "upsert", "1D", 3, 3)).write.parquet(f"{scratch}/point_changes_1.parquet")
    assert sizes() == {1: 2, 2: 2}
    # A late change of point 1 loses to its newer one; point 3 goes; the change of point 4 comes again.
    rows((3, 0, 1, "upsert", "0D", 2, 4), (4, 3, 3, "Delete", "null", 4, 4), (5, 2, 4, "upsert", "1D", 3, 4)
         ).write.parquet(f"{scratch}/point_changes_2.parquet")
    assert sizes() == {1: 2, 2: 1}
    assert sizes() == {1: 2, 2: 1}
