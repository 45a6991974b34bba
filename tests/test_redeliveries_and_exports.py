"""What jobs return for changes that are delivered twice with other values, repeated exports and odd files, written out row by row."""

from datetime import datetime

import pytest

from pointclust.plans import charts, clustering
from pointclust.plans.changes import merge_point_changes, point_version_history
from pointclust.sources.tables import POINT_CHANGES, SEGMENT_LABELS, START_CENTRES, SURVEY_POINTS, SchemaMismatchError, read_survey_points
from pointclust.streaming import jobs as streams


def at(day, hour=0):
    return datetime(2025, 3, day, hour)


# Change 1 first says (1, 1) on day 2 and is delivered again, later, with a newer time and no y; change 2 came in between.
FIRST = (1, 1, 7, "A", "Upsert", 1.0, 1.0, "Boy", at(2), at(2, 1))
AGAIN = (9, 1, 7, "B", "delete", 9.0, None, "Girl", at(9), at(9, 5))
NEWER = (2, 2, 7, "A", "upsert", 9.0, 9.0, "Boy", at(3), at(4))
# Change 3 is first delivered without a coordinate, then with both.
BLANK = (3, 3, 8, " b\t", "upsert", None, 0.0, None, at(5), at(5))
FILLED = (4, 3, 8, "b", "upsert", 9.0, 0.0, None, at(5), at(6))


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([(7, "A", "Boy", 0.0, 0.0, at(1), at(1), None)] * 2, SURVEY_POINTS).write.parquet(f"{scratch}/survey_points.parquet")
    spark.createDataFrame([(1, "two", None, 1, 0.0, 0.0), (2, "two", None, 2, 10.0, 10.0)], START_CENTRES).write.parquet(
        f"{scratch}/start_centres.parquet")
    return scratch


def deliver(spark, folder, number, *changes):
    spark.createDataFrame(list(changes), POINT_CHANGES).coalesce(1).write.parquet(f"{folder}/point_changes{number}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_first_delivery_decides_in_batch_jobs(spark, tables):
    deliver(spark, tables, "", AGAIN, FILLED, NEWER, BLANK, FIRST)
    assert rows(merge_point_changes(spark, tables)) == [(7, "A", "Boy", 9.0, 9.0, at(3)), (8, " b\t", None, None, 0.0, at(5))]
    assert [(r.version, r.x_val, r.is_deleted) for r in point_version_history(spark, tables).where("point_id = 7").orderBy("version").collect()] == [
        (0, 0.0, False), (1, 1.0, False), (2, 9.0, False)]


@pytest.mark.parametrize("arrivals", [[[AGAIN, FILLED], [NEWER], [BLANK, FIRST]], [[FIRST, BLANK], [NEWER, FILLED, AGAIN]], [[FILLED, FIRST, AGAIN, BLANK, NEWER]]])
def test_streams_do_not_depend_on_the_order_of_reading(spark, tables, arrivals):
    for number, changes in enumerate(arrivals):
        deliver(spark, tables, f"_{number}", *changes)
        current = streams.stream_current_points(spark, tables, f"{tables}/current")
        late = streams.stream_late_changes(spark, tables, 2.0, f"{tables}/late")
        placed = streams.stream_assign_new_points(spark, tables, "two", f"{tables}/placed")
        sizes = streams.stream_cluster_sizes(spark, tables, "two", f"{tables}/sizes")
    assert rows(current) == [(7, "A", "Boy", 9.0, 9.0, at(3)), (8, " b\t", None, None, 0.0, at(5))]
    assert rows(late) == [(2, 7, "A", at(3), at(4), 86400.0)]
    assert rows(placed) == [(1, 7, 1, 2 ** 0.5), (2, 7, 2, 2 ** 0.5)]
    assert rows(sizes) == [(1, 0), (2, 1)]


def test_events_that_share_an_id_are_points_of_their_own(spark, scratch):
    events = [(1, 0.0, 0), (1, 0.0, 0), (1, 10.0, 10), (2, 0.0, 1), (3, 10.0, 11), (4, None, 1), (5, float("nan"), 1)]
    spark.createDataFrame(events, "event_id long, value double, user_id long").write.parquet(f"{scratch}/events.parquet")
    got = {r[:3]: r.clust_id for r in map(lambda r: r, clustering.kmeans_events_value_user(spark, scratch, k=2, seed=1).collect())}
    assert sorted(got) == [(1, 0.0, 0.0), (1, 10.0, 10.0), (2, 0.0, 1.0), (3, 10.0, 11.0)]


def test_second_export_replaces_the_first(spark, tables):
    labels = [(1, "s", 7, 1, at(1))]
    spark.createDataFrame(labels, SEGMENT_LABELS).write.parquet(f"{tables}/segment_labels.parquet")
    for _ in range(2):
        assert rows(charts.export_labelled_points(spark, tables, "s", f"{tables}/out")) == [("A", 1)]
        assert rows(spark.read.parquet(f"{tables}/out/s").select("pk_col", "clust_id", "site_code")) == [(7, 1, "A")]
    assert rows(charts.export_labelled_points(spark, tables, "none", f"{tables}/out")) == []


def test_one_file_without_a_column_fails(spark, tables):
    assert read_survey_points(spark, tables).count() == 2
    read_survey_points(spark, tables).drop("remarks").write.mode("append").parquet(f"{tables}/survey_points.parquet")
    with pytest.raises(SchemaMismatchError):
        read_survey_points(spark, tables)
