import itertools
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from pointclust.operators.matching import best_matching
from pointclust.plans import clustering, upkeep
from pointclust.plans.changes import merge_point_changes
from pointclust.plans.inputs import table
from pointclust.plans.scoring import silhouette_by_scheme, silhouette_by_site_for_run
from pointclust.sources.sinks import publish_tables, published_tables


def test_matching_equals_the_best_of_all_permutations():
    rng = np.random.default_rng(3)
    for rows, columns in itertools.product(range(1, 6), repeat=2):
        for _ in range(20):
            overlap = rng.integers(0, rng.choice([2, 5, 1000]), (rows, columns))
            found = best_matching(overlap)
            matched = [(r, c) for c, r in enumerate(found) if r is not None]
            size = max(rows, columns)
            square = np.zeros((size, size))
            square[:rows, :columns] = overlap
            best = max(sum(square[r, c] for c, r in enumerate(p)) for p in itertools.permutations(range(size)))
            assert len({r for r, _c in matched}) == len(matched) == min(rows, columns) and sum(overlap[m] for m in matched) == best


def test_equal_runs_move_nobody_and_dated_runs_share_their_points(spark, sf001):
    same = upkeep.kmeans_point_moves(spark, sf001, seeds=(5, 5))
    assert same.count() > 0 and same.where("moved or clust_a != clust_b").isEmpty()
    until = datetime(2025, 9, 1)
    dated = upkeep.kmeans_point_moves(spark, sf001, k=4, seeds=(5, 6), loaded_before=(until, None)).collect()
    loaded = table(spark, sf001, "survey_points").where(F.col("loaded_at") < F.lit(until)).select("point_id").distinct()
    assert 0 < len(dated) <= loaded.count()
    counts = np.zeros((4, 4), dtype=int)
    for r in dated:
        counts[r.clust_a - 1, r.clust_b - 1] += 1
        assert r.moved == (r.matched_clust != r.clust_a)
    assert sum(not r.moved for r in dated) == max(sum(counts[a, b] for b, a in enumerate(p)) for p in itertools.permutations(range(4)))


def test_monthly_refresh_follows_the_points_and_repeats_itself(spark, sf001, scratch):
    report = upkeep.monthly_cluster_refresh(spark, sf001, out_dir=scratch).orderBy("month", "clust_id").collect()
    stored = spark.read.parquet(f"{published_tables(spark, scratch)}/labels.parquet")
    usable = clustering.usable_points(spark, sf001)
    last = [r for r in report if r.month == report[-1].month]
    assert sum(r.n_points for r in last) == stored.count() == usable.count()
    means = {r.clust_id: (r.x, r.y) for r in stored.groupBy("clust_id").agg(F.avg("x_val").alias("x"), F.avg("y_val").alias("y")).collect()}
    for r in last:
        assert means[r.clust_id] == pytest.approx((r.clust_x_val, r.clust_y_val))
    assert all(r.n_moved == 0 for r in report if r.month == report[0].month) and all(r.n_moved <= r.n_points for r in report)
    again = upkeep.monthly_cluster_refresh(spark, sf001, out_dir=scratch).orderBy("month", "clust_id").collect()
    assert [(r.month, r.clust_id, r.n_points, r.n_moved) for r in again] == [(r.month, r.clust_id, r.n_points, r.n_moved) for r in report]
    second = spark.read.parquet(f"{published_tables(spark, scratch)}/labels.parquet")
    assert second.count() == stored.count() and second.exceptAll(stored).isEmpty()


def test_a_stopped_version_leaves_the_last_one_in_force(spark, scratch):
    assert published_tables(spark, scratch) is None
    first = publish_tables(spark, scratch, {"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(Exception):  # the second table cannot be written
        publish_tables(spark, scratch, {"a": spark.range(9), "b": spark.range(1).select(F.raise_error(F.lit("stop")).alias("x"))})
    assert published_tables(spark, scratch) == first and spark.read.parquet(f"{first}/a.parquet").count() == 3


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_erasing_again_removes_nothing(spark, data_root, scratch, name):
    first = {r.table_name: r for r in upkeep.erase_deleted_people(spark, f"{data_root}/{name}", scratch).collect()}
    assert first["survey_points"].n_removed > 0 and first["point_changes"].n_removed > 0
    again = upkeep.erase_deleted_people(spark, published_tables(spark, scratch)).collect()
    assert {(r.table_name, r.n_removed, r.n_kept) for r in again} == {(n, 0, r.n_kept) for n, r in first.items()}


def test_report_describes_the_current_points(spark, sf001, scratch):
    for _ in range(2):
        report = upkeep.changes_to_report(spark, sf001, out_dir=scratch).collect()
    place = published_tables(spark, scratch)
    labels = spark.read.parquet(f"{place}/labelled_points.parquet")
    current = merge_point_changes(spark, sf001).where("x_val is not null and y_val is not null and abs(x_val) < 1e300 and abs(y_val) < 1e300")
    assert sum(r.n_points for r in report) == labels.count() == current.count()
    series = spark.read.parquet(f"{place}/clustered_series.parquet")
    assert {(r.clust_id, r.n_markers) for r in report} == {tuple(r) for r in series.groupBy("clust_id").count().collect()}
    assert spark.read.parquet(f"{place}/unclustered_series.parquet").count() == labels.select("x_val").distinct().count()
    assert all(-1 <= r.silhouette <= 1 and r.legend == {1: "Teachers", 2: "Girls", 3: "Boys"}[r.clust_id] for r in report)


def test_site_scores_average_to_the_labelling_s_score(spark, sf001):
    sites = silhouette_by_site_for_run(spark, sf001).groupBy("scheme").agg((F.sum(F.col("silhouette") * F.col("n_points")) / F.sum("n_points")).alias("s"))
    whole = {r.scheme: r.silhouette for r in silhouette_by_scheme(spark, sf001).collect()}
    assert {r.scheme: pytest.approx(r.s) for r in sites.collect()} == whole


def test_a_name_in_use_is_refused_whatever_its_case(spark, sf001, scratch):
    rows = clustering.cluster_table_outcome(spark, sf001, scratch, calls=[("a", 2), ("A", 3), ("b", 3)]).collect()
    assert [(r.call_no, r.target_name, r.written, r.message, r.n_clusters) for r in rows] == [
        (1, "a", True, None, 2), (2, "A", False, "A already exists", 2), (3, "b", True, None, 3)]
    assert len({r.n_points for r in rows}) == 1


def test_customers_are_placed_by_what_they_spent_in_two_years(spark, sf001, scratch):
    for name in ("customer", "orders", "lineitem"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.union(rows.limit(50)) if name == "lineitem" else rows).write.parquet(f"{scratch}/{name}.parquet")
    latest = "(select max(o_orderdate) from orders)"
    con = duck(sf001)
    want = con.execute(f"""with s as (select o_custkey, o_orderdate > {latest} - interval 365 days as this_year, l_extendedprice * (1 - l_discount) as v
                                      from (select distinct * from lineitem) join orders on l_orderkey = o_orderkey where o_orderdate > {latest} - interval 730 days)
                           select c_custkey, coalesce(sum(v) filter (where this_year), 0), coalesce(sum(v) filter (where not this_year), 0)
                           from customer left join s on c_custkey = o_custkey group by 1""").fetchall()
    got = {r.pk_col: r for r in clustering.segment_customers_by_spend(spark, scratch).collect()}
    assert len(got) == len(want) and any(x > 0 for _c, x, _y in want)
    assert all((got[c].x_val, got[c].y_val) == (pytest.approx(float(x)), pytest.approx(float(y))) for c, x, y in want)
    centres = {k: np.mean([(r.x_val, r.y_val) for r in got.values() if r.clust_id == k], axis=0) for k in {r.clust_id for r in got.values()}}
    assert all(min(centres, key=lambda k: (np.hypot(*(centres[k] - (r.x_val, r.y_val))), k)) == r.clust_id for r in got.values())
