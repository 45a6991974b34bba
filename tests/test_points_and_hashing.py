import math

import pytest
from pyspark.sql import functions as F

from pointclust.functions.hashing import hashed_label, unit_hash
from pointclust.operators.points import DuplicateKeyError, prepare_points, random_partition, validate_keys
from pointclust.sources.samples import sample_dataset


def test_unit_hash_values(spark):
    rows = spark.range(1, 4).select(unit_hash(42, F.col("id")).alias("u"),
                                    hashed_label(F.col("id"), 3, 42).alias("l")).collect()
    assert [round(r.u, 6) for r in rows] == [0.347867, 0.468102, 0.247181]
    assert [r.l for r in rows] == [2, 2, 1]


def test_sample_dataset_points(spark):
    s = sample_dataset(spark, 42)
    assert s.count() == 180
    got = {r.id: (round(r.x_val, 6), round(r.y_val, 6)) for r in s.where("id in (1, 76, 151, 171)").collect()}
    assert got == {1: (26.62789, 22.927191), 76: (89.305105, 14.223673),
                   151: (54.681581, 77.492013), 171: (48.339, 77.268487)}
    bounds = s.groupBy(((F.col("id") - 1) >= 75).cast("int") + ((F.col("id") - 1) >= 150).cast("int")
                       + ((F.col("id") - 1) >= 170).cast("int")).agg(
        F.min("x_val"), F.max("x_val"), F.min("y_val"), F.max("y_val")).collect()
    assert len(bounds) == 4


def test_sample_dataset_scales(spark):
    assert sample_dataset(spark, 7, scale=3).count() == 540


def test_prepare_points_drops_bad_coordinates(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 0.0), (3, float("nan"), 0.0), (4, 4.0, 0.0),
                                (5, float("inf"), 1.0), (6, 1.0, float("-inf"))], "id long, x double, y double")
    assert sorted(r.pk_col for r in prepare_points(df, "id", "x", "y", dedupe="none").collect()) == [1, 4]


def test_prepare_points_casts_integers(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 2, 3)], "id long, x int, y int")
    pts = prepare_points(df, "id", "x", "y", dedupe="none")
    assert dict(pts.dtypes) == {"pk_col": "bigint", "x_val": "double", "y_val": "double"}


@pytest.mark.parametrize("rows", [[(1, 0.0), (1, 1.0)], [(None, 0.0), (2, 1.0)]])
def test_bad_keys_raise(spark, rows):
    df = spark.createDataFrame([(k, x, 0.0) for k, x in rows], "id long, x double, y double")
    with pytest.raises(DuplicateKeyError):
        validate_keys(prepare_points(df, "id", "x", "y", dedupe="exact"))


def test_exact_repeats_count_once(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 0.0), (2, 1.0, 1.0)], "id long, x double, y double")
    pts = prepare_points(df, "id", "x", "y", dedupe="exact")
    validate_keys(pts)
    assert pts.count() == 2


def test_random_labels_uniform_and_stable(spark):
    pts = spark.range(200_000).select(F.col("id").alias("pk_col"))
    lab = random_partition(pts, 4, 9)
    shares = {r.clust_id: r["count"] / 200_000 for r in lab.groupBy("clust_id").count().collect()}
    assert set(shares) == {1, 2, 3, 4}
    assert all(abs(v - 0.25) < 0.01 for v in shares.values())
    again = random_partition(pts.repartition(13).orderBy(F.rand(3)), 4, 9)
    diff = lab.join(again.withColumnRenamed("clust_id", "c2"), "pk_col").where("clust_id != c2").count()
    assert diff == 0
    other_seed = random_partition(pts, 4, 10).withColumnRenamed("clust_id", "c3")
    assert lab.join(other_seed, "pk_col").where("clust_id != c3").count() > 0


def test_k_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        random_partition(spark.range(3).withColumnRenamed("id", "pk_col"), 0, 1)


def test_k_one_labels_everything_one(spark):
    lab = random_partition(spark.range(50).withColumnRenamed("id", "pk_col"), 1, 5)
    assert {r.clust_id for r in lab.collect()} == {1}
    assert not math.isnan(0.0)
