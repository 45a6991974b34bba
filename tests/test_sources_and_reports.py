import pytest
from pyspark.sql import functions as F

from pointclust.operators.report import label_clusters, scatter_clustered, scatter_unclustered
from pointclust.sources.sinks import table_exists, write_if_absent
from pointclust.sources.tables import SURVEY_POINTS, SchemaMismatchError, read_declared


def test_declared_schema_mismatch_fails(spark, scratch):
    bad = spark.createDataFrame([(1, "A", "Boy", 1.0)], "point_id long, site_code string, person_role string, x_val double")
    bad.write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, f"{scratch}/bad", SURVEY_POINTS)


def test_one_file_with_another_type_fails(spark, sf001, scratch):
    points = spark.read.parquet(f"{sf001}/survey_points.parquet")
    points.write.parquet(f"{scratch}/points")
    assert read_declared(spark, f"{scratch}/points", SURVEY_POINTS).count() == points.count()
    points.limit(1).withColumn("point_id", F.lit(1)).write.mode("append").parquet(f"{scratch}/points")
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, f"{scratch}/points", SURVEY_POINTS)


def test_write_if_absent_never_overwrites(spark, scratch):
    target = f"{scratch}/points"
    first = spark.range(3).select(F.col("id").alias("pk_col"))
    assert not table_exists(spark, target)
    assert write_if_absent(first, target) is True
    assert write_if_absent(spark.range(10).select(F.col("id").alias("pk_col")), target) is False
    assert spark.read.parquet(target).count() == 3


def test_legends_and_shared_x(spark):
    lab = spark.createDataFrame([(1, 5.0, 9.0, 1), (2, 5.0, 3.0, 1), (3, 5.0, 7.0, 2)],
                                "pk_col long, x_val double, y_val double, clust_id int")
    ser = scatter_clustered(lab).collect()
    assert [(r.clust_id, r.legend, r.y_val) for r in ser] == [(1, "Teachers", 9.0), (2, "Girls", 7.0)]
    one = scatter_unclustered(lab).collect()
    assert [(r.legend, r.y_val) for r in one] == [("People", 9.0)]
    ids = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 4)], "clust_id int")
    assert [r.legend for r in label_clusters(ids).orderBy("clust_id").collect()] == \
        ["Teachers", "Teachers", "Girls", "Boys", "Boys"]
    named = label_clusters(ids, names=["Staff", None]).orderBy("clust_id").collect()
    assert [r.legend for r in named] == ["Teachers", "Staff", "Girls", "Boys", "Boys"]
