"""Table readers.

A folder of tables holds one Parquet dataset per table, ``<folder>/<name>.parquet``. The project's
own tables have declared schemas; reading them checks the file schema against the declaration
and fails instead of silently coercing or filling missing columns with NULLs.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The id that Spark gives to all files of one write.
WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class SchemaMismatchError(ValueError):
    """The stored columns or types differ from the declared schema."""


SURVEY_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("person_role", T.StringType()),
    T.StructField("x_val", T.DoubleType()),
    T.StructField("y_val", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("remarks", T.StringType()),
])

SEGMENT_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("clust_id", T.IntegerType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])

POINT_CHANGES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("x_val", T.DoubleType()),
    T.StructField("y_val", T.DoubleType()),
    T.StructField("person_role", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("sheet_row_id", T.LongType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("id_cell", T.StringType()),
    T.StructField("site_cell", T.StringType()),
    T.StructField("x_cell", T.StringType()),
    T.StructField("y_cell", T.StringType()),
    T.StructField("role_cell", T.StringType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("random_state", T.LongType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("requested_by", T.StringType()),
])

START_CENTRES = T.StructType([
    T.StructField("centre_id", T.LongType()),
    T.StructField("set_name", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("clust_id", T.IntegerType()),
    T.StructField("clust_x_val", T.DoubleType()),
    T.StructField("clust_y_val", T.DoubleType()),
])

SITES = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("default_k", T.IntegerType()),
    T.StructField("x_label", T.StringType()),
    T.StructField("y_label", T.StringType()),
    T.StructField("legend_names", T.ArrayType(T.StringType())),
])

DECLARED = {
    "survey_points": SURVEY_POINTS,
    "segment_labels": SEGMENT_LABELS,
    "point_changes": POINT_CHANGES,
    "sheet_rows": SHEET_ROWS,
    "run_requests": RUN_REQUESTS,
    "start_centres": START_CENTRES,
    "sites": SITES,
}


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table or view by name, or a Parquet dataset by path."""
    if "/" in source or ":" in source:
        return spark.read.parquet(source)
    return spark.table(source)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; raise SchemaMismatchError if a file has other columns or types.

    Spark reads a column that a file lacks as NULL, so files are looked at one by one. Files of one write carry its id
    in their names and have the same columns; one of them is enough.
    """
    table = spark.read.schema(schema).parquet(path)
    one_of_each_write = {(WRITE_ID.search(f.rsplit("/", 1)[-1]) or [f])[0]: f for f in table.inputFiles()}

    def check(file: str) -> None:
        stored = spark.read.parquet(unquote(file)).schema
        if _shape(stored) != _shape(schema):
            raise SchemaMismatchError(f"{file}: stored columns {_shape(stored)} differ from declared {_shape(schema)}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(check, one_of_each_write.values()))
    return table


def read_project_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_declared(spark, table_location(folder, name), DECLARED[name])


def read_survey_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey_points row, repeats included, with the declared schema."""
    return read_project_table(spark, folder, "survey_points")


def read_shared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the shared benchmark tables (customer, orders, ...) as stored."""
    return spark.read.parquet(table_location(folder, name))
