"""Tables as comma-separated text that reads back exactly.

Files are UTF-8 with a header line. A NULL is an empty cell and an empty text a pair of quotes. Texts with commas,
quotes or line breaks are quoted, a quote inside is doubled, and backslashes mean nothing. Times are written to the
microsecond, and numbers may be NaN, Infinity and -Infinity. As texts may hold line breaks, a file is read
by one task: large tables come as many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointclust.sources.sinks import read_target, write_new

_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TEXT_FORMAT = {
    "header": True, "encoding": "UTF-8", "lineSep": "\n", "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": _TIME, "timestampFormat": _TIME + "XXX",
}
READ_FORMAT = TEXT_FORMAT | {
    "multiLine": True, "mode": "FAILFAST", "enforceSchema": False, "maxCharsPerColumn": -1,
    "nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity",
}


def write_text_files(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write a table as text files to a new folder, one or more for each value of the partition columns."""
    df.write.options(**TEXT_FORMAT).option("emptyValue", '""').partitionBy(*partition_by or []).csv(folder)


def text_reader_options() -> tuple[dict, str]:
    """Options to read such files with, and what an empty text reads as; no cell can hold that by chance."""
    empty = uuid.uuid4().hex
    return READ_FORMAT | {"emptyValue": empty}, empty


def with_empty_texts(rows: DataFrame, empty: str) -> DataFrame:
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == empty, F.lit("")).otherwise(F.col(c)) for c in texts})


def read_text_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Text files under the given column names and types; a value or header that doesn't fit fails the job."""
    options, empty = text_reader_options()
    return with_empty_texts(spark.read.schema(schema).options(**options).csv(path), empty)


def import_text_files(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Store text files as a new table, one row for each of theirs, and return it. On an error no table is left to read."""
    write_new(read_text_files(spark, path, schema), target)
    return read_target(spark, target)
