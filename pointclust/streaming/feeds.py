"""Reading the change feed as a stream, and running a streaming job to the end of its input.

Production feeds land as new files in a folder; a file stream picks up each new file once and
records it in the checkpoint, so a restarted job neither skips nor repeats input. Jobs here run
with ``availableNow``: process everything that has arrived, commit, stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from pointclust.sources.tables import POINT_CHANGES


def read_feed(spark: SparkSession, folder: str, name: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a folder with a fixed schema.

    The table is a file ``<name>.parquet``, a folder of part files of that name, or several of either
    that start with its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def change_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_feed(spark, folder, "point_changes", POINT_CHANGES, **kw)


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None) -> None:
    """Process all input available now, then stop; progress is kept in the checkpoint."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
