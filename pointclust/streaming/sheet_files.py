"""Importing sheet files as they land in a drop folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.functions.schemas import ddl
from pointclust.operators.joins import broadcast_if_small
from pointclust.sources.sheets import accepted_sheet_points, classify_sheet_rows, rejected_sheet_rows
from pointclust.sources.sinks import path_exists
from pointclust.sources.tables import SHEET_ROWS
from pointclust.sources.text_files import text_reader_options, with_empty_texts
from pointclust.streaming.feeds import run_available

POINTS = ddl("sheet_row_id long, point_id long, site_code string, person_role string, x_val double, y_val double, batch string")
REJECTS = ddl("sheet_row_id long, workbook string, sheet_name string, row_no int, reason string, batch string")
FILES = ddl("workbook string, sheet_name string, n_rows long, n_accepted long, n_rejected long, batch string")
IMPORTED = ddl("batch_id long, batch string")


def _imported(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, batch) of every micro-batch that was stored completely."""
    done = f"{root}/imported"
    return spark.read.schema(IMPORTED).parquet(done) if path_exists(spark, done) else spark.createDataFrame([], IMPORTED)


def read_imported(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The imported ``points``, the ``rejects`` with their reasons or the counts of ``files``."""
    schema = {"points": POINTS, "rejects": REJECTS, "files": FILES}[name]
    place = f"{root}/{name}"
    rows = spark.read.schema(schema).parquet(place) if path_exists(spark, place) else spark.createDataFrame([], schema)
    return rows.join(broadcast_if_small(_imported(spark, root).select("batch")), "batch", "left_semi").drop("batch")


def import_sheet_files(spark: SparkSession, drop_folder: str, sites: DataFrame, root: str, files_at_once: int = 1000) -> DataFrame:
    """Import every file that has landed since the last call, each once; (workbook, sheet_name, n_rows, n_accepted, n_rejected).

    Files have the columns of sheet rows and may lie in subfolders. Spark's checkpoint under ``root`` knows which were
    read. A micro-batch stores accepted rows, rejected rows and counts, and is then recorded in one row; readers
    take recorded batches only. One that stopped halfway is stored anew and one that was recorded is
    skipped, so a restart neither loses nor repeats a file.
    """
    options, empty = text_reader_options()
    landed = (spark.readStream.schema(SHEET_ROWS).options(**options).option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", files_at_once).csv(drop_folder))

    def store(batch: DataFrame, batch_id: int) -> None:
        if not _imported(spark, root).where(F.col("batch_id") == batch_id).isEmpty():
            return
        name = uuid.uuid4().hex
        rows = with_empty_texts(batch, empty).persist()
        try:
            judged = classify_sheet_rows(rows, sites).persist()
            kept, failed = accepted_sheet_points(judged), rejected_sheet_rows(judged)
            fate = judged.groupBy("workbook", "sheet_name").agg(F.count_if(F.col("reason").isNull()).alias("n_accepted"), F.count("reason").alias("n_rejected"))
            sizes = rows.groupBy(F.col("workbook").alias("_w"), F.col("sheet_name").alias("_s")).agg(F.count("*").alias("n_rows"))
            same = F.col("_w").eqNullSafe(F.col("workbook")) & F.col("_s").eqNullSafe(F.col("sheet_name"))
            counts = sizes.join(fate, same, "left").select(F.col("_w").alias("workbook"), F.col("_s").alias("sheet_name"), "n_rows", *[
                F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_accepted", "n_rejected")])
            for table, result in {"points": kept, "rejects": failed, "files": counts}.items():
                result.withColumn("batch", F.lit(name)).write.mode("append").partitionBy("batch").parquet(f"{root}/{table}")
            judged.unpersist()
        finally:
            rows.unpersist()
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(name).alias("batch")).write.mode("append").parquet(f"{root}/imported")

    run_available(landed.writeStream.foreachBatch(store), f"{root}/checkpoint")
    return read_imported(spark, root, "files").groupBy("workbook", "sheet_name").agg(*[
        F.sum(c).alias(c) for c in ("n_rows", "n_accepted", "n_rejected")])
