"""Reading the tables that the text jobs work on, and cutting lineage between their steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.session import fresh_folder
from pointclust.sources.tables import read_shared

#: White space that separates words: space and the control characters from tab to carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"
GAP_CHARACTERS = " \t\n\u000b\f\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_shared(spark, folder, "documents")


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as a table written under the cluster's shared checkpoint folder.

    A lost executor then costs no recomputation of earlier steps, and later steps plan from the
    table's real size and read only the columns they need.
    """
    folder = fresh_folder(df.sparkSession, "steps")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARACTERS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WORD_GAP, -1))).cast("long")


def kept_for_training(doc_id: Column) -> Column:
    """Whether a document may be learnt from; the other fifth is held out to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0
