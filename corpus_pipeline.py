"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, credentials are masked, sources are mixed to their
target weights, and what is left is packed into token sequences. Each stage reads what the one
before it has stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.llm import jobs, near_duplicates, packing, secret_scan, source_mix, toxicity
from pointclust.llm.tables import documents
from pointclust.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    model = toxicity.train_toxicity(jobs.labelled_documents(spark, sf_dir))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts masked and their lengths counted anew."""
    masked = secret_scan.with_secrets(docs, jobs.secret_model(docs), into="_secrets", masked="_masked")
    return masked.withColumn("text", F.col("_masked")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; a repeated document is a repeated row."""
    return source_mix.take_copies(source_mix.mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their tokens and their places in the training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents in ``sf_dir``; every stage's rows are stored and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
