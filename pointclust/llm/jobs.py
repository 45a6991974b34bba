"""Whole-table jobs: each reads a folder of tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointclust.llm import (language, line_cleaning, near_duplicates, packing, repeated_lines, secret_scan, source_mix, toxicity,
                            url_rules, vector_codes)
from pointclust.llm.tables import documents, kept_for_training
from pointclust.sources.tables import read_shared

#: (verdict, domain, path start) rules that hold for a domain and its subdomains.
LISTED_DOMAINS = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder))


def secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    return secret_scan.train_secret_model(secret_scan.labelled_tokens(docs))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and how many of each written form."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_model(docs)).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written(F.col("secrets")).alias("spans"),
                        count(3).alias("n_random"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = url_rules.domain_rules(LISTED_DOMAINS) + url_rules.word_rules()
    pages = read_shared(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    model = language.train_languages(docs.where(kept_for_training(F.col("doc_id"))))
    return docs.select("doc_id", (~kept_for_training(F.col("doc_id"))).alias("held_out"),
                       language.predicted_language(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which part of each document lies where in the packed sequences, with a checksum of its tokens."""
    packed = packing.pack_documents(documents(spark, folder), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is worth keeping."""
    judged = line_cleaning.judge_quality(documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    mixed = source_mix.mix_decisions(documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text, toxic) of the labelled documents that may be learnt from."""
    labels = read_shared(spark, folder, "labels").select("doc_id", "toxic")
    docs = documents(spark, folder).select("doc_id", "text")
    usable = kept_for_training(F.col("doc_id"))
    return docs.where(usable).join(labels.where(usable & F.col("toxic").isNotNull()), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    model = toxicity.train_toxicity(labelled_documents(spark, folder))
    scored = documents(spark, folder).select("doc_id", (~kept_for_training(F.col("doc_id"))).alias("held_out"),
                                             toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses because an earlier document has them too, and a digest of the rest."""
    docs = documents(spark, folder).select("doc_id", "text", F.size(repeated_lines.lines_of(F.col("text"))).cast("long").alias("n_lines"))
    return repeated_lines.without_repeated_lines(docs).select(
        "doc_id", "n_lines", F.col("dropped_lines").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's four-byte code, what it loses, and what all embeddings with its label lose."""
    codes, books = vector_codes.compress_vectors(read_shared(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
