"""Dropping lines that an earlier document already has.

A line's key is the line without white space at its ends and with A-Z in lower case. Two Bloom filters tell
which keys may occur in more than one document: the first takes every key's hash, the second those that the
first already holds. Both are cut into segments by hash, so they are filled where Spark has gathered a
segment's hashes, eight bytes a line and once per task for lines that are everywhere. Only lines that the
second filter suspects are then shuffled, as digests, to confirm repeats exactly and find the first document
of each. Texts without a suspected line stay where they are.

The second filter travels with each task and grows with the corpus up to ``max_filter_bytes``. Beyond that it
lets more single lines pass as suspects, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.tables import GAP_CHARACTERS, saved
from pointclust.llm.word_hashes import mix

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Hashes of one segment, and bits of the first and second filter for each.
SEGMENT_HASHES, FIRST_BITS, SECOND_BITS = 1 << 18, 8, 2
#: Hashes that a task holds before it passes them on.
POOL = 1 << 22
PROBES = [np.uint64(0x9E3779B97F4A7C15 * k % (1 << 64)) for k in (1, 3, 5)]


def lines_of(text: Column) -> Column:
    """Lines of a text; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(GAP_CHARACTERS)), CAPITALS, CAPITALS.lower())


def _hashes(text: Column, min_chars: int) -> Column:
    """Hash of each line's key; NULL for keys that are too short to count."""
    keys = F.transform(lines_of(text), line_key)
    return F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k)))


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return np.stack([mix(hashes ^ p) % np.uint64(bits) for p in PROBES]).astype(np.int64)


def second_filter(hashes: list[tuple[np.ndarray, np.ndarray]], first_bits: int, second_bits: int) -> np.ndarray:
    """Bits of the hashes found more than once, from (hashes of one document, hashes of several) per task."""
    first, second = np.zeros(first_bits, dtype=bool), np.zeros(second_bits, dtype=bool)
    for single, several in hashes:
        at = _places(single, first_bits)
        second[_places(single[first[at].all(axis=0)], second_bits)] = True
        second[_places(several, second_bits)] = True
        first[at] = True
        first[_places(several, first_bits)] = True
    return second


@dataclass
class RepeatFilter:
    """One row of packed bits for each segment of hashes."""

    bits: Broadcast

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        table = self.bits.value
        segment = (hashes % np.uint64(len(table))).astype(np.int64)
        at = _places(hashes, table.shape[1] * 8)
        return ((table[segment, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=0)


def repeat_filter(docs: DataFrame, text: str = "text", min_chars: int = 10, max_filter_bytes: int = 128 << 20) -> RepeatFilter:
    """The filter of line keys that more than one row of ``docs`` may hold. It misses none."""
    breaks = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    n_lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    segments = max(1, -(-n_lines // SEGMENT_HASHES))
    first_bits = SEGMENT_HASHES * FIRST_BITS
    second_bytes = max(64, int(min(n_lines * SECOND_BITS / 8, max_filter_bytes)) // segments)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def gathered(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            at = values % np.uint64(segments)
            order = np.argsort(at, kind="stable")
            values, counts, at = values[order], counts[order], at[order].astype(np.int64)
            found, starts = np.unique(at, return_index=True)
            runs = list(zip(np.split(values, starts[1:]), np.split(counts, starts[1:]))) if len(found) else []
            return pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([v[c == 1].tobytes() for v, c in runs], pa.binary()),
                 pa.array([v[c > 1].tobytes() for v, c in runs], pa.binary())], ["segment", "single", "several"])

        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= POOL:
                yield gathered(held)
                held = []
        if held:
            yield gathered(held)

    def build(table: pa.Table) -> pa.Table:
        sides = [[np.frombuffer(v, np.uint64) for v in table[c].to_pylist()] for c in ("single", "several")]
        bits = np.packbits(second_filter(list(zip(*sides)), first_bits, second_bytes * 8))
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    own = F.array_distinct(F.filter(_hashes(F.col(text), min_chars), lambda h: h.isNotNull()))
    rows = (docs.select(own.alias("hashes")).mapInArrow(pooled, "segment long, single binary, several binary")
            .groupBy("segment").applyInArrow(build, "segment long, bits binary"))
    bits = np.zeros((segments, second_bytes), dtype=np.uint8)
    for row in rows.toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return RepeatFilter(docs.sparkSession.sparkContext.broadcast(bits))


def later_repeats(docs: DataFrame, repeats: RepeatFilter, key: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """(key, hashes): lines of each document whose key also stands in a document with a smaller ``key``."""
    suspected = F.arrow_udf(lambda h: pa.array(repeats.holds(h.to_numpy(zero_copy_only=False).view(np.uint64))), "boolean")
    keys = F.array_distinct(F.transform(lines_of(F.col(text)), line_key))
    lines = (docs.where(F.col(key).isNotNull())
             .select(F.col(key).alias("doc"), F.explode(F.filter(keys, lambda k: F.length(k) >= min_chars)).alias("line"))
             .withColumn("hash", F.xxhash64("line")).where(suspected("hash")))
    suspects = saved(lines.select("doc", "hash", F.unhex(F.sha2("line", 256)).alias("digest")))
    held = suspects.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
    firsts = saved(held.where("first < last").drop("last"))
    # At most 10,000 lines can each have more than that share of all suspects; they join without a shuffle.
    often = F.col("n") > suspects.count() / 10_000
    common = F.broadcast(firsts.where(often).select("digest", F.col("first").alias("common_first")))
    placed = suspects.join(common, "digest", "left")
    rare = placed.where("common_first is null").join(firsts.where(~often), "digest").where("doc > first")
    later = placed.where("doc > common_first").select("doc", "hash").union(rare.select("doc", "hash"))
    return later.groupBy("doc").agg(F.collect_set("hash").alias("hashes")).withColumnRenamed("doc", key)


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                           max_filter_bytes: int = 128 << 20) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``key`` also holds, and the number dropped as ``dropped_lines``.

    Keys shorter than ``min_chars`` code points never count. A line repeated only within its document stays.
    Rows that share a ``key`` are one document; rows without one keep all their lines and take none from
    others. NULL texts stay NULL. A text that loses every line is empty. Other columns are kept.
    """
    repeats = repeat_filter(docs, text, min_chars, max_filter_bytes)

    def any_held(column: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(repeats.holds(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)))])
        offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
        return pa.array(ends[offsets[1:]] > ends[offsets[:-1]])

    def unlisted(hashes: pa.Array, listed: pa.Array) -> pa.Array:
        gone = [set(d or ()) for d in listed.to_pylist()]
        return pa.array([[h not in d for h in own] for own, d in zip(hashes.to_pylist(), gone)], pa.list_(pa.bool_()))

    hashes = _hashes(F.col(text), min_chars)
    suspicious = F.arrow_udf(any_held, "boolean")(F.filter(hashes, lambda h: h.isNotNull()))
    judged = docs.withColumn("_suspicious", suspicious)
    untouched = judged.where("not _suspicious").withColumn("dropped_lines", F.lit(0).cast("long"))
    listed = later_repeats(docs, repeats, key, text, min_chars).withColumnRenamed("hashes", "_later")
    stays = F.when(F.col("_later").isNotNull(), F.arrow_udf(unlisted, "array<boolean>")(hashes, F.col("_later")))
    cut = judged.where("_suspicious").join(listed, key, "left").withColumn("_stays", stays)
    left = F.array_join(F.filter(lines_of(F.col(text)), lambda line, i: F.get(F.col("_stays"), i)), "\n")
    cut = (cut.withColumn(text, F.when(F.col("_stays").isNull(), F.col(text)).otherwise(left))
           .withColumn("dropped_lines", F.coalesce(F.size(F.filter("_stays", lambda s: ~s)), F.lit(0)).cast("long")))
    return untouched.select(*docs.columns, "dropped_lines").unionByName(cut.select(*docs.columns, "dropped_lines"))
