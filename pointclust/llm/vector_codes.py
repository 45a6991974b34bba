"""Compressing vectors to one byte for each of their parts.

Components become integers, every vector is cut into equal parts, and each part position has a codebook of up to
256 entries, fitted by Lloyd's k-means. All distances and means are integers, so results do not depend on
how rows are spread over tasks.

A task puts the parts that it holds in a tree of boxes and the codebook's entries in another. Pairs of boxes are
followed from both roots down. Where every part of a box is surely nearer to some entry than to a box of entries,
that pair is dropped; a box of parts with a single entry left is assigned as a whole, with sums that are known
beforehand. Only leaves where several entries remain compare their parts one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.tables import saved
from pointclust.operators.joins import broadcast_if_small

SCALE = 1024
#: Largest integer component whose squared distances fit 64 bits, and parts that share one tree.
LIMIT, TREE_PARTS, LEAF_PARTS = 1 << 27, 8192, 32


class BoxTree:
    """Boxes around runs of points that were halved again and again along their widest side."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        n = len(points)
        self.order = np.arange(n)
        self.bounds = [np.array([0, n])]
        while np.diff(self.bounds[-1]).max() > leaf:
            ends = self.bounds[-1]
            middles = (ends[:-1] + ends[1:]) // 2
            for a, m, b in zip(ends[:-1], middles, ends[1:]):
                if m > a:
                    own = points[self.order[a:b]]
                    side = np.argmax(own.max(axis=0) - own.min(axis=0))
                    self.order[a:b] = self.order[a:b][np.argpartition(own[:, side], m - a)]
            self.bounds.append(np.unique(np.concatenate([ends, middles])))
        self.points = points[self.order]
        self.low = [np.minimum.reduceat(self.points, b[:-1]) for b in self.bounds]
        self.high = [np.maximum.reduceat(self.points, b[:-1]) for b in self.bounds]

    @cached_property
    def sums(self) -> np.ndarray:
        """Sums of the points before each position, so that a run's sum is one subtraction."""
        return np.concatenate([np.zeros((1, self.points.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0)])

    def below(self, level: int, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``boxes``, box one level down) for every child of the boxes."""
        if level + 1 == len(self.bounds):
            return np.arange(len(boxes)), boxes
        first = np.searchsorted(self.bounds[level + 1], self.bounds[level])
        counts = first[boxes + 1] - first[boxes]
        at = np.repeat(np.arange(len(boxes)), counts)
        return at, first[boxes][at] + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Assigned:
    """Nearest entry of every part of a tree, in the tree's order, and which runs went to an entry as a whole."""

    entry: np.ndarray
    runs: list[tuple[int, int, int]]
    compared: np.ndarray


def nearest_entries(parts: BoxTree, entries: BoxTree) -> Assigned:
    """The nearest entry of every part; of equally near ones the first."""
    out = Assigned(np.zeros(len(parts.points), dtype=np.int64), [], np.zeros(len(parts.points), dtype=bool))
    p, e, level = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), 0
    while len(p):
        lp, le = min(level, len(parts.bounds) - 1), min(level, len(entries.bounds) - 1)
        p_low, p_high, e_low, e_high = parts.low[lp][p], parts.high[lp][p], entries.low[le][e], entries.high[le][e]
        least = (np.maximum(0, np.maximum(e_low - p_high, p_low - e_high)) ** 2).sum(axis=1)
        most = (np.maximum(p_high - e_low, e_high - p_low) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        counts = np.diff(starts, append=len(p))
        near = least <= np.repeat(np.minimum.reduceat(most, starts), counts)
        single = near & (np.repeat(np.add.reduceat(near.astype(np.int64), starts), counts) == 1)
        single &= np.diff(entries.bounds[le])[e] == 1
        for box, at in zip(p[single], entries.order[entries.bounds[le][e[single]]]):
            a, b = parts.bounds[lp][box:box + 2]
            out.entry[a:b] = at
            out.runs.append((a, b, at))
        p, e = p[near & ~single], e[near & ~single]
        if lp == len(parts.bounds) - 1 and le == len(entries.bounds) - 1:
            _compare(parts, entries, p, e, out)
            break
        at, p = parts.below(lp, p)
        further, e = entries.below(le, e[at])
        p = p[further]
        order = np.argsort(p, kind="stable")
        p, e, level = p[order], e[order], level + 1
    return out


def _compare(parts: BoxTree, entries: BoxTree, p: np.ndarray, e: np.ndarray, out: Assigned) -> None:
    """Measure the parts of each leaf against the entries that are left for it."""
    starts = np.flatnonzero(np.diff(p, prepend=-1))
    for box, left in zip(p[starts], np.split(e, starts[1:])):
        a, b = parts.bounds[-1][box:box + 2]
        at = left[np.argsort(entries.order[left])]
        codes = entries.points[at]
        score = (codes * codes).sum(axis=1) - 2 * (parts.points[a:b] @ codes.T)
        out.entry[a:b] = entries.order[at[np.argmin(score, axis=1)]]
        out.compared[a:b] = True


def _part_matrix(column: pa.Array, n_parts: int) -> Iterator[list[np.ndarray]]:
    """The parts of a batch by position, for as many vectors at a time as share a tree."""
    for start in range(0, len(column), TREE_PARTS):
        some = column.slice(start, TREE_PARTS)
        yield np.split(some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1), n_parts, axis=1)


def integer_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(key, label, components) of the vectors that can be compressed, components as floor(SCALE * x)."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    fits = F.forall("components", lambda v: F.abs(v) <= LIMIT)
    return (vectors.where(x.isNotNull() & finite & (F.size(x) > 0)).select(F.col(key).alias("key"), F.col(label).alias("label"), whole.alias("components"))
            .withColumn("components", F.when(fits, F.col("components")).otherwise(F.raise_error(F.lit(
                f"a component is beyond {LIMIT // SCALE}; scale the vectors first")))))


def fit_codebooks(whole: DataFrame, n_parts: int = 4, size: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One (entries x components) table for each part position, from the vectors with the smallest keys."""
    first = whole.orderBy(F.asc_nulls_last("key"), "components").select("components").limit(size).collect()
    if not first:
        return []
    books = np.split(np.array([r.components for r in first], dtype=np.int64), n_parts, axis=1)
    width = books[0].shape[1] + 1
    for _ in range(rounds):
        def summed(batches: Iterator[pa.RecordBatch], books: Sequence[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            entries = [BoxTree(b, 1) for b in books]
            totals = np.zeros((n_parts, len(books[0]), width), dtype=np.int64)
            for batch in batches:
                for own in _part_matrix(batch.column(0), n_parts):
                    for total, points, entry in zip(totals, own, entries):
                        tree = BoxTree(points, LEAF_PARTS)
                        found = nearest_entries(tree, entry)
                        for a, b, at in found.runs:
                            total[at, :-1] += tree.sums[b] - tree.sums[a]
                            total[at, -1] += b - a
                        at = found.entry[found.compared]
                        np.add.at(total, at, np.column_stack([tree.points[found.compared], np.ones(len(at), dtype=np.int64)]))
            flat = totals.ravel()
            at = np.flatnonzero(np.repeat(totals[:, :, -1].ravel() > 0, width))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["place", "total"])

        totals = np.zeros(n_parts * len(books[0]) * width, dtype=np.int64)
        sums = whole.select("components").mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        for row in sums.collect():
            totals[row.place] = row.total
        table = totals.reshape(n_parts, len(books[0]), width)
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for t, b in zip(table, books)]
    return books


def coded(components: Column, books: Sequence[np.ndarray]) -> Column:
    """Struct of the code, two hexadecimal digits for each part, and the squared distance to what it stands for."""
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        entries = [BoxTree(b, 1) for b in books]
        for own in _part_matrix(column, len(books)):
            found, error = np.zeros((len(own[0]), len(books)), dtype=np.uint8), np.zeros(len(own[0]), dtype=np.int64)
            for i, (points, entry) in enumerate(zip(own, entries)):
                tree = BoxTree(points, LEAF_PARTS)
                found[tree.order, i] = nearest_entries(tree, entry).entry
                error += ((points - books[i][found[:, i]]) ** 2).sum(axis=1)
            codes += [row.tobytes().hex() for row in found]
            errors.append(error)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors) if errors else [], pa.int64())], ["code", "error"])

    return F.arrow_udf(encode, "struct<code:string,error:long>")(components)


def codebook_digest(books: Sequence[np.ndarray]) -> str:
    """SHA-256 of all components of all entries in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     n_parts: int = 4, size: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """(key, label, code, error) of every usable vector, stored, and the codebooks that the codes point into.

    Vectors that are NULL, empty or hold NULL or non-finite components are left out. All others must have the same length, a multiple
    of ``n_parts``, and components up to 131,072 in size; others stop the job with a message. Repeated vectors and
    repeated keys count each time; of equally near entries the first is taken, and an entry without parts
    stays as it was. With fewer than ``size`` vectors there are fewer entries, and with none no codebooks.
    """
    whole = integer_vectors(vectors, key, vector, label)
    length = F.size("components")
    whole = saved(whole)
    found = whole.agg(F.min(length).alias("least"), F.max(length).alias("most")).first()
    if found.least is not None and (found.least != found.most or found.least % n_parts):
        raise ValueError(f"vectors of {found.least} to {found.most} components cannot be cut into {n_parts} equal parts")
    books = fit_codebooks(whole, n_parts, size, rounds)
    named = whole.withColumn("coded", coded(F.col("components"), books) if books else F.lit(None).cast("struct<code:string,error:long>"))
    return saved(named.select(F.col("key").alias(key), "label", "coded.code", "coded.error")), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors of all vectors with the same label; vectors without a label belong together."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
