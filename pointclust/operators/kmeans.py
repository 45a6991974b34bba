"""K-means (Lloyd's algorithm) over two numeric columns, for one table or many groups at once.

Execution plan of a run:

* The points are projected, filtered and persisted once, and packed into rows of many for the passes.
* Every pass is built from that persisted frame and the current centres, never from the previous
  pass's frame, so the plan has the same size on pass 300 as on pass 1. Centres of an ungrouped run
  are literals inside the projection; centres of a grouped run (per site, per request, per start
  set) are a small broadcast table with one row per group.
* A scan is one job that reads every point once, however many groups use it: packed rows are
  assigned with NumPy, at a cost linear in the number of centres, and each task returns sums per
  group and cluster. It also counts the rows whose label changed since the previous pass, so
  convergence is exact (no label changed) and immune to last-bit noise in the sums. Start labels are
  compared by a DataFrame aggregate, and only where the first pass moves no centre.
* Once centres move little, a scan covers many passes: until a centre has gone farther than a chosen
  reach, only points that close to a border between clusters can change their label. These few are
  handed to one task per group, which makes the passes with them and the sums of all others.
* The driver receives the centres of each group per scan and nothing else.

Skew: rows are never shuffled by group or label, so a group holding a third of all rows costs no
more than its share of the scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointclust.functions.geometry import distance, nearest_centre, nearest_in_array
from pointclust.functions.literals import literal_table

GroupKey = tuple
Centre = tuple[int, float | None, float | None]

# Centre tables larger than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_CENTRES = 2_000_000

# Points near a border that one task may take for a group, at least and at most, and those of all groups.
_NEAR_LEAST, _NEAR_ONE, _NEAR_MOST = 20_000, 1_000_000, 20_000_000
# Choices of a reach, as multiples of the last pass's longest move.
_REACHES = 2.0 ** np.arange(1, 13)
# Points gathered before they are parted by group, and those of a packed row.
_CHUNK_ROWS, _SLICE_ROWS = 400_000, 16_384

# Widths the per-group centre arrays are padded to in a pass.
_BUCKETS = (8, 16)

CENTRE_STRUCT = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])


def _usable(cs: Iterable[Centre]) -> list[tuple[int, float, float]]:
    """Centres with both coordinates present and finite, in clust_id order."""
    return sorted(((int(i), float(x), float(y)) for i, x, y in cs if x is not None and y is not None
                   and math.isfinite(x) and math.isfinite(y)), key=lambda c: c[0])


@dataclass
class KMeansRun:
    """Outcome of a run: per group the centres of the last assignment, the final centres,
    the number of passes and whether the last pass changed no label."""

    spark: SparkSession
    points: DataFrame
    group_cols: list[str]
    assign: dict[GroupKey, list[Centre]]
    final: dict[GroupKey, list[tuple[int, float | None, float | None, int]]]
    passes: dict[GroupKey, int]
    converged: dict[GroupKey, bool]
    start_label: Column | None = None
    _persisted: list[DataFrame] = field(default_factory=list)

    # -- results -------------------------------------------------------------------------
    def labeled(self) -> DataFrame:
        """group cols, pk_col, x_val, y_val, clust_id, dist (to the cluster's final centre).

        A group stopped before its first pass (an empty start cluster with on_empty="stop")
        keeps its start labels.
        """
        pts = self.points
        if not self.group_cols:
            key = ()
            assign = _usable(self.assign.get(key, []))
            final = {i: (x, y) for i, x, y, _n in self.final.get(key, [])}
            if self.passes.get(key, 0) == 0 and self.start_label is not None:
                label = self.start_label
            else:
                label = nearest_centre("x_val", "y_val", assign)["clust_id"]
            fmap = _final_map(final)
            out = pts.withColumn("clust_id", label)
            centre = F.try_element_at(fmap, F.col("clust_id"))
            return out.withColumn(
                "dist", distance(F.col("x_val"), F.col("y_val"), centre["x"], centre["y"])
            )
        stopped = self.start_label is not None and any(self.passes.get(g, 0) == 0 for g in self.final)
        if len(self.group_cols) == 1 and self.final and not stopped:
            schema = T.StructType([*pts.schema, T.StructField("clust_id", T.IntegerType()), T.StructField("dist", T.DoubleType())])
            return pts.mapInArrow(_labeller(self.group_cols[0], self.assign, self.final), schema)
        rows = []
        max_len = 1
        for g in self.final:
            assign = _usable(self.assign.get(g, []))
            max_len = max(max_len, len(assign))
            fin = [(i, x, y) for i, x, y, _n in self.final[g]]
            rows.append((*g, self.passes.get(g, 0) == 0,
                         [(i, x, y) for i, x, y in assign], fin))
        table = self._centre_table(rows, ["_stopped", "_assign", "_final"])
        j = pts.join(table, self.group_cols, "inner")
        near = nearest_in_array("x_val", "y_val", "_assign", max_len)["clust_id"]
        if self.start_label is not None:
            label = F.when(F.col("_stopped"), self.start_label).otherwise(near)
        else:
            label = near
        j = j.withColumn("clust_id", label)
        fmap = F.map_from_entries(F.transform(F.col("_final"), lambda c: F.struct(c["i"], F.struct(c["x"].alias("x"), c["y"].alias("y")))))
        centre = F.try_element_at(fmap, F.col("clust_id"))
        j = j.withColumn("dist", distance(F.col("x_val"), F.col("y_val"), centre["x"], centre["y"]))
        return j.drop("_stopped", "_assign", "_final")

    def centres(self, with_wcss: bool = False) -> DataFrame:
        """group cols, clust_id, clust_x_val, clust_y_val, n[, wcss], passes, converged.

        n counts the points labelled with the centre at the end; wcss (one extra aggregate)
        sums their squared distances to the final centre.
        """
        rows = []
        for g, cs in self.final.items():
            for i, x, y, n in cs:
                rows.append((*g, int(i), x, y, int(n), int(self.passes.get(g, 0)),
                             bool(self.converged.get(g, False))))
        schema = T.StructType(
            [self.points.schema[c] for c in self.group_cols]
            + [T.StructField("clust_id", T.IntegerType()),
               T.StructField("clust_x_val", T.DoubleType()),
               T.StructField("clust_y_val", T.DoubleType()),
               T.StructField("n", T.LongType()),
               T.StructField("passes", T.IntegerType()),
               T.StructField("converged", T.BooleanType())]
        )
        cdf = literal_table(self.spark, rows, schema)
        if not with_wcss:
            return cdf
        lab = self.labeled()
        spread = lab.groupBy(*self.group_cols, "clust_id").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.col("dist") * F.col("dist")).alias("wcss")
        )
        out = cdf.join(spread, [*self.group_cols, "clust_id"], "left")
        return out.select(
            *self.group_cols, "clust_id", "clust_x_val", "clust_y_val",
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
            F.coalesce(F.col("wcss"), F.lit(0.0)).alias("wcss"),
            "passes", "converged",
        )

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- helpers -------------------------------------------------------------------------
    def _centre_table(self, rows: list, names: list[str]) -> DataFrame:
        return _centre_table(self.spark, self.points, self.group_cols, rows, names)


def _final_map(final: dict[int, tuple[float | None, float | None]]) -> Column:
    if not final:
        return F.lit(None).cast("map<int,struct<x:double,y:double>>")
    parts = []
    for i, (x, y) in sorted(final.items()):
        parts += [F.lit(int(i)), F.struct(F.lit(x).cast("double").alias("x"), F.lit(y).cast("double").alias("y"))]
    return F.create_map(*parts)


def _centre_table(spark, points, group_cols, rows, names) -> DataFrame:
    fields = [points.schema[c] for c in group_cols]
    for nm in names:
        if nm == "_stopped":
            fields.append(T.StructField(nm, T.BooleanType()))
        else:
            fields.append(T.StructField(nm, T.ArrayType(CENTRE_STRUCT)))
    table = literal_table(spark, rows, T.StructType(fields))
    return F.broadcast(table) if sum(len(r[-1]) for r in rows) <= MAX_BROADCAST_CENTRES else table


def _group_key(row, group_cols) -> GroupKey:
    return tuple(row[c] for c in group_cols)


def start_centres_from_labels(
    points: DataFrame, group_cols: list[str], label: Column, k_of: dict[GroupKey, int] | int
) -> dict[GroupKey, list[Centre]]:
    """Mean of each start label, ids 1..k per group; an unused id gets a NULL centre."""
    rows = points.groupBy(*group_cols, label.alias("_l")).agg(
        F.sum("x_val").alias("sx"), F.sum("y_val").alias("sy"), F.count(F.lit(1)).alias("n")
    ).collect()
    means: dict[GroupKey, dict[int, tuple[float, float]]] = {}
    for r in rows:
        g = _group_key(r, group_cols)
        means.setdefault(g, {})[int(r["_l"])] = (r["sx"] / r["n"], r["sy"] / r["n"])
    out: dict[GroupKey, list[Centre]] = {}
    groups = set(means) if not isinstance(k_of, dict) else set(k_of)
    for g in groups:
        k = k_of if isinstance(k_of, int) else k_of[g]
        m = means.get(g, {})
        out[g] = [(i, *m[i]) if i in m else (i, None, None) for i in range(1, k + 1)]
    return out


@dataclass
class SharedScan:
    """Points that several groups use: a group takes the rows whose ``key`` has its value, or all rows for None."""

    points: DataFrame
    key: str | None
    value_of: dict[GroupKey, object]


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a given pass (its state is already saved)."""


class PassState:
    """Centres and pass number of a run, saved after every pass under a shared folder.

    Each pass appends one small partition ``pass=<n>``. Files appear only when Spark commits the
    write, so a run stopped mid-write leaves the previous pass as the newest one, and a restarted
    run continues from it.
    """

    _SCHEMA = T.StructType([
        T.StructField("grp", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("clust_id", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("passes", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("pass", T.IntegerType()),
    ])

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(self, p: int, cur: dict, prev: dict, assign: dict, final: dict, passes: dict,
             converged: dict) -> None:
        import json

        rows = []
        for role, table in (("cur", cur), ("prev", prev), ("assign", assign)):
            for g, cs in table.items():
                for i, x, y in cs:
                    rows.append((json.dumps(list(g)), role, int(i), x, y, None, None, None, p))
        for g, cs in final.items():
            for i, x, y, n in cs:
                rows.append((json.dumps(list(g)), "final", int(i), x, y, int(n), int(passes[g]),
                             bool(converged[g]), p))
        (literal_table(self.spark, rows, self._SCHEMA).coalesce(1)
         .write.mode("append").partitionBy("pass").parquet(self.folder))

    def load(self):
        import json

        from pointclust.sources.sinks import path_exists

        if not path_exists(self.spark, self.folder):
            return None
        df = self.spark.read.schema(self._SCHEMA).parquet(self.folder)
        last = df.agg(F.max("pass")).first()[0]
        if last is None:
            return None
        tables = {"cur": {}, "prev": {}, "assign": {}, "final": {}}
        passes, converged = {}, {}
        for r in df.where(F.col("pass") == last).collect():
            g = tuple(json.loads(r["grp"]))
            if r["role"] == "final":
                tables["final"].setdefault(g, []).append((r["clust_id"], r["x"], r["y"], r["n"]))
                passes[g], converged[g] = r["passes"], r["converged"]
            else:
                tables[r["role"]].setdefault(g, []).append((r["clust_id"], r["x"], r["y"]))
        for t in tables.values():
            for g in t:
                t[g].sort(key=lambda c: c[0])
        return last, tables["cur"], tables["prev"], tables["assign"], tables["final"], passes, converged


def run_kmeans(
    points: DataFrame | Callable[[set], DataFrame],
    *,
    group_cols: Sequence[str] = (),
    start_centres: dict[GroupKey, list[Centre]] | None = None,
    start_label: Column | None = None,
    k: int | dict[GroupKey, int] | None = None,
    max_iter: int | None = None,
    on_empty: str = "keep",
    persist: bool = True,
    state: PassState | None = None,
    stop_after: int | None = None,
    scan: SharedScan | None = None,
) -> KMeansRun:
    """Lloyd's algorithm from start centres, or from start labels (random partition).

    points: group cols + pk_col, x_val, y_val (already usable and deduplicated), or a function
    that builds those rows for a given set of group keys; passes then only build rows of the
    groups still running (for points replicated per group, such as per-request runs).
    start_centres: per group, (clust_id, x, y); centres with a missing coordinate never win.
    start_label: a column of labels 1..k, used to compute the first centres instead.
    on_empty: "keep" leaves an emptied centre where it was; "stop" ends the group's run at once,
    unconverged, with the labels of that pass.
    state: saves the centres after every pass and resumes from the newest saved pass.
    stop_after: raise RunStopped once that pass is saved (to exercise resuming).
    scan: for groups that share points, the points without copies and which of them each group uses.
    max_iter: most passes of a run; by default it goes on until no label changes.

    A pass assigns every point to the nearest centre (ties to the lowest clust_id), then moves
    each centre to the mean of its points. Runs stop when a pass changes no label; in the
    start-centres form the first pass always counts as a change.
    """
    if on_empty not in ("keep", "stop"):
        raise ValueError("on_empty must be 'keep' or 'stop'")
    if max_iter is not None and max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    group_cols = list(group_cols)
    factory = points if callable(points) and not isinstance(points, DataFrame) else None
    if factory is not None:
        every = set(start_centres) if start_centres is not None else set(k) if isinstance(k, dict) else {()}
        points = factory(every)
        persist = False
    spark = points.sparkSession
    persisted = []
    if persist:
        points = points.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(points)

    packed: list[DataFrame] = []
    try:
        passes: dict[GroupKey, int] = {}
        converged: dict[GroupKey, bool] = {}
        assign_done: dict[GroupKey, list[Centre]] = {}
        final: dict[GroupKey, list[tuple[int, float | None, float | None, int]]] = {}

        if start_centres is None:
            if start_label is None or k is None:
                raise ValueError("give start_centres, or start_label with k")
            cur = start_centres_from_labels(points, group_cols, start_label, k)
            label_mode = True
        else:
            cur = {g: list(cs) for g, cs in start_centres.items()}
            label_mode = False

        active = set(cur)
        if label_mode and on_empty == "stop":
            for g in list(active):
                if any(x is None or y is None for _i, x, y in cur[g]):
                    passes[g], converged[g] = 0, False
                    assign_done[g] = cur[g]
                    final[g] = [(i, x, y, 0) for i, x, y in cur[g]]
                    active.discard(g)
        for g in list(active):
            if not _usable(cur[g]):
                passes[g], converged[g] = 0, False
                assign_done[g] = cur[g]
                final[g] = [(i, x, y, 0) for i, x, y in cur[g]]
                active.discard(g)
        prev: dict[GroupKey, list[Centre]] = {}
        first = 1
        if state is not None:
            loaded = state.load()
            if loaded is not None:
                last, cur_l, prev_l, assign_l, final_l, passes_l, conv_l = loaded
                cur.update(cur_l)
                prev.update(prev_l)
                assign_done.update(assign_l)
                final.update(final_l)
                passes.update(passes_l)
                converged.update(conv_l)
                active = {g for g in active if g not in final}
                first = last + 1

        if scan is None and not group_cols:
            scan = SharedScan(points, None, {(): None})
        elif scan is None and len(group_cols) == 1 and factory is None:
            scan = SharedScan(points, group_cols[0], {g: g[0] for g in active})
        if scan is not None and active:
            scan = _packed(scan)
            packed.append(scan.points)
        # Where every pass is looked at, a scan makes one pass only.
        single = state is not None or stop_after is not None or on_empty == "stop"
        reach: dict[GroupKey, float] = {}
        taken = dict.fromkeys(active, first - 1)
        for p in count(first) if max_iter is None else range(first, max_iter + 1):
            if not active:
                break
            stats, exact = {}, active
            if scan is not None:
                stats = _scanned_passes(scan, active, cur, prev, {} if single else reach,
                                        None if max_iter is None else {g: max_iter - taken[g] for g in active})
                # Only where no centre moves can the start labels have been final already.
                exact = {g for g in active if _at_rest(cur[g], stats[g][0])} if p == 1 and label_mode else set()
            if exact:
                stats |= {g: (*found, 1) for g, found in _one_pass(
                    spark, points, group_cols, exact, cur, prev, p, start_label if label_mode else None, factory).items()}
            for g in list(active):
                sums, changed, more = stats.get(g, ({}, 0, 1))
                taken[g] += more
                new: list[tuple[int, float | None, float | None, int]] = []
                emptied = False
                for i, x, y in cur[g]:
                    if i in sums:
                        sx, sy, n = sums[i]
                        new.append((i, sx / n, sy / n, n))
                    else:
                        if x is not None and y is not None:
                            emptied = True
                        new.append((i, x, y, 0))
                first_pass_counts = (p == 1 and not label_mode)
                done = changed == 0 and not first_pass_counts
                stop = emptied and on_empty == "stop"
                if done or stop or taken[g] == max_iter:
                    passes[g] = taken[g]
                    converged[g] = bool(done)
                    assign_done[g] = cur[g]
                    final[g] = new
                    active.discard(g)
                else:
                    prev[g] = cur[g]
                    cur[g] = [(i, x, y) for i, x, y, _n in new]
            if state is not None:
                state.save(p, {g: cur[g] for g in active}, {g: prev[g] for g in active if g in prev},
                           assign_done, final, passes, converged)
            if stop_after is not None and p >= stop_after and active:
                raise RunStopped(f"stopped after pass {p}")
    except BaseException:
        for df in persisted:
            df.unpersist()
        raise
    finally:
        for df in packed:
            df.unpersist()

    run = KMeansRun(spark, points, group_cols, assign_done, final, passes, converged,
                    start_label if label_mode else None)
    run._persisted.extend(persisted)
    return run


def _nearest(x: np.ndarray, y: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each point's nearest centre, ties to the first, and how much farther the next one is at least."""
    best, second, at = np.full(len(x), np.inf), np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
    for i, (cx, cy) in enumerate(centres):
        d = np.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))
        np.copyto(at, i, where=d < best)
        np.minimum(second, np.maximum(d, best), out=second)
        np.minimum(best, d, out=best)
    with np.errstate(invalid="ignore"):
        return at, second * (1 - 1e-14) - best  # less what rounding may add


def _sums(at: np.ndarray, x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    return np.stack([np.bincount(at, x, k), np.bincount(at, y, k), np.bincount(at, None, k)], axis=1)


def _shift(a: np.ndarray, b: np.ndarray) -> float:
    """The longest way of a centre from one state to another."""
    return float(np.hypot(*(a - b).T).max()) * (1 + 1e-12) if len(a) else 0.0


def _at_rest(centres: list[Centre], sums: dict) -> bool:
    """Whether the centres lie at the means of their points, but for rounding."""
    return all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for i, x, y in centres if i in sums
               for a, b in ((x, sums[i][0] / sums[i][2]), (y, sums[i][1] / sums[i][2])))


def _labeller(group: str, assign: dict, final: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each point's label by its group's last assignment and the distance to that cluster's final centre."""
    place = {g[0]: n for n, g in enumerate(final)}
    width = max(1, *(len(cs) for cs in final.values()))
    ids, now, end = np.zeros((len(final), width), dtype=np.int32), *np.full((2, len(final), width, 2), np.inf)
    for g, cs in final.items():
        ends = {c[0]: c[1:3] for c in cs}
        for j, (i, x, y) in enumerate(_usable(assign.get(g, []))):
            ids[place[g[0]], j], now[place[g[0]], j], end[place[g[0]], j] = i, (x, y), ends[i]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(group).dictionary_encode()
            of = np.array([*(place.get(v, -1) for v in keys.dictionary.to_pylist()), -1])
            g = of[keys.indices.fill_null(len(keys.dictionary)).to_numpy(zero_copy_only=False)]
            batch, g = batch.filter(pa.array(g >= 0)), g[g >= 0]
            x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x_val", "y_val"))
            best, at = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
            for j in range(width):
                dx, dy = x - now[g, j, 0], y - now[g, j, 1]
                d = np.sqrt(dx * dx + dy * dy)
                np.copyto(at, j, where=d < best)
                np.minimum(best, d, out=best)
            dx, dy = x - end[g, at, 0], y - end[g, at, 1]
            none = np.isinf(now[g, 0, 0])  # a group without centres
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids[g, at], mask=none), pa.array(np.sqrt(dx * dx + dy * dy), mask=none)],
                                             [*batch.schema.names, "clust_id", "dist"])

    return label


@dataclass
class _Scanned:
    """A group's part in a scan. All points within ``reach`` of a border are handed on, and passes go on with them."""

    value: object
    now: np.ndarray
    before: np.ndarray
    reach: float

    @property
    def steps(self) -> np.ndarray:
        """Distances from a border up to which points are counted, to choose the next reach."""
        return _shift(self.now, self.before) * _REACHES if len(self.before) else np.zeros(0)


def _packer(key: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Points as rows of many, each with the coordinates of one key value."""

    def rows(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        x, y = (table.column(c).to_numpy() for c in ("x_val", "y_val"))
        keys, ends = pa.nulls(1, pa.int32()), np.array([0, len(x)])
        if key is not None:
            coded = pa.concat_arrays(table.column(key).chunks).dictionary_encode()
            codes = coded.indices.fill_null(len(coded.dictionary)).to_numpy(zero_copy_only=False)
            order = np.argsort(codes, kind="stable")
            keys = pa.concat_arrays([coded.dictionary, pa.nulls(1, coded.dictionary.type)])
            ends, x, y = np.searchsorted(codes[order], np.arange(len(keys) + 1)), x[order], y[order]
        parts = [(n, s, min(s + _SLICE_ROWS, b)) for n, (a, b) in enumerate(zip(ends, ends[1:])) for s in range(a, b, _SLICE_ROWS)]
        return pa.RecordBatch.from_arrays([keys.take(pa.array([n for n, _s, _e in parts], pa.int64())), *(
            pa.array([v[s:e].tobytes() for _n, s, e in parts], pa.binary()) for v in (x, y))], ["key", "x", "y"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _CHUNK_ROWS:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    return pack


def _packed(scan: SharedScan) -> SharedScan:
    """The same points in rows of many, which are read much faster."""
    columns = ["x_val", "y_val"] + ([scan.key] if scan.key is not None else [])
    kind = scan.points.schema[scan.key].dataType if scan.key is not None else T.IntegerType()
    schema = T.StructType([T.StructField("key", kind), T.StructField("x", T.BinaryType()), T.StructField("y", T.BinaryType())])
    return SharedScan(scan.points.select(*columns).mapInArrow(_packer(scan.key), schema).persist(StorageLevel.MEMORY_AND_DISK), "key", scan.value_of)


def _pieces(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Each packed row with its key; with ``every`` also all points under None, in pieces large enough for NumPy."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for key, x_bytes, y_bytes in (row for batch in batches for row in zip(*batch.columns)):
        x, y = np.frombuffer(x_bytes.as_buffer()), np.frombuffer(y_bytes.as_buffer())
        if key.is_valid:
            yield key.as_py(), x, y
        if every:
            held.append((x, y))
            if sum(len(v) for v, _ in held) >= _SLICE_ROWS:
                yield None, *map(np.concatenate, zip(*held))
                held = []
    if held:
        yield None, *map(np.concatenate, zip(*held))


def _scanner(runs: list[_Scanned]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per run: sums by cluster of the points far from borders, changed labels, points near borders and their number by distance."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, changed = [np.zeros((len(r.now), 3)) for r in runs], [0] * len(runs)
        close, near = [np.zeros(len(r.steps)) for r in runs], [([], []) for _ in runs]
        moves, steps = [_shift(r.now, r.before) if len(r.before) else math.inf for r in runs], [r.steps for r in runs]
        users: dict = {}
        for n, r in enumerate(runs):
            users.setdefault(r.value, []).append(n)
        for value, x, y in _pieces(batches, None in users):
            for n in users.get(value, []):
                r = runs[n]
                at, gap = _nearest(x, y, r.now)
                if len(r.before):
                    # Only these can have been nearer another centre before.
                    some = np.flatnonzero(gap <= 2 * moves[n])
                    changed[n] += np.count_nonzero(at[some] != _nearest(x[some], y[some], r.before)[0])
                else:
                    changed[n] += len(x)
                close[n] += [np.count_nonzero(gap <= 2 * d) for d in steps[n]]
                if r.reach:
                    here = gap <= 2 * r.reach
                    near[n][0].append(x[here])
                    near[n][1].append(y[here])
                    sums[n] += _sums(at[~here], x[~here], y[~here], len(r.now))
                else:
                    sums[n] += _sums(at, x, y, len(r.now))
        seen = [n for n in range(len(runs)) if changed[n] or sums[n].any() or near[n][0]]
        lists = {"sums": [sums[n].ravel() for n in seen], "close": [close[n] for n in seen],
                 "x": [np.concatenate(near[n][0] or [[]]) for n in seen], "y": [np.concatenate(near[n][1] or [[]]) for n in seen]}
        yield pa.RecordBatch.from_pydict({"run": pa.array(seen, pa.int32()), "changed": pa.array([changed[n] for n in seen], pa.int64())}
                                         | {c: pa.array(v, pa.list_(pa.float64())) for c, v in lists.items()})

    return scan


def _continuer(runs: list[_Scanned], most: list[int | None]) -> Callable[[pa.Table], pa.Table]:
    """Adds up a run's scan, and makes further passes while no centre has gone farther than the run's reach.

    Until then only points near a border can change their label: each distance changes by no more than its centre moves.
    """

    def go_on(found: pa.Table) -> pa.Table:
        n = found.column("run")[0].as_py()
        flat = {c: np.concatenate([v.values.to_numpy() for v in found.column(c)]) for c in ("sums", "close", "x", "y")}
        r, x, y, k = runs[n], flat["x"], flat["y"], len(runs[n].now)
        far = flat["sums"].reshape(-1, k, 3).sum(axis=0)
        changed, passes, now = sum(found.column("changed").to_pylist()), 1, r.now
        at = _nearest(x, y, now)[0]
        while True:
            sums = far + _sums(at, x, y, k)
            if not r.reach or not changed or passes == most[n]:
                break
            moved = np.where(sums[:, 2:] > 0, sums[:, :2] / np.maximum(sums[:, 2:], 1), now)
            if _shift(moved, r.now) > r.reach:
                break
            new = _nearest(x, y, moved)[0]
            changed, passes, now, at = np.count_nonzero(new != at), passes + 1, moved, new
        close = flat["close"].reshape(len(found), len(r.steps)).sum(axis=0)
        return pa.table({"run": pa.array([n], pa.int32()), "passes": pa.array([passes], pa.int32()), "changed": pa.array([changed], pa.int64())}
                        | {c: pa.array([v.ravel()], pa.list_(pa.float64())) for c, v in (("centres", now), ("sums", sums), ("close", close))})

    return go_on


def _scanned_passes(scan: SharedScan, active: set, cur: dict, prev: dict, reach: dict, most: dict | None) -> dict:
    """Passes of all active groups over points that are read once.

    reach: how far a group's centres may go before its points are read again; it is updated for the next scan. most: passes
    that a group may still make. Returns per group the sums by cluster and the changed labels of its last pass, its number of passes, and moves
    its centres in ``cur`` to where the last pass found them.
    """
    groups = sorted(active, key=repr)
    table = lambda cs: np.array([c[1:] for c in _usable(cs)], dtype=np.float64).reshape(-1, 2)
    runs = [_Scanned(scan.value_of[g], table(cur[g]), table(prev.get(g, [])), reach.get(g, 0.0)) for g in groups]
    parts = scan.points.mapInArrow(
        _scanner(runs), "run int, changed long, sums array<double>, close array<double>, x array<double>, y array<double>")
    tasks = min(len(runs), 4 * scan.points.sparkSession.sparkContext.defaultParallelism)
    ended = parts.repartition(tasks, "run").groupBy("run").applyInArrow(
        _continuer(runs, [most and most[g] for g in groups]), "run int, passes int, changed long, centres array<double>, sums array<double>, close array<double>")
    out: dict = {g: ({}, 0, 1) for g in groups}
    rows = ended.collect()
    total = sum(sum(row["sums"][2::3]) for row in rows)
    for row in rows:
        g, r = groups[row["run"]], runs[row["run"]]
        ids, last = [c[0] for c in _usable(cur[g])], np.array(row["centres"]).reshape(-1, 2)
        sums = np.array(row["sums"]).reshape(-1, 3)
        out[g] = ({i: (sx, sy, int(n)) for i, (sx, sy, n) in zip(ids, sums.tolist()) if n}, row["changed"], row["passes"])
        at = dict(zip(ids, last.tolist()))
        cur[g] = [(i, *at.get(i, (x, y))) for i, x, y in cur[g]]
        after = np.where(sums[:, 2:] > 0, sums[:, :2] / np.maximum(sums[:, 2:], 1), last)
        # Points count by their distance from the borders that were scanned, and these have moved since.
        size = sums[:, 2].sum()
        share = max(_NEAR_LEAST, min(_NEAR_MOST * size / max(total, 1), size / 8, _NEAR_ONE))
        fits = [d - _shift(after, r.now) for d, n in zip(r.steps, row["close"]) if n <= share]
        reach[g] = far if (far := max(fits, default=0.0)) > 2 * _shift(after, last) else 0.0
    return out


def _one_pass(spark, points, group_cols, active, cur, prev, p, start_label, factory=None):
    """One assignment + aggregate job; returns per group {clust_id: (sx, sy, n)} and changes."""
    x, y = F.col("x_val"), F.col("y_val")
    if not group_cols:
        g = ()
        new = nearest_centre("x_val", "y_val", _usable(cur[g]))["clust_id"]
        if p == 1:
            old = start_label if start_label is not None else F.lit(None).cast("int")
        else:
            old = nearest_centre("x_val", "y_val", _usable(prev[g]))["clust_id"]
        df = points
    else:
        # Groups are bucketed by their number of centres, so a group with k = 60 does not make
        # every row of a k = 3 group evaluate 60 candidates.
        buckets: dict[int, list] = {}
        members: dict[int, set] = {}
        for g in active:
            c = _usable(cur[g])
            pv = _usable(prev.get(g, [])) if p > 1 else []
            width = max(1, len(c), len(pv))
            cap = next((b for b in _BUCKETS if width <= b), width)
            buckets.setdefault(cap, []).append((*g, c, pv))
            members.setdefault(cap, set()).add(g)
        parts = []
        for cap, rows in sorted(buckets.items()):
            table = _centre_table(spark, points, group_cols, rows, ["_cur", "_prev"])
            source = factory(members[cap]) if factory is not None else points
            part = source.join(table, group_cols, "inner")
            new_b = nearest_in_array("x_val", "y_val", "_cur", cap)["clust_id"]
            if p == 1:
                old_b = start_label if start_label is not None else F.lit(None).cast("int")
            else:
                old_b = nearest_in_array("x_val", "y_val", "_prev", cap)["clust_id"]
            parts.append(part.select(*group_cols, x, y, new_b.alias("_new"), old_b.alias("_old")))
        df = parts[0]
        for extra in parts[1:]:
            df = df.unionByName(extra)
        new, old = F.col("_new"), F.col("_old")
    df = df.select(*group_cols, x, y, new.alias("_new"), old.alias("_old"))
    changed = F.sum(F.when(F.col("_old").isNull() | (F.col("_old") != F.col("_new")), 1).otherwise(0))
    if not group_cols and len(_usable(cur[()])) <= 64:
        # One global aggregate with a conditional sum per centre: each partition sends one row
        # to a single final task, which is cheaper than a keyed aggregate for a handful of ids.
        ids = [i for i, _x, _y in _usable(cur[()])]
        aggs = []
        for i in ids:
            hit = F.col("_new") == F.lit(i)
            aggs += [F.sum(F.when(hit, F.col("x_val"))).alias(f"sx{i}"),
                     F.sum(F.when(hit, F.col("y_val"))).alias(f"sy{i}"),
                     F.count(F.when(hit, F.lit(1))).alias(f"n{i}")]
        r = df.agg(*aggs, changed.alias("ch")).first()
        sums = {i: (r[f"sx{i}"], r[f"sy{i}"], int(r[f"n{i}"])) for i in ids if r[f"n{i}"]}
        return {(): (sums, int(r["ch"] or 0))}
    agg = df.groupBy(*group_cols, "_new").agg(
        F.sum("x_val").alias("sx"),
        F.sum("y_val").alias("sy"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_old").isNull() | (F.col("_old") != F.col("_new")), 1).otherwise(0)).alias("ch"),
    )
    out: dict[GroupKey, tuple[dict[int, tuple[float, float, int]], int]] = {}
    for r in agg.collect():
        g = _group_key(r, group_cols)
        sums, ch = out.get(g, ({}, 0))
        if r["_new"] is not None:
            sums[int(r["_new"])] = (r["sx"], r["sy"], int(r["n"]))
        out[g] = (sums, ch + int(r["ch"]))
    return out


# ---------------------------------------------------------------------------------------------
# Single-step operators on DataFrames of centres
# ---------------------------------------------------------------------------------------------

def centroids(labeled: DataFrame, k: int | None = None, group_cols: Sequence[str] = (),
              label: str = "clust_id") -> DataFrame:
    """Mean x and y and count per label; with k, every id 1..k keeps a row (NULL centre, n = 0)."""
    group_cols = list(group_cols)
    agg = labeled.where(F.col(label).isNotNull()).groupBy(*group_cols, label).agg(
        F.avg("x_val").alias("clust_x_val"), F.avg("y_val").alias("clust_y_val"),
        F.count(F.lit(1)).alias("n"),
    ).withColumnRenamed(label, "clust_id")
    if k is None:
        return agg
    spark = labeled.sparkSession
    ids = spark.range(1, k + 1).select(F.col("id").cast("int").alias("clust_id"))
    if group_cols:
        groups = labeled.select(*group_cols).distinct()
        ids = groups.crossJoin(F.broadcast(ids))
    out = ids.join(agg, [*group_cols, "clust_id"], "left")
    return out.select(*group_cols, "clust_id", "clust_x_val", "clust_y_val",
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def centre_arrays(centres: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group with its usable centres as array<struct<i, x, y>> (for a broadcast)."""
    usable = centres.where(F.col("clust_x_val").isNotNull() & F.col("clust_y_val").isNotNull())
    return usable.groupBy(*group_cols).agg(
        F.collect_list(F.struct(F.col("clust_id").cast("int").alias("i"),
                                F.col("clust_x_val").cast("double").alias("x"),
                                F.col("clust_y_val").cast("double").alias("y"))).alias("_cs")
    )


def _checked_broadcast(small: DataFrame, what: str, bound: int = MAX_BROADCAST_CENTRES) -> DataFrame:
    """A centre table broadcast after its size is checked; a larger one is joined by shuffle."""
    from pointclust.operators.joins import broadcast_if_small

    return broadcast_if_small(small, bound)


def center_distances(points: DataFrame, centres: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distance from every point to every centre; NULL for a centre with a missing coordinate.

    The centre table is small (k rows per group) and broadcast after a size check.
    """
    group_cols = list(group_cols)
    c = centres.select(*group_cols, "clust_id", F.col("clust_x_val").alias("_cx"), F.col("clust_y_val").alias("_cy"))
    c = _checked_broadcast(c, "centre table")
    j = points.crossJoin(c) if not group_cols else points.join(c, group_cols, "inner")
    return j.select(*group_cols, "pk_col", "clust_id",
                    distance(F.col("x_val"), F.col("y_val"), F.col("_cx"), F.col("_cy")).alias("dist"))


def assign_nearest(points: DataFrame, centres: DataFrame, group_cols: Sequence[str] = (),
                   with_second: bool = False, keep_unmatched: bool = False) -> DataFrame:
    """Label each point with its nearest usable centre (ties to the lowest clust_id), no shuffle.

    Adds clust_id and dist; with_second also adds second_id and d2, the nearest other centre.
    Points of a group without usable centres get no row, or NULLs with keep_unmatched.
    """
    group_cols = list(group_cols)
    arrays = _checked_broadcast(centre_arrays(centres, group_cols), "centre arrays")
    if not group_cols:
        j = points.crossJoin(arrays)
    else:
        j = points.join(arrays, group_cols, "left" if keep_unmatched else "inner")
    if not keep_unmatched:
        j = j.where(F.size("_cs") > 0)
    x, y = F.col("x_val"), F.col("y_val")

    def scored(c):
        return F.struct(distance(x, y, c["x"], c["y"]).alias("dist"), c["i"].alias("clust_id"))

    ranked = F.array_sort(F.transform(F.col("_cs"), scored))
    j = j.withColumn("_r", ranked)
    cols = [c for c in points.columns]
    out = j.select(*cols, F.col("_r")[0]["clust_id"].alias("clust_id"), F.col("_r")[0]["dist"].alias("dist"),
                   *([F.get(F.col("_r"), 1)["clust_id"].alias("second_id"),
                      F.get(F.col("_r"), 1)["dist"].alias("d2")] if with_second else []))
    return out


def empty_clusters(centres: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Centres that cannot be used because a coordinate is missing."""
    return centres.where(F.col("clust_x_val").isNull() | F.col("clust_y_val").isNull()).select(
        *group_cols, "clust_id")


def moved_centers(old: DataFrame, new: DataFrame, tag_old: str = "old", tag_new: str = "new") -> DataFrame:
    """Rows of either centre set whose (clust_id, x, y) the other set lacks; NULL equals NULL."""
    keys = ["clust_id", "clust_x_val", "clust_y_val"]
    o = old.select(*keys)
    n = new.select(*keys)
    cond = [o[c].eqNullSafe(n[c]) for c in keys]
    only_old = o.join(n, cond, "left_anti").select(F.lit(tag_old).alias("set_name"), *keys)
    only_new = n.join(o, [n[c].eqNullSafe(o[c]) for c in keys], "left_anti").select(
        F.lit(tag_new).alias("set_name"), *keys)
    return only_old.unionByName(only_new)


def lloyd_step(points: DataFrame, centres: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One pass: assign to the nearest usable centre, then the mean of each centre's points.

    Every centre id keeps a row; one that gets no points has a NULL centre and n = 0.
    """
    group_cols = list(group_cols)
    lab = assign_nearest(points, centres, group_cols)
    agg = lab.groupBy(*group_cols, "clust_id").agg(
        F.avg("x_val").alias("_mx"), F.avg("y_val").alias("_my"), F.count(F.lit(1)).alias("_n"))
    ids = centres.select(*group_cols, "clust_id").distinct()
    out = ids.join(agg, [*group_cols, "clust_id"], "left")
    return out.select(*group_cols, "clust_id", F.col("_mx").alias("clust_x_val"),
                      F.col("_my").alias("clust_y_val"),
                      F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"))
