"""Sums of distances from every point to every cluster, without going through all pairs.

A group's plane is cut into cells, halved in both directions from level to level. Pairs of points in the same or in
touching cells of the finest level are measured one by one. Seen from any other cell, a cell's points act like weights at
a few fixed nodes of the cell: distance is smooth there, so polynomials through the nodes give it to about ten digits or
more, whatever the points. Nodes of small cells are summed into those of larger ones, each cell takes the sums of distances
from cells at its own scale, and hands them down to its parts. Work grows with the number of points.

Points travel once to the block of cells that sums them, and those at a block's edge also to the blocks beside it. Only
node weights are brought together, a fixed number for each cell and label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pointclust.functions.literals import literal_table
from pointclust.operators.joins import BROADCAST_ROW_BOUND

#: Nodes of a cell in each direction.
ORDER = 12
#: Points that share a finest cell with a point, on average, and finest cells of a group, about.
CELL_POINTS, MOST_CELLS = 800, 100_000
#: Points looked at to choose a group's finest level; the level changes the time, not the sums.
_LOOKED_AT = 8_000
_DEEPEST = 24
_CHUNK_CELLS = 32_768
_NODES = np.cos(np.pi * (np.arange(ORDER) + 0.5) / ORDER) / 2 + 0.5


def _basis(t: np.ndarray) -> np.ndarray:
    """For positions from 0 to 1 in a cell, the value there of each node's polynomial."""
    k = np.arange(1, ORDER)
    at, of = (np.cos(np.arccos(np.clip(2 * v - 1, -1, 1))[:, None] * k) for v in (t, _NODES))
    return (1 + 2 * at @ of.T) / ORDER


@cache
def _parts() -> list[np.ndarray]:
    """For each quarter of a cell, its nodes' values of the whole cell's polynomials."""
    half = [_basis((_NODES + side) / 2) for side in (0, 1)]
    return [np.kron(half[i], half[j]) for i in (0, 1) for j in (0, 1)]


@cache
def _between(dx: int, dy: int) -> np.ndarray:
    """Distances from the nodes of a cell dx, dy cells away to a cell's own, in cell widths."""
    x, y = np.repeat(_NODES, ORDER), np.tile(_NODES, ORDER)
    return np.hypot((x + dx)[:, None] - x, (y + dy)[:, None] - y)


def _key(cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    return cx.astype(np.int64) * 2**32 + cy


def _cells(v: np.ndarray, low: float, scale: float, level: int) -> np.ndarray:
    return np.clip(np.floor((v - low) * scale), 0, 2**level - 1).astype(np.int64)


def far_sums(cx: np.ndarray, cy: np.ndarray, weights: np.ndarray, level: int) -> np.ndarray:
    """At the nodes of each cell, the sum of distances to all weights but those of touching cells, in widths of the plane."""
    levels = []
    while True:
        order = np.argsort(_key(cx, cy))
        levels.append((cx, cy, weights, order))
        if level - len(levels) < 1:
            break
        up, first, at = np.unique(_key(cx >> 1, cy >> 1), return_index=True, return_inverse=True)
        whole = np.zeros((len(up), weights.shape[1]))
        for part, values in enumerate(_parts()):
            own = np.flatnonzero((cx & 1) * 2 + (cy & 1) == part)
            whole[at[own]] += weights[own] @ values
        cx, cy, weights = cx[first] >> 1, cy[first] >> 1, whole
    above = None
    for depth, (cx, cy, weights, order) in enumerate(reversed(levels), 1):
        sums = np.zeros_like(weights)
        keys, some = _key(cx, cy)[order], weights.any(axis=1)
        if above is not None:
            ux, uy, usums, uorder = above
            at = uorder[np.searchsorted(_key(ux, uy)[uorder], _key(cx >> 1, cy >> 1))]
            for part, values in enumerate(_parts()):
                own = np.flatnonzero((cx & 1) * 2 + (cy & 1) == part)
                sums[own] = usums[at[own]] @ values.T
        for dx in range(-3, 4):
            for dy in range(-3, 4):
                if max(abs(dx), abs(dy)) < 2:
                    continue
                # Cells farther away than the parts of the parent's neighbours were met at a level above.
                own = np.flatnonzero((abs(((cx + dx) >> 1) - (cx >> 1)) < 2) & (abs(((cy + dy) >> 1) - (cy >> 1)) < 2)
                                     & (cy + dy >= 0) & (cx + dx >= 0))
                wanted = _key(cx[own] + dx, cy[own] + dy)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                own, other = own[found], order[at[found]]
                own, other = own[some[other]], other[some[other]]
                for s in range(0, len(own), 16_384):
                    sums[own[s:s + 16_384]] += weights[other[s:s + 16_384]] @ _between(dx, dy) * 2.0**-depth
        above = cx, cy, sums, order
    return above[2]


def near_sums(x: np.ndarray, y: np.ndarray, sx: np.ndarray, sy: np.ndarray, weight: np.ndarray, code: np.ndarray, n_labels: int) -> np.ndarray:
    """Per point and label, the sum of its distances to the weighted points (sx, sy)."""
    order = np.argsort(code, kind="stable")
    sx, sy, weight, code = sx[order], sy[order], weight[order], code[order]
    present, starts = np.unique(code, return_index=True)
    sums = np.zeros((len(x), n_labels))
    step = min(len(x), max(8, _CHUNK_CELLS // len(sx)))
    some, other = np.empty((2, step, len(sx)))
    single = bool((weight == 1).all())
    for s in range(0, len(x), step):
        e = min(s + step, len(x))
        d, t = some[:e - s], other[:e - s]
        np.subtract(x[s:e, None], sx, out=d)
        np.multiply(d, d, out=d)
        np.subtract(y[s:e, None], sy, out=t)
        np.multiply(t, t, out=t)
        np.add(d, t, out=d)
        np.sqrt(d, out=d)
        if not single:
            np.multiply(d, weight, out=d)
        sums[s:e, present] = np.add.reduceat(d, starts, axis=1)
    return sums


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the columns, the first one leading, and where each run of equal rows starts in it."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    return order, np.flatnonzero(new)


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _finest_level(x: np.ndarray, y: np.ndarray, n: int, grid: tuple[float, float, float], cell_points: int, block_points: int) -> tuple[int, int]:
    """The level at which about cell_points share a point's cell, and that at which no cell has more than block_points."""
    x0, y0, width = grid
    m = len(x)

    def counts(*columns):
        order, starts = _runs(*columns)
        return np.diff(np.append(starts, len(order)))

    def sharing(c):
        return n * (c * (c - 1)).sum() / max(1, m * (m - 1))

    # No level parts copies.
    enough, block = max(cell_points, 1.5 * sharing(counts(x, y))), None
    for level in range(_DEEPEST + 1):
        c = counts(_cells(x, x0, 2**level / width, level), _cells(y, y0, 2**level / width, level))
        if block is None and c.max() * n <= block_points * m:
            block = level
        if sharing(c) <= enough:
            break
    return level, level if block is None else block


def _grids(scored: DataFrame, group_cols: list[str], tile_rows: int) -> tuple[list[dict], list[tuple]]:
    """Each group's grid, and each label's group and number of points."""
    spark = scored.sparkSession
    found = scored.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n"), F.min("x_val").alias("x0"), F.max("x_val").alias("x1"), F.min("y_val").alias("y0"), F.max("y_val").alias("y1")).collect()
    groups: dict[tuple, list] = {}
    for r in found:
        if r["label"] is not None and all(r[c] is not None for c in group_cols):
            groups.setdefault(tuple(r[c] for c in group_cols), []).append(r)
    grids, total = [], sum(r["n"] for r in found)
    cores = spark.sparkContext.defaultParallelism
    block_points = min(tile_rows, max(4_000, total // (8 * cores)))
    for g, (key, labels) in enumerate(groups.items()):
        x0, y0 = min(r["x0"] for r in labels), min(r["y0"] for r in labels)
        width = max(max(r["x1"] for r in labels) - x0, max(r["y1"] for r in labels) - y0)
        grids.append({"g": g, "key": key, "labels": sorted(labels, key=lambda r: r["label"]), "n": sum(r["n"] for r in labels),
                      "x0": x0, "y0": y0, "width": width, "level": 0, "shift": 0})
    # A few thousand points are measured one by one.
    cut = [g for g in grids if g["n"] > 4 * min(tile_rows, CELL_POINTS) and 0 < g["width"] < math.inf]
    if cut:
        schema = T.StructType([*(scored.schema[c] for c in group_cols), *T._parse_datatype_string("g int, n long, x0 double, y0 double, width double, cell_points long").fields])
        rows = [(*g["key"], g["g"], g["n"], g["x0"], g["y0"], g["width"],
                 min(tile_rows, max(CELL_POINTS, g["n"] // MOST_CELLS, 100 * len(g["labels"])))) for g in cut]
        table = F.broadcast(literal_table(spark, rows, schema))
        some = (scored.join(table, group_cols) if group_cols else scored.crossJoin(table)).where(
            F.pmod(F.xxhash64("pk_col", "x_val", "y_val", F.lit(7)), F.greatest(F.lit(1), F.col("n") / _LOOKED_AT).cast("long")) == 0)

        def levels(points: pa.Table) -> pa.Table:
            first = points.slice(0, 1).to_pylist()[0]
            level, block = _finest_level(*_numbers(points, "x_val", "y_val"), first["n"], (first["x0"], first["y0"], first["width"]), first["cell_points"], block_points)
            return pa.table({"g": pa.array([first["g"]], pa.int32()), "level": pa.array([level], pa.int32()), "shift": pa.array([level - block], pa.int32())})

        for r in some.select("g", "n", "x0", "y0", "width", "cell_points", "x_val", "y_val").groupBy("g").applyInArrow(levels, "g int, level int, shift int").collect():
            grids[r["g"]].update(level=r["level"], shift=r["shift"])
    for g in grids:
        g["scale"] = 2.0**g["level"] / g["width"] if g["level"] else 0.0
    return grids, [(*g["key"], r["label"], g["g"], code, g["x0"], g["y0"], g["scale"], g["level"], g["shift"])
                   for g in grids for code, r in enumerate(g["labels"])]


def _weigher(plan: dict) -> Callable[[pa.Table], pa.Table]:
    """Node weights of each cell and label of a block; a label without points in a cell has none there."""

    def weigh(points: pa.Table) -> pa.Table:
        g = points.column("g")[0].as_py()
        x0, y0, scale, level, _shift, n_labels = plan[g]
        points = points if level > 1 else points.slice(0, 0)  # up to there all cells touch
        code, x, y = _numbers(points, "code", "x_val", "y_val")
        cx, cy = _cells(x, x0, scale, level), _cells(y, y0, scale, level)
        order, starts = _runs(cx, cy, code)
        bx, by = _basis(((x - x0) * scale - cx)[order]), _basis(((y - y0) * scale - cy)[order])
        ends = np.append(starts[1:], len(order))
        weights = {(int(cx[order[s]]), int(cy[order[s]]), int(code[order[s]])): (bx[s:e].T @ by[s:e]).tobytes() for s, e in zip(starts, ends)}
        rows = [(*cell, c) for cell in dict.fromkeys(k[:2] for k in weights) for c in range(n_labels)]
        columns = list(zip(*rows)) or [()] * 3
        return pa.table({"g": pa.array([g] * len(rows), pa.int32()), "code": pa.array(columns[2], pa.int32()), "cx": pa.array(columns[0], pa.int32()),
                         "cy": pa.array(columns[1], pa.int32()), "nodes": pa.array([weights.get(r) for r in rows], pa.binary())})

    return weigh


def _spreader(plan: dict) -> Callable[[pa.Table], pa.Table]:
    """Sums of distances to a label's far points at the nodes of every cell of a group."""

    def spread(cells: pa.Table) -> pa.Table:
        x0, y0, scale, level, shift, _n = plan[cells.column("g")[0].as_py()]
        cx, cy = (v.astype(np.int64) for v in _numbers(cells, "cx", "cy"))
        weights = np.zeros((len(cx), ORDER * ORDER))
        for i, nodes in enumerate(cells.column("nodes")):
            if nodes.is_valid:
                weights[i] = np.frombuffer(nodes.as_buffer())
        sums = far_sums(cx, cy, weights, level) * (2.0**level / scale)
        return pa.table({"g": cells.column("g"), "bx": pa.array(cx >> shift, pa.int32()), "by": pa.array(cy >> shift, pa.int32()), "code": cells.column("code"),
                         "x_val": pa.nulls(len(cx), pa.float64()), "y_val": pa.nulls(len(cx), pa.float64()), "cx": cells.column("cx"), "cy": cells.column("cy"),
                         "nodes": pa.array([row.tobytes() for row in sums], pa.binary())})

    return spread


def _summer(plan: dict, out: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Every point's sum of distances to each label, from its block's points, those around the block and the far sums."""

    def add_up(points: pa.Table, around: pa.Table) -> pa.Table:
        if not len(points):
            return pa.table({"g": pa.array([], pa.int32()), "pk_col": pa.array([], out), "code": pa.array([], pa.int32()), "sums": pa.array([], pa.list_(pa.float64()))})
        x0, y0, scale, level, _shift, n_labels = plan[points.column("g")[0].as_py()]
        is_far = around.column("nodes").is_valid()
        far, edge = around.filter(is_far), around.filter(pc.invert(is_far))
        code, sx, sy = (np.concatenate(both) for both in zip(_numbers(points, "code", "x_val", "y_val"), _numbers(edge, "code", "x_val", "y_val")))
        # Copies are measured once, by their number.
        keys = _key(_cells(sx, x0, scale, level), _cells(sy, y0, scale, level))
        order, starts = _runs(keys, sx, sy, code)
        weight = np.diff(np.append(starts, len(order))).astype(np.float64)
        keys, code, sx, sy = (v[order[starts]] for v in (keys, code, sx, sy))
        points = points.group_by(["g", "pk_col", "code", "x_val", "y_val"]).aggregate([])
        x, y = _numbers(points, "x_val", "y_val")
        cx, cy = _cells(x, x0, scale, level), _cells(y, y0, scale, level)
        order, starts = _runs(cx, cy, x, y)
        place = np.empty(len(x), dtype=np.int64)
        place[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
        x, y, cx, cy = (v[order[starts]] for v in (x, y, cx, cy))
        own, firsts = np.unique(_key(cx, cy), return_index=True)
        fx, fy, fcode = _numbers(far, "cx", "cy", "code")
        forder = np.lexsort((fcode, _key(fx, fy)))
        fkeys, nodes = _key(fx, fy)[forder], far.column("nodes").combine_chunks()
        sums = np.empty((len(x), n_labels))
        for key, s, e in zip(own, firsts, np.append(firsts[1:], len(x))):
            spans = [np.arange(*np.searchsorted(keys, [key + d * 2**32 - 1, key + d * 2**32 + 2])) for d in (-1, 0, 1)]
            near = np.concatenate(spans)
            sums[s:e] = near_sums(x[s:e], y[s:e], sx[near], sy[near], weight[near], code[near], n_labels)
            a, b = np.searchsorted(fkeys, [key, key + 1])
            if a < b:
                at = np.stack([np.frombuffer(nodes[int(i)].as_buffer()).reshape(ORDER, ORDER) for i in forder[a:b]])
                bx, by = _basis((x[s:e] - x0) * scale - cx[s]), _basis((y[s:e] - y0) * scale - cy[s])
                sums[s:e] += ((bx @ at) * by).sum(axis=2).T
        flat = pa.array(sums[place].ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * n_labels, pa.int32()), flat)
        return pa.table({"g": points.column("g"), "pk_col": points.column("pk_col"), "code": points.column("code"), "sums": lists})

    return add_up


def distance_sums(scored: DataFrame, group_cols: Sequence[str], tile_rows: int) -> DataFrame:
    """group cols, pk_col, label and sums, an array of (other, sum_d, cnt) with every label of the point's group.

    scored: group cols, pk_col, label, x_val, y_val. Rows equal in all of these give one row. tile_rows: points of a block,
    about; a task sums one block at a time.
    """
    group_cols, spark = list(group_cols), scored.sparkSession
    scored = scored.select(*group_cols, "pk_col", "label", F.col("x_val").cast("double").alias("x_val"), F.col("y_val").cast("double").alias("y_val"))
    grids, labels = _grids(scored, group_cols, tile_rows)
    plan = {g["g"]: (g["x0"], g["y0"], g["scale"], g["level"], g["shift"], len(g["labels"])) for g in grids}
    named = [scored.schema[c] for c in group_cols]
    label = scored.schema["label"]
    schema = T.StructType([*named, label, *T._parse_datatype_string("g int, code int, x0 double, y0 double, scale double, level int, shift int").fields])
    table = literal_table(spark, labels, schema)
    table = F.broadcast(table) if len(labels) <= BROADCAST_ROW_BOUND else table

    last = F.pow(F.lit(2.0), F.col("level")) - 1
    cell = {v: F.greatest(F.lit(0.0), F.least(last, F.floor((F.col(f"{v}_val") - F.col(f"{v}0")) * F.col("scale")).cast("double"))) for v in "xy"}
    side = F.pow(F.lit(2.0), F.col("shift"))
    located = scored.join(table, [*group_cols, "label"])
    cores = spark.sparkContext.defaultParallelism
    n_parts = max(cores, min(16 * cores, sum(g["n"] for g in grids) // 4_000))
    keys = ["g", "bx", "by"]
    points = located.select("g", F.floor(cell["x"] / side).cast("int").alias("bx"), F.floor(cell["y"] / side).cast("int").alias("by"),
                            "pk_col", "code", "x_val", "y_val").repartition(n_parts, *keys)
    # A point at the edge of its block also counts among those around the blocks beside it.
    blocks = {v: F.sequence(F.floor(F.greatest(F.lit(0.0), cell[v] - 1) / side).cast("int"), F.floor(F.least(last, cell[v] + 1) / side).cast("int")) for v in "xy"}
    edge = located.where("level > 0").select("g", "code", "x_val", "y_val", F.floor(cell["x"] / side).cast("int").alias("_x"), F.floor(cell["y"] / side).cast("int").alias("_y"),
                                             blocks["x"].alias("_xs"), blocks["y"].alias("_ys")).where("size(_xs) > 1 or size(_ys) > 1")
    edge = edge.withColumn("bx", F.explode("_xs")).withColumn("by", F.explode("_ys")).where("bx != _x or by != _y")
    around = edge.select(*[F.col(c).alias(c) for c in (*keys, "code", "x_val", "y_val")], F.lit(None).cast("int").alias("cx"), F.lit(None).cast("int").alias("cy"),
                         F.lit(None).cast("binary").alias("nodes"))
    if any(g["level"] > 1 for g in grids):
        weights = points.groupBy(*keys).applyInArrow(_weigher(plan), "g int, code int, cx int, cy int, nodes binary")
        around = around.union(weights.groupBy("g", "code").applyInArrow(
            _spreader(plan), around.schema).select(*around.columns))
    pk = scored.schema["pk_col"]
    out = T.StructType([T.StructField("g", T.IntegerType()), pk, T.StructField("code", T.IntegerType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])
    sums = points.groupBy(*keys).cogroup(around.repartition(n_parts, *keys).groupBy(*keys)).applyInArrow(_summer(plan, to_arrow_type(pk.dataType)), out)

    others = T.ArrayType(T.StructType([T.StructField("other", label.dataType), T.StructField("cnt", T.DoubleType())]))
    names = literal_table(spark, [(*g["key"], g["g"], [(r["label"], float(r["n"])) for r in g["labels"]]) for g in grids],
                          T.StructType([*named, T.StructField("g", T.IntegerType()), T.StructField("_others", others)]))
    return sums.join(F.broadcast(names) if len(grids) <= BROADCAST_ROW_BOUND else names, "g").select(
        *group_cols, "pk_col", F.col("_others")[F.col("code")]["other"].alias("label"),
        F.zip_with("_others", "sums", lambda o, d: F.struct(o["other"].alias("other"), d.alias("sum_d"), o["cnt"].alias("cnt"))).alias("sums"))
