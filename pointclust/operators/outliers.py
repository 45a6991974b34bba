"""K-means that keeps each group's farthest points from pulling its centres.

While centres move far, each pass ranks distances anew over all points. Once they move little, only points near a border between
clusters or near the cut to the outliers can change their place: until a centre has gone farther than a chosen reach, passes need
nothing but these few and the sums of all others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from pointclust.functions.geometry import distance, nearest_in_array
from pointclust.functions.literals import literal_table
from pointclust.operators.kmeans import CENTRE_STRUCT, Centre

#: Groups up to this size are ranked from the lower bound of the cut upwards; larger ones only between two bounds.
RANKED_WHOLE = 100_000
#: Distance of the bounds from the cut, as a share of the group; the quantiles are ten times as exact.
MARGIN, ACCURACY = 0.001, 10_000
#: Points near a border or the cut that one task may take for a group: an eighth of the group, within these bounds.
NEAR_LEAST, NEAR_MOST = 20_000, 1_000_000
#: Choices of a reach, as multiples of the last pass's longest move.
REACHES = [2.0**n for n in range(8)]


def _placed(points: DataFrame, group: str, state: dict, suffix: str = "") -> DataFrame:
    """Label, distance and outlier mark of every point, by its group's centres and cut (distance and key of the last outlier)."""
    names = [f"clust_id{suffix}", f"dist{suffix}", f"is_outlier{suffix}"]
    schema = T.StructType([points.schema[group], T.StructField("_centres", T.ArrayType(CENTRE_STRUCT)),
                           T.StructField("_cut", T.DoubleType()), T.StructField("_cut_key", points.schema["pk_col"].dataType)])
    table = literal_table(points.sparkSession, [(g, centres, *cut) for g, (centres, cut) in state.items()], schema)
    near = points.join(F.broadcast(table), group).withColumn(
        "_near", nearest_in_array("x_val", "y_val", "_centres", max(len(c) for c, _ in state.values())))
    beyond = (F.col("_near.dist") > F.col("_cut")) | ((F.col("_near.dist") == F.col("_cut")) & (F.col("pk_col") >= F.col("_cut_key")))
    return near.select(*points.columns, F.col("_near.clust_id").alias(names[0]), F.col("_near.dist").alias(names[1]),
                       F.coalesce(beyond, F.lit(False)).alias(names[2]))


def _cuts(points: DataFrame, group: str, centres: dict, one_in: int) -> dict:
    """Distance and key of the last outlier of each group: the farthest points, larger keys first among equals.

    Quantiles bound the cut from both sides, so that only a small share of a large group is ranked.
    """
    placed = _placed(points, group, {g: (c, (None, None)) for g, c in centres.items()})
    share = 1 - 1 / one_in
    bounds = placed.groupBy(group).agg(
        F.floor(F.count("*") / one_in).alias("wanted"), F.count("*").alias("size"),
        F.percentile_approx("dist", [max(share - MARGIN, 0.0), min(share + MARGIN, 1.0)], ACCURACY).alias("bound"))
    high = F.when(F.col("size") > RANKED_WHOLE, F.col("bound")[1]).otherwise(F.lit(float("inf")))
    rows = bounds.where("wanted > 0").select(group, "wanted", F.col("bound")[0].alias("low"), high.alias("high"))
    top = placed.join(F.broadcast(rows), group).where("dist >= low")
    above = top.groupBy(group).agg(F.count_if(F.col("dist") > F.col("high")).alias("above"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("dist"), F.desc("pk_col")))
    last = top.where("dist <= high").withColumn("place", place).join(F.broadcast(above), group).where("place = wanted - above")
    return {r[0]: (r[1], r[2]) for r in last.select(group, "dist", "pk_col").collect()}


def _farthest(dist: np.ndarray, keys: np.ndarray, wanted: int) -> tuple[np.ndarray, tuple]:
    """Which points are the farthest, larger keys first among equals, and the distance and key of the last of them."""
    if not wanted:
        return np.zeros(len(dist), dtype=bool), (None, None)
    cut = np.partition(dist, len(dist) - wanted)[len(dist) - wanted]
    out, ties = dist > cut, np.flatnonzero(dist == cut)
    last = ties[np.argsort(keys[ties])][np.count_nonzero(out) - wanted:]
    out[last] = True
    return out, (float(cut), keys[last[0]])


def _shift(a: list[Centre], b: list[Centre]) -> float:
    """The longest way of a centre from one state to another."""
    return max(float(np.hypot(p[1] - q[1], p[2] - q[2])) for p, q in zip(a, b))


def _continuer(runs: dict, key_type: pa.DataType) -> Callable[[tuple, pa.Table], pa.Table]:
    """Further passes of a group with the points near its borders and its cut, until a centre has gone farther than the reach."""

    def go_on(group: tuple, near: pa.Table) -> pa.Table:
        n, start, before, reach, far, wanted = runs[group[0].as_py()]
        x, y, keys = (near.column(c).to_numpy() for c in ("x_val", "y_val", "pk_col"))

        def placed(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
            best, at = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
            for i, (cx, cy) in enumerate(centres):
                d = np.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))
                np.copyto(at, i, where=d < best)
                np.minimum(best, d, out=best)
            return at, *_farthest(best, keys, wanted)

        now, (at, out, _cut) = start, placed(before)
        while True:
            new_at, new_out, cut = placed(now)
            changed = bool((new_at != at).any() or (new_out != out).any())
            inside = new_at[~new_out]
            sums = far + np.stack([np.bincount(inside, v, len(now)) for v in (x[~new_out], y[~new_out], None)], axis=1)
            moved = np.where(sums[:, 2:] > 0, sums[:, :2] / np.maximum(sums[:, 2:], 1), now)
            if not changed or np.hypot(*(moved - start).T).max() > reach:
                break
            now, at, out = moved, new_at, new_out
        return pa.table({"n": pa.array([n], pa.int32()), "changed": pa.array([changed]), "cut": pa.array([cut[0]], pa.float64()), "cut_key": pa.array([cut[1]], key_type),
                         "at": pa.array([now.ravel()], pa.list_(pa.float64())), "moved": pa.array([moved.ravel()], pa.list_(pa.float64()))})

    return go_on


def _near_passes(points: DataFrame, group: str, current: dict, before: dict, sizes: dict, one_in: int) -> dict:
    """Passes of the groups in which few points can change their place: whether the last one changed any, its centres and cut, and where they move.

    A centre's move by some distance changes no point's distance, and no group's cut, by more than that.
    """
    keys, key = list(current), points.schema["pk_col"]
    fields = lambda **kinds: T.StructType([points.schema[group], *(T.StructField(n, t) for n, t in kinds.items())])
    moves = {g: _shift(current[g], before[g][0]) * (1 + 1e-9) + 1e-9 for g in keys}
    centres = T.ArrayType(CENTRE_STRUCT)

    def measured(reach: dict) -> DataFrame:
        """Every point with its cluster and the least reach at which it can change its place."""
        table = literal_table(points.sparkSession, [(g, current[g], before[g][1][0], moves[g], r) for g, r in reach.items()],
                              fields(_centres=centres, _cut=T.DoubleType(), _move=T.DoubleType(), _reach=T.DoubleType()))
        away = F.array_sort(F.transform("_centres", lambda c: F.struct(distance(F.col("x_val"), F.col("y_val"), c["x"], c["y"]).alias("dist"), c["i"].alias("i"))))
        near = points.join(F.broadcast(table), group).withColumn("_away", away).withColumn("dist", F.col("_away")[0]["dist"])
        border = F.get("_away", 1)["dist"] - F.col("dist")
        return near.withColumn("clust_id", F.col("_away")[0]["i"]).withColumn("_needs", F.least(border, F.abs(F.col("dist") - F.col("_cut")) - F.col("_move")) / 2)

    counts = measured(dict.fromkeys(keys, 0.0)).groupBy(group).agg(F.array(*[F.count_if(F.col("_needs") <= F.col("_move") * r) for r in REACHES]))
    reach = {}
    for g, found in counts.collect():
        share = min(max(NEAR_LEAST, sizes[g] // 8), NEAR_MOST)
        reach |= {g: moves[g] * r for r, n in zip(REACHES, found) if n <= share}
    if not reach:
        return {}
    seen = measured(reach)
    stays = F.coalesce(F.col("_needs") > F.col("_reach"), F.lit(True))
    inside = F.coalesce(F.col("dist") < F.col("_cut"), F.lit(True))
    far = {g: np.zeros((len(current[g]), 3)) for g in reach}
    wanted = {g: sizes[g] // one_in for g in reach}
    for g, i, sx, sy, n, out in seen.where(stays).groupBy(group, "clust_id").agg(
            *(F.sum(F.when(inside, F.col(c))) for c in ("x_val", "y_val")), F.count_if(inside), F.count_if(~inside)).collect():
        far[g][[c[0] for c in current[g]].index(i)] = (sx or 0.0, sy or 0.0, n)
        wanted[g] -= out
    plain = lambda cs: np.array([c[1:] for c in cs], dtype=np.float64)
    runs = {g: (n, plain(current[g]), plain(before[g][0]), reach[g], far[g], wanted[g]) for n, g in enumerate(keys) if g in reach}
    result = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("changed", T.BooleanType()), T.StructField("cut", T.DoubleType()),
                           T.StructField("cut_key", key.dataType), *(T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("at", "moved"))])
    ended, tasks = {}, min(len(runs), 4 * points.sparkSession.sparkContext.defaultParallelism)
    for r in seen.where(~stays).select(group, "pk_col", "x_val", "y_val").repartition(tasks, group).groupBy(group).applyInArrow(
            _continuer(runs, to_arrow_type(key.dataType)), result).collect():
        g = keys[r.n]
        named = lambda flat: [(c[0], *xy) for c, xy in zip(current[g], np.reshape(flat, (-1, 2)).tolist())]
        ended[g] = r.changed, (named(r["at"]), (r.cut, r.cut_key)), named(r.moved)
    return ended


def trimmed_kmeans(points: DataFrame, group: str, centres: list[Centre], one_in: int) -> DataFrame:
    """``points`` with clust_id, is_outlier and dist, each group clustered by itself from the same centres.

    points: the group's column, pk_col (unique), x_val, y_val, best as a stored table, for it is read many times. In each pass every point gets its nearest centre (ties to the
    lowest id), one in ``one_in`` points of a group, those farthest from their centres, are outliers, and each centre moves to
    the mean of its other points. It ends when a pass changes no label and no outlier. ``dist`` is measured to the final centres.
    The driver holds a few centres and one cut per group.
    """
    if one_in < 2:
        raise ValueError("one_in must be at least 2")
    if not centres:
        raise ValueError("no centre has both coordinates")
    sizes = {r[0]: r[1] for r in points.groupBy(group).count().collect()}
    current = {g: sorted(centres) for g in sizes}
    running, before, final = set(current), {}, {}
    while running:
        near = _near_passes(points, group, {g: current[g] for g in running}, before, sizes, one_in) if before else {}
        for g, (changes, before[g], current[g]) in near.items():
            if not changes:
                final[g] = current[g]
                running.discard(g)
        moving = {g: current[g] for g in running if g not in near}
        if not moving:
            continue
        cuts = _cuts(points, group, moving, one_in)
        state = {g: (c, cuts.get(g, (None, None))) for g, c in moving.items()}
        placed = _placed(points, group, state)
        if before:
            placed = _placed(placed, group, {g: before[g] for g in moving}, "_before")
            changed = F.count_if(F.expr("clust_id <> clust_id_before or is_outlier <> is_outlier_before"))
        else:
            changed = F.count("*")
        inside = ~F.col("is_outlier")
        means: dict = {g: {} for g in moving}
        changes = dict.fromkeys(moving, 0)
        for r in placed.groupBy(group, "clust_id").agg(
                F.avg(F.when(inside, F.col("x_val"))), F.avg(F.when(inside, F.col("y_val"))), changed).collect():
            changes[r[0]] += r[4]
            if r[2] is not None:
                means[r[0]][r[1]] = (r[2], r[3])
        for g in moving:
            moved = [(i, *means[g].get(i, (x, y))) for i, x, y in moving[g]]
            before[g], current[g] = state[g], moved
            if not changes[g]:
                final[g] = moved
                running.discard(g)
    if not final:
        return points.select("*", F.lit(None).cast("int").alias("clust_id"), F.lit(False).alias("is_outlier"), F.lit(None).cast("double").alias("dist"))
    schema = T.StructType([points.schema[group], *[T.StructField(n, t) for n, t in (
        ("clust_id", T.IntegerType()), ("_x", T.DoubleType()), ("_y", T.DoubleType()))]])
    ends = literal_table(points.sparkSession, [(g, *c) for g, moved in final.items() for c in moved], schema)
    return _placed(points, group, before).drop("dist").join(F.broadcast(ends), [group, "clust_id"]).select(
        *points.columns, "clust_id", "is_outlier", distance(F.col("x_val"), F.col("y_val"), F.col("_x"), F.col("_y")).alias("dist"))
