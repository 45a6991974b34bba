"""Plane geometry as built-in expressions, so every pass stays inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many candidate centres the unrolled ``least`` grows past what codegen handles well,
# and a higher-order ``aggregate`` over the centre array is used instead.
UNROLL_LIMIT = 64
# Centres read from an array column cost more generated code per slot; wider arrays than this
# would exceed what the code generator compiles, so they use ``aggregate`` instead.
ARRAY_UNROLL_LIMIT = 16

# Each arm of the primitive argmin repeats the minimum over all centres, so it serves few centres only.
ARGMIN_LIMIT = 8

INF = float("inf")


def _c(v: Column | float) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def distance(x1: Column | float, y1: Column | float, x2: Column | float, y2: Column | float) -> Column:
    """Euclidean distance written as sqrt(dx*dx + dy*dy), the same formula the SQL checks use."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def is_finite(c: Column) -> Column:
    """Not NULL, not NaN and not +/- infinity."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def usable_xy(x: Column, y: Column) -> Column:
    return is_finite(x) & is_finite(y)


def _candidate(x: Column, y: Column, cid: Column | int, cx: Column | float, cy: Column | float) -> Column:
    cid_col = cid if isinstance(cid, Column) else F.lit(int(cid))
    return F.struct(distance(x, y, cx, cy).alias("dist"), cid_col.cast("int").alias("clust_id"))


def _num(v: float) -> str:
    """An exact double literal in SQL text (the shortest repr round-trips through the cast)."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _dist_sql(x: str, y: str, cx: str, cy: str) -> str:
    return f"sqrt(({x} - {cx}) * ({x} - {cx}) + ({y} - {cy}) * ({y} - {cy}))"


def _least_sql(cands: list[str]) -> str:
    return cands[0] if len(cands) == 1 else f"least({', '.join(cands)})"


def _argmin_sql(dists: list[str], ids: list[str]) -> str:
    """named_struct(dist, clust_id) of the smallest distance, ties to the first listed id.

    Distances are plain doubles: m = least(d1..dk) skips NULLs, and the first d_i equal to m
    names the cluster. Repeated d_i are computed once by subexpression elimination, so this
    stays a primitive, generated-code loop with no per-candidate structs.
    """
    m = _least_sql(dists)
    if len(dists) == 1:
        cid = ids[0]
    else:
        whens = " ".join(f"WHEN {d} = {m} THEN {i}" for d, i in zip(dists, ids))
        cid = f"CASE {whens} END"
    return f"named_struct('dist', {m}, 'clust_id', CAST({cid} AS INT))"


def nearest_centre(x: Column | str, y: Column | str, centres: Sequence[tuple[int, float, float]]) -> Column:
    """Struct (dist, clust_id) of the nearest of fixed centres; ties go to the lowest clust_id.

    Structs compare field by field, so ``least`` over (dist, clust_id) is the argmin with the
    tie rule built in. Centres with a missing coordinate must be left out by the caller.
    With column names the whole expression is written as SQL text and parsed in one call,
    which keeps the per-pass planning cost of an iterative job low.
    """
    if isinstance(x, str) and isinstance(y, str) and centres and len(centres) <= UNROLL_LIMIT:
        ordered = sorted(centres, key=lambda c: int(c[0]))
        dists = [_dist_sql(x, y, _num(cx), _num(cy)) for _cid, cx, cy in ordered]
        if len(ordered) > ARGMIN_LIMIT:
            return F.expr(_least_sql([f"named_struct('dist', {d}, 'clust_id', {int(c[0])})" for d, c in zip(dists, ordered)]))
        return F.expr(_argmin_sql(dists, [str(int(c[0])) for c in ordered]))
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    if not centres:
        return F.lit(None).cast("struct<dist:double,clust_id:int>")
    cands = [_candidate(x, y, cid, cx, cy) for cid, cx, cy in centres]
    if len(cands) == 1:
        return cands[0]
    if len(cands) <= UNROLL_LIMIT:
        return F.least(*cands)
    arr = F.array(*[F.struct(F.lit(int(c)).alias("i"), F.lit(float(a)).alias("x"), F.lit(float(b)).alias("y"))
                    for c, a, b in centres])
    return nearest_in_array(x, y, arr, len(centres))


def nearest_in_array(x: Column | str, y: Column | str, arr: Column | str, max_len: int) -> Column:
    """Argmin over an array<struct<i:int, x:double, y:double>> column of centres.

    Arrays come from a broadcast table of per-group centres. Short arrays are unrolled with
    ``get`` (NULL past the end, and ``least`` skips NULLs); long ones use ``aggregate``.
    """
    if all(isinstance(c, str) for c in (x, y, arr)) and 0 < max_len <= ARRAY_UNROLL_LIMIT:
        cands = []
        for i in range(max_len):
            c = f"get({arr}, {i})"
            cands.append(f"IF({c} IS NULL, NULL, named_struct('dist', {_dist_sql(x, y, c + '.x', c + '.y')}, "
                         f"'clust_id', {c}.i))")
        return F.expr(_least_sql(cands))
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    arr = F.col(arr) if isinstance(arr, str) else arr
    if max_len <= 0:
        return F.lit(None).cast("struct<dist:double,clust_id:int>")
    if max_len <= ARRAY_UNROLL_LIMIT:
        cands = []
        for i in range(max_len):
            c = F.get(arr, i)
            cands.append(F.when(c.isNotNull(), _candidate(x, y, c["i"], c["x"], c["y"])))
        return cands[0] if len(cands) == 1 else F.least(*cands)
    empty = F.lit(None).cast("struct<dist:double,clust_id:int>")

    def step(acc: Column, c: Column) -> Column:
        cand = _candidate(x, y, c["i"], c["x"], c["y"])
        return F.when(acc.isNull() | (cand < acc), cand).otherwise(acc)

    return F.aggregate(arr, empty, step)
