"""Exact and sampled silhouette coefficients over labelled 2-D points.

The exact score needs every point's mean distance to every cluster of its group. ``distance_sums`` adds these up cell by
cell, in time that grows with the number of points; a, b and s then follow from each point's own row.

``sampled_silhouette`` scores a sample of points against a weighted sample of neighbours, whose pairs are tiled:

* Per group (a scheme, a site, a run), both sides are split by key hash into B blocks, with B
  chosen from the group's size so that a tile holds at most ``tile_rows`` rows per side, and
  tiles shrink only as far as needed to give every core several of them (large tiles mean less
  replication and fewer partial rows).
* Each row of one side is replicated to the B tiles of its block row, and each row of the other
  side to the B tiles of its block column; a cogroup brings one tile pair to one task.
* The task computes all distances of its tile with NumPy, in bounded chunks, and emits per point
  and per neighbouring label the sum of distances and the count: rows x labels, not rows x rows.
* Spark adds the partial sums of the B tiles of each point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointclust.functions.hashing import unit_hash
from pointclust.functions.literals import literal_table
from pointclust.operators.distance_sums import distance_sums
from pointclust.operators.joins import broadcast_if_small

DEFAULT_TILE_ROWS = 32768
_MIN_TILE_ROWS = 256
_CHUNK_CELLS = 65_536


def _tile_kernel(group_names: list[str], out_schema: T.StructType):
    names = [f.name for f in out_schema.fields]

    def kernel(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({n: pd.Series(dtype=object) for n in names})
        codes, uniques = pd.factorize(right["label"], sort=True)
        n_lab = len(uniques)
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        starts = np.searchsorted(codes, np.arange(n_lab))
        w = right["w"].to_numpy(dtype=np.float64)[order]
        weighted = not np.all(w == 1.0)
        counts = np.bincount(codes, weights=w, minlength=n_lab)
        xr = right["x_val"].to_numpy(dtype=np.float64)[order]
        yr = right["y_val"].to_numpy(dtype=np.float64)[order]
        xl = left["x_val"].to_numpy(dtype=np.float64)
        yl = left["y_val"].to_numpy(dtype=np.float64)
        # Chunks of about _CHUNK_CELLS distances stay in cache; sums per label are contiguous
        # slices of the label-sorted neighbours.
        step = max(8, _CHUNK_CELLS // max(1, len(right)))
        sums = np.empty((len(left), n_lab))
        buf = np.empty((min(step, len(left)), len(right)))
        tmp = np.empty_like(buf)
        for s in range(0, len(left), step):
            e = min(s + step, len(left))
            d, t = buf[: e - s], tmp[: e - s]
            np.subtract(xl[s:e, None], xr[None, :], out=d)
            np.multiply(d, d, out=d)
            np.subtract(yl[s:e, None], yr[None, :], out=t)
            np.multiply(t, t, out=t)
            np.add(d, t, out=d)
            np.sqrt(d, out=d)
            if weighted:
                np.multiply(d, w[None, :], out=d)
            sums[s:e] = np.add.reduceat(d, starts, axis=1)
        m = len(left)
        out = {}
        for g in group_names:
            out[g] = np.repeat(left[g].to_numpy(), n_lab)
        out["pk_col"] = np.repeat(left["pk_col"].to_numpy(), n_lab)
        out["label"] = np.repeat(left["label"].to_numpy(), n_lab)
        out["other"] = np.tile(np.asarray(uniques), m)
        out["sum_d"] = sums.ravel()
        out["cnt"] = np.tile(counts, m)
        return pd.DataFrame(out, columns=names)

    return kernel


def pair_sums(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    neighbours: DataFrame | None = None,
    tile_rows: int = DEFAULT_TILE_ROWS,
) -> DataFrame:
    """Per point and neighbouring label: total distance and (weighted) count of neighbours.

    scored: group cols, pk_col, label, x_val, y_val. neighbours: group cols, label, x_val, y_val
    and a weight w (default: scored itself with w = 1, so a point meets itself at distance 0).
    Returns group cols, pk_col, label, other, sum_d, cnt.
    """
    group_cols = list(group_cols)
    spark = scored.sparkSession
    if neighbours is None:
        return distance_sums(scored, group_cols, tile_rows).select(*group_cols, "pk_col", "label", F.inline("sums"))
    neighbours = neighbours.select(*[F.col(c).alias(c) for c in [*group_cols, "label", "x_val", "y_val"]],
                                   F.xxhash64("label", "x_val", "y_val", F.lit(1)).alias("_h"),
                                   F.col("w").cast("double").alias("w"))
    left = scored.select(*group_cols, "pk_col", "label", "x_val", "y_val")

    # Block counts from group sizes: one small aggregate, groups x 2 numbers on the driver.
    nl = left.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nl"))
    nr = neighbours.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nr"))
    sizes = (nl.join(nr, group_cols, "inner") if group_cols else nl.crossJoin(nr)).collect()
    # Tiles of at most tile_rows per side, sized so that there are about 16 tiles per core: the
    # tile stage moves little data but does all the work, so it needs many balanced tasks, and
    # tiles no smaller than that keep replication and partial rows low.
    cores = max(1, spark.sparkContext.defaultParallelism)

    def tiles(t):
        return sum(math.ceil(r["_nl"] / t) * math.ceil(r["_nr"] / t) for r in sizes)

    work = sum(r["_nl"] * r["_nr"] for r in sizes)
    tile_rows = int(max(_MIN_TILE_ROWS, min(tile_rows, math.sqrt(work / (16 * cores)) if work else tile_rows)))
    n_tiles = max(1, tiles(tile_rows))
    rows = [(*[r[c] for c in group_cols], max(1, math.ceil(r["_nl"] / tile_rows)),
             max(1, math.ceil(r["_nr"] / tile_rows))) for r in sizes]
    btab_schema = T.StructType([scored.schema[c] for c in group_cols]
                               + [T.StructField("_bl", T.IntegerType()), T.StructField("_br", T.IntegerType())])
    btab = F.broadcast(literal_table(spark, rows, btab_schema))

    def with_blocks(df):
        return df.crossJoin(btab) if not group_cols else df.join(btab, group_cols, "inner")

    lb = with_blocks(left).select(
        *group_cols, "pk_col", "label", "x_val", "y_val",
        F.pmod(F.xxhash64("pk_col"), F.col("_bl")).cast("int").alias("_lb"),
        F.explode(F.sequence(F.lit(0), F.col("_br") - 1)).alias("_rb"),
    )
    rb = with_blocks(neighbours).select(
        *group_cols, "label", "x_val", "y_val", "w",
        F.explode(F.sequence(F.lit(0), F.col("_bl") - 1)).alias("_lb"),
        F.pmod(F.col("_h"), F.col("_br")).cast("int").alias("_rb"),
    )
    label_type = scored.schema["label"].dataType
    out_schema = T.StructType(
        [scored.schema[c] for c in group_cols]
        + [scored.schema["pk_col"],
           T.StructField("label", label_type),
           T.StructField("other", label_type),
           T.StructField("sum_d", T.DoubleType()),
           T.StructField("cnt", T.DoubleType())]
    )
    keys = [*group_cols, "_lb", "_rb"]
    n_parts = max(1, min(2 * n_tiles, 64 * cores))
    lb = lb.repartition(n_parts, *keys)
    rb = rb.repartition(n_parts, *keys)
    tiles = lb.groupBy(*keys).cogroup(rb.groupBy(*keys)).applyInPandas(
        _tile_kernel(group_cols, out_schema), out_schema)
    return tiles.groupBy(*group_cols, "pk_col", "label", "other").agg(
        F.sum("sum_d").alias("sum_d"), F.sum("cnt").alias("cnt"))


def point_scores(sums: DataFrame, group_cols: Sequence[str] = (), include_self: bool = True) -> DataFrame:
    """Per point: a, b (with other_id, its label) and s from pair_sums output."""
    rows = sums.groupBy(*group_cols, "pk_col", "label").agg(F.collect_list(F.struct("other", "sum_d", "cnt")).alias("sums"))
    return _scores(rows, group_cols, include_self)


def _scores(points: DataFrame, group_cols: Sequence[str], include_self: bool) -> DataFrame:
    """The same from one row per point, with an array of its sums.

    include_self=True keeps the point's zero distance to itself in a (a one-point cluster has
    a = 0 and s = 1 when another cluster exists). include_self=False is the textbook score: a
    leaves the point out, and a point alone in its cluster has s = 0.
    s = (b - a) / max(a, b), 0 when a = b = 0, NULL when there is no other cluster.
    """
    own = F.get(F.filter("sums", lambda v: v["other"] == F.col("label")), 0)
    others = F.filter("sums", lambda v: (v["other"] != F.col("label")) & (v["cnt"] > 0))
    nearest = F.array_min(F.transform(others, lambda v: F.struct((v["sum_d"] / v["cnt"]).alias("b"), v["other"].alias("other_id"))))
    per = points.select(*group_cols, "pk_col", "label", own.alias("_own"), nearest.alias("_nb"))
    own_sum = F.coalesce(F.col("_own")["sum_d"], F.lit(0.0))
    own_cnt = F.coalesce(F.col("_own")["cnt"], F.lit(0.0))
    if include_self:
        a = F.when(own_cnt > 0, own_sum / own_cnt).otherwise(F.lit(0.0))
        alone = F.lit(False)
    else:
        a = F.when(own_cnt > 1, own_sum / (own_cnt - 1)).otherwise(F.lit(0.0))
        alone = own_cnt <= 1
    per = per.select(*group_cols, "pk_col", F.col("label").alias("clust_id"), a.alias("a"),
                     F.col("_nb")["b"].alias("b"), F.col("_nb")["other_id"].alias("other_id"),
                     alone.alias("_alone"))
    s = (
        F.when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when(F.col("_alone"), F.lit(0.0))
        .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    )
    return per.withColumn("s", s).drop("_alone")


def silhouette_samples(scored: DataFrame, group_cols: Sequence[str] = (), include_self: bool = True,
                       tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """group cols, pk_col, clust_id, a, b, other_id, s for every scored point."""
    return _scores(distance_sums(scored, group_cols, tile_rows), group_cols, include_self)


def label_counts(labelled: DataFrame, group_cols: Sequence[str] = (), label: str = "label") -> DataFrame:
    """Distinct non-NULL labels per group (may be fewer than a labelling was meant to have)."""
    return labelled.groupBy(*group_cols).agg(F.count_distinct(F.col(label)).alias("k"))


def silhouette_score(scored: DataFrame, k_counts: DataFrame | None = None, group_cols: Sequence[str] = (),
                     include_self: bool = True, tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """group cols, k, silhouette: the unweighted mean of s over points with a non-NULL s.

    k_counts (group cols, k) says how many labels each group has, counted where the caller
    defines it (before the coordinate filter); it defaults to the labels of the scored rows.
    Groups present in k_counts without scored rows get a NULL silhouette. Ungrouped, the result
    is always one row, (0, NULL) for no rows.
    """
    group_cols = list(group_cols)
    samples = silhouette_samples(scored, group_cols, include_self, tile_rows)
    mean = samples.groupBy(*group_cols).agg(F.avg("s").alias("silhouette"))
    if k_counts is None:
        k_counts = label_counts(scored, group_cols)
    if not group_cols:
        spark = scored.sparkSession
        kk = k_counts.select(F.col("k").cast("long").alias("k"))
        one = spark.range(1).select(F.lit(1).alias("_j"))
        out = one.join(kk.withColumn("_j", F.lit(1)), "_j", "left").join(
            mean.withColumn("_j", F.lit(1)), "_j", "left")
        return out.select(F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("k"),
                          F.col("silhouette").cast("double").alias("silhouette"))
    out = k_counts.join(mean, group_cols, "left")
    return out.select(*group_cols, F.col("k").cast("long").alias("k"), F.col("silhouette"))


def sampled_silhouette(
    scored: DataFrame,
    group_cols: Sequence[str],
    *,
    fraction: float = 0.01,
    seed: int = 42,
    exact_below: int = 10_000,
    min_sample: int = 4_000,
    neighbour_cap: int = 20_000,
    tile_rows: int = DEFAULT_TILE_ROWS,
) -> DataFrame:
    """Silhouette estimate per group from a sample of its points.

    Groups under exact_below points are scored exactly. Larger ones score a hash sample of
    points (each point of a group has the same inclusion chance, max(fraction, min_sample / n))
    against a hash sample of at most about neighbour_cap points per cluster, weighted by the
    inverse sampling rate. Returns group cols, silhouette, n_scored.
    """
    group_cols = list(group_cols)
    spark = scored.sparkSession
    sizes = scored.groupBy(*group_cols, "label").agg(F.count(F.lit(1)).alias("_m"))
    gsize = sizes.groupBy(*group_cols).agg(F.sum("_m").alias("_n"))
    rates = sizes.join(gsize, group_cols, "inner").select(
        *group_cols, "label",
        F.when(F.col("_n") < exact_below, F.lit(1.0))
         .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(float(fraction)), F.lit(float(min_sample)) / F.col("_n"))))
         .alias("_p"),
        F.when(F.col("_n") < exact_below, F.lit(1.0))
         .otherwise(F.least(F.lit(1.0), F.lit(float(neighbour_cap)) / F.col("_m"))).alias("_q"),
    )
    rated = scored.join(broadcast_if_small(rates), [*group_cols, "label"], "inner")
    left = rated.where(unit_hash(seed, "point", F.col("pk_col")) < F.col("_p")).select(
        *group_cols, "pk_col", "label", "x_val", "y_val")
    nb = rated.where(unit_hash(seed, "neighbour", F.col("pk_col")) < F.col("_q")).select(
        *group_cols, "label", "x_val", "y_val", (F.lit(1.0) / F.col("_q")).alias("w"))
    sums = pair_sums(left, group_cols, neighbours=nb, tile_rows=tile_rows)
    samples = point_scores(sums, group_cols, include_self=True)
    return samples.groupBy(*group_cols).agg(
        F.avg("s").alias("silhouette"), F.count("s").alias("n_scored"))


def scored_rows(labelled: DataFrame, label: str | Column = "clust_id") -> DataFrame:
    """Rows a silhouette can use: non-NULL label and finite coordinates."""
    from pointclust.functions.geometry import usable_xy

    lab = F.col(label) if isinstance(label, str) else label
    return labelled.withColumn("label", lab).where(
        F.col("label").isNotNull() & usable_xy(F.col("x_val"), F.col("y_val")))
