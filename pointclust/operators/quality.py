"""Data-quality summaries of raw survey rows, before any clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.functions.geometry import is_finite
from pointclust.functions.text import known_role, norm_site, role_or_unknown

MICROS_PER_HOUR = 3_600_000_000


def lag_micros(recorded: Column, loaded: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", recorded, loaded)


def point_quality_by_site(raw: DataFrame, lag_hours: float = 48.0) -> DataFrame:
    """Per site: all rows, distinct points, repeats, and counts of unusable or late rows.

    Rows sharing a point_id are exact copies, so the distinct rows of a site are its distinct
    point_ids; the first aggregate collapses copies and the second sums per site.
    """
    lag = int(lag_hours * MICROS_PER_HOUR)
    per_point = raw.groupBy(norm_site(F.col("site_code")).alias("site_code"), "point_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("x_val").alias("x_val"), F.first("y_val").alias("y_val"),
        F.first("person_role").alias("person_role"),
        F.first("recorded_at").alias("recorded_at"), F.first("loaded_at").alias("loaded_at"),
    )
    x, y = F.col("x_val"), F.col("y_val")
    null_coord = x.isNull() | y.isNull()
    nonfinite = ~null_coord & ~(is_finite(x) & is_finite(y))

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return per_point.groupBy("site_code").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_points"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_repeat_rows"),
        n(null_coord).alias("n_null_coord"),
        n(nonfinite).alias("n_nonfinite"),
        n(known_role(F.col("person_role")).isNull()).alias("n_no_role"),
        n(lag_micros(F.col("recorded_at"), F.col("loaded_at")) > F.lit(lag)).alias("n_late"),
    )


def quarantine_reason(x: Column, y: Column) -> Column:
    return (F.when(x.isNull() | y.isNull(), F.lit("null_coordinate"))
            .when(~(is_finite(x) & is_finite(y)), F.lit("nonfinite_coordinate")))


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, one per point_id; quarantine: point_id, site_code as stored, reason)."""
    rows = raw.dropDuplicates(["point_id"]).withColumn(
        "reason", quarantine_reason(F.col("x_val"), F.col("y_val")))
    usable = rows.where(F.col("reason").isNull()).drop("reason")
    bad = rows.where(F.col("reason").isNotNull()).select("point_id", "site_code", "reason")
    return usable, bad


def late_loaded(raw: DataFrame, lag_hours: float = 48.0) -> DataFrame:
    """Per site and UTC month of recorded_at: late rows and the largest lag in hours."""
    lag = int(lag_hours * MICROS_PER_HOUR)
    # Copies of a row share point_id and timestamps, so the late filter runs before the
    # deduplication and only late rows are shuffled.
    rows = raw.select(
        "point_id",
        norm_site(F.col("site_code")).alias("site_code"),
        F.trunc(F.to_date("recorded_at"), "month").alias("month"),
        lag_micros(F.col("recorded_at"), F.col("loaded_at")).alias("_lag"),
    ).where(F.col("_lag") > F.lit(lag)).dropDuplicates(["point_id"])
    return rows.groupBy("site_code", "month").agg(
        F.count(F.lit(1)).alias("n_late"),
        (F.max("_lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"))


def role_counts_by_site(raw: DataFrame) -> DataFrame:
    rows = raw.select(
        norm_site(F.col("site_code")).alias("site_code"),
        role_or_unknown(F.col("person_role")).alias("role"), "point_id").dropDuplicates(["point_id"])
    return rows.groupBy("site_code", "role").agg(F.count(F.lit(1)).alias("n"))


def approx_points_per_site(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per site: one partial sketch per partition, no row shuffle."""
    return raw.groupBy(norm_site(F.col("site_code")).alias("site_code")).agg(
        F.approx_count_distinct("point_id", rsd).alias("approx_points"))


def approx_quantiles(points: DataFrame, qs=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of x and y per site (rank error about n / accuracy)."""
    qarr = F.array(*[F.lit(q) for q in qs])
    agg = points.groupBy("site_code").agg(
        F.percentile_approx("x_val", qarr, accuracy).alias("_x"),
        F.percentile_approx("y_val", qarr, accuracy).alias("_y"))
    names = [f"p{int(round(q * 100)):02d}" for q in qs]
    return agg.select("site_code", *[F.col("_x")[i].alias(f"x_{n}") for i, n in enumerate(names)],
                      *[F.col("_y")[i].alias(f"y_{n}") for i, n in enumerate(names)])
