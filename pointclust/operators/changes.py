"""Change feeds: redeliveries, the latest change per point, upserts and version history.

Every rule here is an aggregate or a window keyed by change_id or point_id. "Latest" is the
largest (changed_at, change_id), which makes the merge order-independent and idempotent: a
redelivered or late change can never override a newer one, and applying a feed twice changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAYLOAD = ["point_id", "site_code", "op", "x_val", "y_val", "person_role", "changed_at"]


def normalise_op(df: DataFrame) -> DataFrame:
    return df.withColumn("op", F.lower(F.trim(F.col("op"))))


def first_deliveries(point_changes: DataFrame) -> DataFrame:
    """One row per change_id from its first delivery (smallest arrived_at, then delivery_id)."""
    first = point_changes.groupBy("change_id").agg(
        F.min(F.struct("arrived_at", "delivery_id", *PAYLOAD)).alias("_f"))
    out = first.select(
        "change_id", F.col("_f.delivery_id").alias("delivery_id"),
        *[F.col(f"_f.{c}").alias(c) for c in ["point_id", "site_code"]],
        F.lower(F.trim(F.col("_f.op"))).alias("op"),
        *[F.col(f"_f.{c}").alias(c) for c in ["x_val", "y_val", "person_role", "changed_at"]],
        F.col("_f.arrived_at").alias("arrived_at"),
    )
    return out


def latest_change_per_point(point_changes: DataFrame) -> DataFrame:
    """point_id and its deciding change: of all changes as first delivered, the largest (changed_at, change_id)."""
    last = first_deliveries(point_changes).groupBy("point_id").agg(F.max(F.struct(
        "changed_at", "change_id", "op", "site_code", "person_role", "x_val", "y_val")).alias("_c"))
    return last.select("point_id", *[F.col(f"_c.{c}").alias(c) for c in
                                      ["changed_at", "change_id", "op", "site_code", "person_role", "x_val", "y_val"]])


def apply_changes(base: DataFrame, latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current points from base rows (point_id, site_code, person_role, x_val, y_val) and the
    latest change per point. A delete removes the point; an upsert replaces its values, NULLs
    included, and sets last_changed_at. Columns in ``keep`` stay as the base has them. Both sides are keyed by point_id, so the full outer join
    reuses their partitioning."""
    b = base.select("point_id", "site_code", "person_role", "x_val", "y_val", *keep)
    c = latest.select("point_id", F.col("op").alias("_op"), F.col("changed_at").alias("_at"),
                      F.col("site_code").alias("_site"), F.col("person_role").alias("_role"),
                      F.col("x_val").alias("_x"), F.col("y_val").alias("_y"))
    j = b.join(c, "point_id", "full_outer")
    up = F.col("_op") == "upsert"
    j = j.where(F.col("_op").isNull() | up)
    return j.select(
        "point_id",
        F.when(up, F.col("_site")).otherwise(F.col("site_code")).alias("site_code"),
        F.when(up, F.col("_role")).otherwise(F.col("person_role")).alias("person_role"),
        F.when(up, F.col("_x")).otherwise(F.col("x_val")).alias("x_val"),
        F.when(up, F.col("_y")).otherwise(F.col("y_val")).alias("y_val"),
        F.when(up, F.col("_at")).alias("last_changed_at"), *keep,
    )


def base_points(survey_raw: DataFrame) -> DataFrame:
    return survey_raw.select("point_id", "site_code", "person_role", "x_val", "y_val").dropDuplicates(["point_id"])


def merge_point_changes(survey_raw: DataFrame, point_changes: DataFrame) -> DataFrame:
    return apply_changes(base_points(survey_raw), latest_change_per_point(point_changes))


def version_history(survey_raw: DataFrame, point_changes: DataFrame) -> DataFrame:
    """Every version of every point with [valid_from, valid_to); version 0 is the survey row."""
    base = survey_raw.dropDuplicates(["point_id"]).select(
        "point_id", F.lit(0).alias("version"), F.col("recorded_at").alias("valid_from"),
        F.lit(False).alias("is_deleted"), "site_code", "person_role", "x_val", "y_val")
    ch = first_deliveries(point_changes)
    order = Window.partitionBy("point_id").orderBy("changed_at", "change_id")
    deleted = F.col("op") == "delete"
    ch = ch.select(
        "point_id", F.row_number().over(order).alias("version"), F.col("changed_at").alias("valid_from"),
        deleted.alias("is_deleted"), "site_code",
        F.when(deleted, F.lit(None).cast("string")).otherwise(F.col("person_role")).alias("person_role"),
        F.when(deleted, F.lit(None).cast("double")).otherwise(F.col("x_val")).alias("x_val"),
        F.when(deleted, F.lit(None).cast("double")).otherwise(F.col("y_val")).alias("y_val"),
    )
    allv = base.unionByName(ch)
    nxt = Window.partitionBy("point_id").orderBy("version")
    return allv.select("point_id", F.col("version").cast("int").alias("version"), "valid_from",
                       F.lead("valid_from").over(nxt).alias("valid_to"),
                       "is_deleted", "site_code", "person_role", "x_val", "y_val")
