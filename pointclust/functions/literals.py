"""Small driver-side tables as literal plans.

A per-pass table of centres (groups x k rows) built with ``createDataFrame`` becomes a Python RDD
that has to be serialised through a Python worker before it can be broadcast. Written as an
inlined array of literal structs it stays inside the JVM plan and broadcasts at once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables larger than this are sent as data instead of as a constant in the plan.
MAX_LITERAL_ROWS = 200_000


def _jsonable(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, T.ArrayType):
        return [_jsonable(e, dtype.elementType) for e in v]
    if isinstance(dtype, T.StructType):
        vals = list(v.values()) if isinstance(v, dict) else list(v)
        return {f.name: _jsonable(e, f.dataType) for e, f in zip(vals, dtype.fields)}
    if isinstance(v, bool) or isinstance(v, (int, str)):
        return v
    if isinstance(v, float):
        return v
    return str(v)


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of the given rows whose plan holds them as one constant.

    The rows travel as one JSON string literal; ``from_json`` of a literal is folded into a
    single array constant by the optimizer, so the plan stays small however many rows there are.
    """
    if len(rows) > MAX_LITERAL_ROWS:
        return spark.createDataFrame([tuple(r) for r in rows], schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    text = json.dumps([_jsonable(r, schema) for r in rows], allow_nan=False)
    arr = F.from_json(F.lit(text), T.ArrayType(schema))
    return spark.range(1).select(F.inline(arr)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
