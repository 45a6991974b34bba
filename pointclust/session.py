"""Session helpers: shared working folders and table paths.

Jobs that store tables or checkpoints need a folder every executor can reach. The cluster names
it in ``spark.checkpoint.dir``; this module reads that setting and only falls back to a fresh
local folder when Spark itself runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs, as configured for the cluster."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="pointclust-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/pointclust/{purpose}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Where a named table lives under a folder of tables: names compare trimmed, ignoring case."""
    return f"{root.rstrip('/')}/{normalise_table_name(name)}"


def normalise_table_name(name: str) -> str:
    return name.strip().lower()
