"""Session settings the jobs rely on, and the shared folder they write into.

The catalog's timestamps are UTC instants, so jobs run with the session time
zone set to UTC; written timestamps keep microseconds so that sync marks and
row-group skipping on ``modified`` stay exact.  Work folders (document
indexes, snapshots, rejects, stream checkpoints) live under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ids are hexadecimal text, which the default codec hardly shrinks.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; leaves all other settings alone."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is made and registered as
    the checkpoint folder, so later calls agree.  On a cluster each executor
    would write to its own disk, so there the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="reelhouse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def read_if_present(spark: SparkSession, schema: StructType | str, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other faults are raised."""
    try:
        return spark.read.options(**options).schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reelhouse/{purpose}-{uuid.uuid4().hex}"
