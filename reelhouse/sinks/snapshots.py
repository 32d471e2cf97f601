"""Catalog snapshots: all five tables written together, then published at once.

A snapshot folder holds ``<table>.parquet`` for each table, the same layout
the readers expect, so a published snapshot reads with ``read_catalog``.  The
``_published`` row that names the folder is appended only after all five
tables are written; readers follow the newest published row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sinks.store import VersionedStore
from reelhouse.sources.catalog import Catalog, read_catalog, table_path


def write_snapshot(spark: SparkSession, catalog: Catalog, root: str) -> tuple[str, Catalog]:
    """Write a new snapshot, publish it, and return (folder, catalog read back)."""
    store = VersionedStore(spark, root)
    folder = f"{root.rstrip('/')}/catalog/snapshot-{uuid.uuid4().hex}"
    for name, df in catalog.tables().items():
        df.write.mode("overwrite").parquet(table_path(folder, name))
    marker = spark.createDataFrame([(folder,)], "folder string")
    store.publish("catalog", marker)
    return folder, read_catalog(spark, folder)


def published_snapshot(spark: SparkSession, root: str) -> Catalog | None:
    """The newest published snapshot under ``root``, if any."""
    store = VersionedStore(spark, root)
    found = store.latest("catalog")
    if found is None:
        return None
    folder = spark.read.parquet(found[1]).first()["folder"]
    return read_catalog(spark, folder)


def row_fingerprints(df: DataFrame) -> DataFrame:
    """(fingerprint, n): a 96-bit hash of every row's values, with multiplicity.

    Timestamps hash at microsecond precision, so a value that lost precision
    on the way changes the fingerprint.
    """
    cols = [F.col(c) for c in df.columns]
    fp = F.concat_ws(":", F.xxhash64(*cols).cast("string"), F.hash(*cols).cast("string"))
    return df.select(fp.alias("fp")).groupBy("fp").agg(F.count(F.lit(1)).alias("n"))


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, one column ``same``: equal multisets with equal column names and types."""
    spark = left.sparkSession
    if [(f.name, f.dataType) for f in left.schema.fields] != [(f.name, f.dataType) for f in right.schema.fields]:
        return spark.range(1).select(F.lit(False).alias("same"))
    a, b = row_fingerprints(left), row_fingerprints(right)
    diff = a.alias("a").join(b.alias("b"), "fp", "full_outer").where(
        F.col("a.n").isNull() | F.col("b.n").isNull() | (F.col("a.n") != F.col("b.n"))
    )
    return diff.agg((F.count(F.lit(1)) == 0).alias("same"))


def write_catalog(spark: SparkSession, catalog: Catalog, root: str) -> DataFrame:
    """Store the tables as a new published snapshot and check the read-back.

    One row per table: rows read back and whether they equal the input.
    """
    _, back = write_snapshot(spark, catalog, root)
    out = None
    for name, df in catalog.tables().items():
        read = getattr(back, name)
        part = read.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", same_rows(df, read).scalar().alias("same")
        )
        out = part if out is None else out.unionByName(part)
    return out
