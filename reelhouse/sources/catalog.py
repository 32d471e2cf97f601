"""Reading the catalog and its feeds with declared types.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
files).  Reads apply the declared schema instead of inferring one; a file
whose column types differ from the declaration fails the read rather than
being coerced.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.scalar import exact_time
from reelhouse.schemas import ALL_SCHEMAS, CATALOG_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables, as stored (repeats and dirty rows included)."""

    film_work: DataFrame
    person: DataFrame
    genre: DataFrame
    person_film_work: DataFrame
    genre_film_work: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        return replace(self, **tables)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _comparable(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless names and types match (nullability aside)."""
    got = {f.name: _comparable(f.dataType) for f in actual.fields}
    for f in declared.fields:
        if f.name not in got:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if got[f.name] != _comparable(f.dataType):
            raise SchemaMismatch(
                f"{name}: column {f.name} is {got[f.name]}, declared {_comparable(f.dataType)}"
            )


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict`` the stored footer schema is compared first (a metadata
    read, no data scan) so that a mistyped file fails instead of being cast.
    """
    declared = ALL_SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_catalog(spark: SparkSession, root: str, strict: bool = True) -> Catalog:
    return Catalog(**{name: read_table(spark, root, name, strict) for name in CATALOG_SCHEMAS})


def scan_catalog(catalog: Catalog) -> DataFrame:
    """One row per table: stored rows (repeats included) and declared columns.

    The five counts run as one job; a count needs no column data, so each
    scan reads only Parquet row-group metadata.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns")
        )
        for name, df in catalog.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ts_literal(value: datetime | None) -> Column | None:
    return None if value is None else F.lit(exact_time(value)).cast("timestamp")


def scan_modified_since(df: DataFrame, mark: datetime | None, bound: datetime | None = None) -> DataFrame:
    """Rows changed strictly after ``mark`` (and at or before ``bound``).

    Without a mark every row is kept, NULL ``modified`` included.  The
    comparison is a plain column predicate, so Parquet scans push it down
    and skip row groups by their ``modified`` statistics.
    """
    cond = None
    if mark is not None:
        cond = F.col("modified") > ts_literal(mark)
    if bound is not None:
        upper = F.col("modified") <= ts_literal(bound)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)
