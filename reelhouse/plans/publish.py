"""Bringing stored indexes in line with a catalog, deletions included, and checking that they are.

An incremental pass follows change times, so it never sees that a person or a
genre is gone.  Here the indexes are rebuilt from a catalog snapshot beside the
stored ones.  Both keep a digest per bucket, so only buckets that differ are
read and compared document by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import documents as docs
from reelhouse.operators import quality
from reelhouse.schemas import DOCUMENT_SCHEMAS
from reelhouse.sinks.buckets import BucketedIndexes, Change
from reelhouse.sinks.bulk import body_json
from reelhouse.sources.catalog import Catalog

INDEX, DELETE = "index", "delete"


def valid_documents(catalog: Catalog) -> dict[str, DataFrame]:
    """The documents of all three indexes that keep their field rules."""
    built = {"movies": docs.film_documents(catalog), "person": docs.person_documents(catalog), "genre": docs.genre_documents(catalog.genre)}
    return {name: quality.split_valid(df, name)[0].select(*DOCUMENT_SCHEMAS[name].fieldNames()) for name, df in built.items()}


def build(indexes: BucketedIndexes, catalog: Catalog) -> None:
    """Replace all three indexes by the valid documents of a catalog."""
    indexes.upsert({name: Change(df) for name, df in valid_documents(catalog).items()})


def _compared(stored: BucketedIndexes, rebuilt: BucketedIndexes, name: str, whole: bool = False) -> DataFrame:
    """Ids whose documents differ, with digests of both documents in ``old`` and ``new`` (NULL: there is none).

    Documents are compared by SHA-256 of their JSON, so they need not travel to
    each other.  With ``whole``, ``document`` holds the new one as a struct.
    """
    buckets = stored.differing(rebuilt, name)
    schema = DOCUMENT_SCHEMAS[name]
    document = F.struct(*schema.fieldNames())
    digest = F.unhex(F.sha2(F.to_json(document, {"ignoreNullFields": "false"}), 256))
    old = stored.read(name, schema, buckets).select("id", digest.alias("old"))
    new = rebuilt.read(name, schema, buckets).select("id", digest.alias("new"), *([document.alias("document")] if whole else []))
    return old.join(new, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


def index_changes(stored: BucketedIndexes, rebuilt: BucketedIndexes) -> DataFrame:
    """What turns the stored indexes into the rebuilt ones: ``index``, ``_id``, ``action`` and ``body``.

    ``body`` is the new document as JSON with explicit nulls; a delete has none.
    """
    found = None
    for name, schema in DOCUMENT_SCHEMAS.items():
        rows = _compared(stored, rebuilt, name, whole=True)
        body = body_json(rows.select("document.*"))
        new = rows.where(F.col("new").isNotNull()).select("document.*")
        written = new.select(F.lit(name).alias("index"), F.col("id").alias("_id"), F.lit(INDEX).alias("action"), body.alias("body"))
        gone = rows.where(F.col("new").isNull()).select(F.lit(name), "id", F.lit(DELETE), F.lit(None).cast("string"))
        part = written.union(gone)
        found = part if found is None else found.unionByName(part)
    return found


def apply_changes(stored: BucketedIndexes, changes: DataFrame) -> None:
    """Write changed documents to the stored indexes and take deleted ones out.  Repeating it changes nothing."""
    upserts = {}
    for name, schema in DOCUMENT_SCHEMAS.items():
        own = changes.where(F.col("index") == name)
        new = own.where(F.col("action") == INDEX).select(F.from_json("body", schema).alias("new")).select("new.*")
        upserts[name] = Change(new, own.select("_id"))
    stored.upsert(upserts)


def drift(stored: BucketedIndexes, rebuilt: BucketedIndexes) -> DataFrame:
    """Per index: documents on both sides, and ids that are missing from, extra in or changed against the stored one."""
    spark = stored.spark
    counts = None
    for name in DOCUMENT_SCHEMAS:
        part = _compared(stored, rebuilt, name).agg(
            F.count_if(F.col("old").isNull()).alias("missing"),
            F.count_if(F.col("new").isNull()).alias("extra"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("changed"),
        )
        part = part.select(F.lit(name).alias("index"), "*")
        counts = part if counts is None else counts.unionByName(part)
    sizes = [{name: sum(row.documents for row in rows.values()) for name, rows in side.published().items()} for side in (stored, rebuilt)]
    rows = [(name, *(side.get(name, 0) for side in sizes)) for name in DOCUMENT_SCHEMAS]
    return spark.createDataFrame(rows, "index string, stored long, rebuilt long").join(counts, "index")
