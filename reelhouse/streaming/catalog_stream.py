"""Structured Streaming jobs over the catalog and its edit feed.

Each stream is processed with ``foreachBatch`` against stored state (the rows
received so far, the published index or snapshot), never with a
stream-stream join: a changed person must rebuild films that are not in the
micro-batch.  Every batch writes to folders named by its batch id and never
rewrites a folder it reads, so a batch replayed after a failure gives the
same result.  Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

import itertools
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import read_if_present
from reelhouse.operators import documents as docs
from reelhouse.operators import edits as edit_ops
from reelhouse.schemas import ALL_SCHEMAS, CATALOG_SCHEMAS, FILM_DOCUMENT, FILM_DOCUMENT_COLUMNS
from reelhouse.sinks.buckets import BucketedIndexes, Change
from reelhouse.sinks.snapshots import write_snapshot
from reelhouse.sources.catalog import Catalog, read_catalog, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's files as a stream: new files under ``<root>/<name>.parquet`` arrive as rows.

    A table stored as a single file is streamed from its folder with a name
    filter, since a file stream reads folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = spark.read.schema(ALL_SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


# Rows travel through the union as JSON; timestamps keep their microseconds.
ROW_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def catalog_changes(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The five tables as one stream of (table, row as JSON)."""
    out = None
    for name in CATALOG_SCHEMAS:
        s = stream_table(spark, root, name, max_files)
        part = s.select(F.lit(name).alias("table"), F.to_json(F.struct(*s.columns), ROW_JSON).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


class StreamingIndexSync:
    """Keeps a movies index equal to the documents of all rows received so far."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.received = f"{self.work}/received"
        self.store = BucketedIndexes(spark, f"{self.work}/indexes")

    def received_catalog(self) -> Catalog:
        tables = {}
        for name, schema in CATALOG_SCHEMAS.items():
            path = table_path(self.received, name)
            df = read_if_present(self.spark, schema, f"{path}/batch=*", basePath=path)
            tables[name] = self.spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())
        return Catalog(**tables)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's rows, then rebuild and upsert every affected film."""
        for name, schema in CATALOG_SCHEMAS.items():
            rows = batch.where(F.col("table") == name).select(F.from_json("row", schema, ROW_JSON).alias("r")).select("r.*")
            rows.write.mode("overwrite").parquet(f"{table_path(self.received, name)}/batch={batch_id}")
        catalog = self.received_catalog()
        this = {n: self.spark.read.schema(s).parquet(f"{table_path(self.received, n)}/batch={batch_id}") for n, s in CATALOG_SCHEMAS.items()}
        people = this["person"].select(F.col("id").alias("person_id"))
        genres = this["genre"].select(F.col("id").alias("genre_id"))
        affected = (
            this["film_work"].select(F.col("id").alias("film_work_id"))
            .unionByName(this["person_film_work"].select("film_work_id"))
            .unionByName(this["genre_film_work"].select("film_work_id"))
            .unionByName(catalog.person_film_work.join(people, "person_id", "left_semi").select("film_work_id"))
            .unionByName(catalog.genre_film_work.join(genres, "genre_id", "left_semi").select("film_work_id"))
            .distinct()
        )
        affected = self.store.stored(affected, f"{self.work}/affected/batch={batch_id}")
        rebuilt = docs.film_documents(catalog, affected)
        # A replayed batch writes the same documents again.
        self.store.upsert({"movies": Change(rebuilt, affected)})

    def index(self) -> DataFrame:
        return self.store.read("movies", FILM_DOCUMENT).select(*FILM_DOCUMENT_COLUMNS)


def streaming_sync(
    spark: SparkSession, root: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Run the catalog stream until it has caught up, then return the index.

    Run it again with the same ``work`` folder and it resumes from the
    checkpoint: files already processed are not read again.
    """
    sync = StreamingIndexSync(spark, work)
    query = (
        catalog_changes(spark, root, max_files)
        .writeStream.foreachBatch(sync.process)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sync.index()


# ----------------------------------------------------------- edit feed


class StreamingEditApply:
    """Keeps a catalog snapshot equal to the base tables with all edits received applied.

    Every batch appends its deliveries to the edit log (one folder per batch
    id) and folds the base catalog with the whole deduplicated log, so a
    late edit still lands in (edited_at, edit_id) order.
    """

    def __init__(self, spark: SparkSession, base: Catalog, work: str):
        self.spark = spark
        self.base = base
        self.work = work.rstrip("/")
        self.log = f"{self.work}/edit_log"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")
        log = self.spark.read.option("basePath", self.log).schema(ALL_SCHEMAS["catalog_edits"]).parquet(
            f"{self.log}/batch=*"
        )
        parsed = edit_ops.parse_edit_payloads(log.select(*ALL_SCHEMAS["catalog_edits"].fieldNames()))
        # Every batch re-applies the whole log, so an insert without a target
        # must get the same id each time: it is derived from the edit id.
        parsed = parsed.withColumn(
            "target_id",
            F.when(
                (F.col("action") == "insert") & F.col("target_id").isNull(), edit_ops.id_from_edit(F.col("edit_id"))
            ).otherwise(F.col("target_id")),
        )
        # Parsed edits and change logs are written once per attempt, so no later use repeats their folds.
        folder, stored = f"{self.work}/folds/batch={batch_id}-{uuid.uuid4().hex}", itertools.count()

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(stored)}"
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        new, _ = edit_ops.apply_feed(self.base, store(parsed), store)
        write_snapshot(self.spark, new, f"{self.work}/snapshots")

    def snapshot(self) -> Catalog | None:
        from reelhouse.sinks.snapshots import published_snapshot

        return published_snapshot(self.spark, f"{self.work}/snapshots")


def streaming_edit_apply(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Apply the edit feed as a stream; returns per-table rows of the final snapshot."""
    base = read_catalog(spark, root)
    applier = StreamingEditApply(spark, base, work)
    query = (
        stream_table(spark, root, "catalog_edits")
        .writeStream.foreachBatch(applier.process)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snap = applier.snapshot() or base
    out = None
    for name, df in snap.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", base.tables()[name].agg(F.count(F.lit(1))).scalar().alias("rows_before")
        )
        out = part if out is None else out.unionByName(part)
    return out


def streaming_alerts(spark: SparkSession, root: str, work: str, today: date) -> DataFrame:
    """Premiere announcements as edits stream in; each edit id announced once.

    The alerts table itself is the dedup state: a batch appends only edit
    ids not already in it, so repeated and late deliveries announce nothing
    twice and a replayed batch adds nothing.
    """
    alerts_path = f"{work.rstrip('/')}/alerts"
    schema = "edit_id bigint, title string, message string"

    def process(batch: DataFrame, batch_id: int) -> None:
        found = edit_ops.premiere_alerts(edit_ops.parse_edit_payloads(batch), today).dropDuplicates(["edit_id"])
        seen = read_if_present(spark, schema, alerts_path)
        if seen is not None:
            found = found.join(seen.select("edit_id"), "edit_id", "left_anti")
        staged = f"{work.rstrip('/')}/staged/batch={batch_id}-{uuid.uuid4().hex}"
        found.write.mode("overwrite").parquet(staged)
        spark.read.schema(schema).parquet(staged).write.mode("append").parquet(alerts_path)

    query = (
        stream_table(spark, root, "catalog_edits")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(alerts_path)
