"""Streams equal their batch counterparts, whatever the batching and restarts."""

import datetime as dt
import json
import tempfile

from reelhouse.operators import documents as docs
from reelhouse.operators import edits
from reelhouse.schemas import ALL_SCHEMAS, CATALOG_EDITS, FILM_DOCUMENT_COLUMNS
from reelhouse.sources.catalog import read_catalog, table_path
from reelhouse.streaming import catalog_stream
from tests.catalog_fixture import rows, small_catalog, uid


def append(spark, folder, name, data):
    spark.createDataFrame(data, ALL_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(folder, name))


def same(a, b):
    a, b = a.select(*FILM_DOCUMENT_COLUMNS), b.select(*FILM_DOCUMENT_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_across_batches_and_restarts(spark):
    folder = tempfile.mkdtemp(prefix="reelhouse-stream-src-")
    tables = rows()
    # People arrive in two files; with one file per trigger, the second half
    # of the people reaches the index a batch after their films and links.
    for name, data in tables.items():
        if name == "person":
            append(spark, folder, name, data[:2])
        else:
            append(spark, folder, name, data)
    work = tempfile.mkdtemp(prefix="reelhouse-stream-work-")
    first = catalog_stream.streaming_sync(spark, folder, work, max_files=1)
    partial = docs.film_documents(read_catalog(spark, folder))
    assert same(first, partial)

    append(spark, folder, "person", tables["person"][2:])
    resumed = catalog_stream.streaming_sync(spark, folder, work, max_files=1)
    whole = docs.film_documents(read_catalog(spark, folder))
    assert same(resumed, whole)
    again = catalog_stream.streaming_sync(spark, folder, work, max_files=1)
    assert same(again, whole)


def made_up_edits(spark, data):
    out = []
    for edit_id, entity, action, target, payload, at in data:
        out.append((edit_id, entity, action, target, json.dumps(payload, ensure_ascii=False) if payload is not None else None, at, at))
    return spark.createDataFrame(out, CATALOG_EDITS)


def test_alert_stream_announces_each_edit_once(spark):
    folder = tempfile.mkdtemp(prefix="reelhouse-alerts-src-")
    day = dt.date(2024, 5, 1)
    at = dt.datetime(2024, 5, 1, 10)
    first = [(1, "film_work", "insert", None, {"title": "Premiere", "creation_date": "2024-05-01"}, at),
             (2, "film_work", "insert", None, {"title": "Later", "creation_date": "2024-06-01"}, at)]
    made_up_edits(spark, first).coalesce(1).write.mode("append").parquet(table_path(folder, "catalog_edits"))
    work = tempfile.mkdtemp(prefix="reelhouse-alerts-work-")
    assert catalog_stream.streaming_alerts(spark, folder, work, day).count() == 1
    # A redelivery of edit 1 and a late edit 3 arrive in a new file.
    second = [first[0], (3, "film_work", "insert", None, {"title": "Late", "creation_date": "2024-05-01"}, at)]
    made_up_edits(spark, second).coalesce(1).write.mode("append").parquet(table_path(folder, "catalog_edits"))
    got = catalog_stream.streaming_alerts(spark, folder, work, day)
    assert sorted(r["edit_id"] for r in got.collect()) == [1, 3]
    feed = spark.read.parquet(table_path(folder, "catalog_edits"))
    batch = edits.premiere_alerts(edits.parse_edit_payloads(feed), day)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_edit_stream_equals_batch_apply(spark):
    folder = tempfile.mkdtemp(prefix="reelhouse-edits-src-")
    for name, data in rows().items():
        append(spark, folder, name, data)
    at = dt.datetime(2024, 1, 1)
    later = [(1, "film_work", "update", uid("f1"), {"title": "Second"}, at + dt.timedelta(days=2))]
    earlier = [(2, "film_work", "update", uid("f1"), {"title": "First", "rating": 5.0}, at),
               (3, "person", "insert", None, {"full_name": "Zed"}, at)]
    made_up_edits(spark, later).coalesce(1).write.mode("append").parquet(table_path(folder, "catalog_edits"))
    work = tempfile.mkdtemp(prefix="reelhouse-edits-work-")
    catalog_stream.streaming_edit_apply(spark, folder, work)
    made_up_edits(spark, earlier).coalesce(1).write.mode("append").parquet(table_path(folder, "catalog_edits"))
    catalog_stream.streaming_edit_apply(spark, folder, work)
    snap = catalog_stream.StreamingEditApply(spark, None, work).snapshot()
    films = {r["id"]: (r["title"], r["rating"]) for r in snap.film_work.collect()}
    assert films[uid("f1")] == ("Second", 5.0)
    assert snap.person.where("full_name = 'Zed'").count() == 1


def test_a_batch_finds_its_affected_films_once(spark, monkeypatch):
    path, _ = small_catalog(spark)
    build, plans = catalog_stream.docs.film_documents, []

    def watched(catalog, film_ids):
        plans.append(film_ids._jdf.queryExecution().executedPlan().toString())
        return build(catalog, film_ids)

    monkeypatch.setattr(catalog_stream.docs, "film_documents", watched)
    catalog_stream.streaming_sync(spark, path, tempfile.mkdtemp(prefix="reelhouse-stream-"))
    assert plans and not any("Exchange" in plan for plan in plans)
