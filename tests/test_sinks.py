import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from reelhouse.operators import documents as docs
from reelhouse.operators import listing
from reelhouse.operators.positions import with_positions
from reelhouse.sinks import bulk, snapshots
from reelhouse.sources.catalog import read_catalog
from tests.catalog_fixture import small_catalog, uid
from tests.conftest import data_dir


def test_bulk_lines_keep_nulls_and_unicode(spark):
    _, cat = small_catalog(spark)
    lines = {r["_id"]: r for r in bulk.bulk_lines(docs.film_documents(cat), "movies").collect()}
    f2 = lines[uid("f2")]
    assert json.loads(f2["action"]) == {"index": {"_index": "movies", "_id": uid("f2")}}
    body = json.loads(f2["body"])
    assert body["description"] is None and body["genre"] == [] and body["director"] == ""
    assert len(body) == 10
    f1 = json.loads(lines[uid("f1")]["body"])
    assert f1["actors"][0] == {"id": uid("a1"), "name": "Ann"}
    assert json.loads(lines[uid("f3")]["body"])["title"] == "Премьера 100%"
    action, body_line = lines[uid("f1")]["line"].split("\n")
    assert json.loads(action)["index"]["_id"] == uid("f1")


def test_bulk_batches_hold_at_most_200_in_delivery_order(spark):
    cat = read_catalog(spark, data_dir("sf0.001"))
    films = docs.current_versions(cat.film_work).select("id", "modified")
    documents = docs.film_documents(cat).join(films, "id")
    requests = bulk.bulk_requests(documents, "movies", bulk.film_delivery_order(), size=50)
    rows = sorted(requests.collect(), key=lambda r: r["position"])
    expected = sorted(films.collect(), key=lambda r: (r["modified"] is None, r["modified"] or 0, r["id"]))
    assert [r["_id"] for r in rows] == [r["id"] for r in expected]
    assert [r["batch"] for r in rows] == [(i // 50) for i in range(len(rows))]
    summary = {r["batch"]: r for r in bulk.batch_summary(requests).collect()}
    assert all(s["documents"] == 50 for b, s in summary.items() if b < max(summary))
    out = tempfile.mkdtemp(prefix="reelhouse-bulk-")
    bulk.write_requests(requests, out)
    files = sorted(glob.glob(os.path.join(out, "index=movies", "batch=*", "*.txt")))
    assert len(files) == len(summary)
    first = open(glob.glob(os.path.join(out, "index=movies", "batch=0", "*.txt"))[0], encoding="utf-8").read().splitlines()
    assert len(first) == 100
    assert json.loads(first[0])["index"]["_id"] == summary[0]["first_id"]
    assert json.loads(first[1])["id"] == summary[0]["first_id"]


def test_send_requests_calls_sender_per_batch(spark):
    _, cat = small_catalog(spark)
    docs_df = docs.film_documents(cat).join(docs.current_versions(cat.film_work).select("id", "modified"), "id")
    requests = bulk.bulk_requests(docs_df, "movies", bulk.film_delivery_order(), size=3)
    out = tempfile.mkdtemp(prefix="reelhouse-sent-")

    def sender(index, batch, lines):
        with open(os.path.join(out, f"{index}-{batch}.ndjson"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))

    bulk.send_requests(requests, sender)
    sent = sorted(os.listdir(out))
    assert sent == ["movies-0.ndjson", "movies-1.ndjson"]
    assert len(open(os.path.join(out, sent[0]), encoding="utf-8").read().splitlines()) == 6


def test_export_json_writes_explicit_nulls(spark):
    _, cat = small_catalog(spark)
    items = bulk.export_items_json(listing.movie_items(cat))
    f2 = json.loads({r["id"]: r["json"] for r in items.collect()}[uid("f2")])
    assert f2["rating"] is None and f2["creation_date"] is None and f2["genres"] == []
    f1 = json.loads({r["id"]: r["json"] for r in items.collect()}[uid("f1")])
    assert f1["creation_date"] == "2020-05-01"


def test_snapshot_round_trip(spark):
    folder, cat = small_catalog(spark)
    root = tempfile.mkdtemp(prefix="reelhouse-snap-")
    result = {r["table"]: (r["rows"], r["same"]) for r in snapshots.write_catalog(spark, cat, root).collect()}
    assert result == {"film_work": (4, True), "person": (5, True), "genre": (3, True),
                      "person_film_work": (10, True), "genre_film_work": (4, True)}
    back = snapshots.published_snapshot(spark, root)
    assert back.person.count() == 5
    changed = cat.person.withColumn("full_name", F.upper("full_name"))
    assert snapshots.same_rows(cat.person, changed).first()["same"] is False


def test_positions_are_contiguous_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = with_positions(df, [F.col("k").desc()], group_cols=["g"], partitions=7).collect()
    for g in range(3):
        rows = sorted((r for r in ranked if r["g"] == g), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["k"] for r in rows] == sorted((r["k"] for r in rows), reverse=True)
