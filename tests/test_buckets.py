"""Bucketed indexes: what an upsert leaves alone, and how differences are found.  Documents are made up for the tests."""

import datetime as dt
import glob
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from reelhouse.operators import documents as docs
from reelhouse.plans import publish, sync
from reelhouse.schemas import DOCUMENT_SCHEMAS
from tests.catalog_fixture import FILMS, MARK, NEW, OLD, small_catalog, uid


def test_one_film_pass_writes_one_bucket_and_people_are_renewed(spark):
    _, cat = small_catalog(spark)
    index = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
    index.run_pass(cat, None, None)
    before = index.store.published()["movies"]
    one = cat.film_work.where(cat.film_work.id == uid("f1")).select("id")
    index.run_pass(cat, NEW, None, film_ids=one)
    after = index.store.published()["movies"]
    assert sum(after[k].path != before[k].path for k in before) == 1
    assert index.index("movies").count() == 4

    people = {r["id"]: r["film_ids"] for r in sync.sync_people(index, cat, MARK, NEW).collect()}
    assert people == {uid("a1"): [uid("f1")]}  # the only one who changed; no changed film has credits
    assert index.index("person").exceptAll(docs.person_documents(cat)).count() == 0


def test_films_without_change_time_or_links_reach_the_index(spark):
    undated = (uid("f8"), "Undated", None, dt.date(2020, 1, 1), None, "movie", "", None, OLD, None)
    _, cat = small_catalog(spark, {"film_work": [*FILMS, undated]})
    index = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
    found = sync.sync_until_caught_up(index, cat, None, NEW, 100)
    assert {r["title"] for r in found.collect()} == {film[1] for film in FILMS} | {"Undated"}


def test_the_original_sync_loses_unchanged_credits_and_genres(spark):
    _, cat = small_catalog(spark)
    rows = {r["id"]: r for r in docs.legacy_sync_pass(cat, MARK).collect()}
    assert {k: r["feed"] for k, r in rows.items()} == {uid("f1"): "person", uid("f2"): "film", uid("f4"): "genre"}
    assert rows[uid("f1")]["actors_names"] == ["Ann"] and rows[uid("f1")]["genre"] == ["Drama"]
    assert rows[uid("f4")]["genre"] == ["Short"] and rows[uid("f4")]["actors_names"] == ["Cy"]
    assert rows[uid("f2")]["genre"] == [None]
    assert set(DOCUMENT_SCHEMAS) == {"movies", "person", "genre"}


def counted(spark):
    """An identity function for text, and the number of rows it was run on."""
    rows = spark.sparkContext.accumulator(0)

    def same(text):
        rows.add(1)
        return text

    return F.udf(same, "string"), rows
