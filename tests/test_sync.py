import datetime as dt
import tempfile

from pyspark.sql import functions as F

from reelhouse.operators import documents as docs
from reelhouse.plans import sync
from reelhouse.schemas import FILM_DOCUMENT_COLUMNS
from reelhouse.sources.catalog import read_catalog
from tests.catalog_fixture import MARK, NEW, small_catalog, uid, write_tables
from tests.conftest import data_dir


def same(a, b):
    a = a.select(*FILM_DOCUMENT_COLUMNS)
    b = b.select(*FILM_DOCUMENT_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_films_and_next_mark(spark):
    _, cat = small_catalog(spark)
    changed = {r["film_work_id"]: (r["by_film"], r["by_person"], r["by_genre"]) for r in sync.changed_films(cat, MARK, NEW).collect()}
    assert changed == {uid("f1"): (False, True, False), uid("f2"): (True, False, False), uid("f4"): (False, False, True)}
    row = sync.next_watermark(cat, MARK, NEW).first()
    assert row["mark"] == NEW and row["changed_rows"] == 3
    row = sync.next_watermark(cat, NEW, NEW + dt.timedelta(days=1)).first()
    assert row["mark"] == NEW and row["changed_rows"] == 0


def test_incremental_pass_equals_full_rebuild_and_replay_is_harmless(spark):
    path = data_dir("sf0.001")
    catalog = read_catalog(spark, path)
    mark = dt.datetime(2026, 1, 1)
    bound = dt.datetime(2027, 6, 1)
    index = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
    index.run_pass(catalog, None, mark)
    assert index.mark("movies") is not None
    sync.incremental_sync(index, catalog, index.mark("movies"), bound)
    full = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
    full.run_pass(catalog, None, bound)
    assert same(index.index("movies"), full.index("movies"))
    again = sync.incremental_sync(index, catalog, mark, bound)
    assert again.count() > 0
    assert same(index.index("movies"), full.index("movies"))
    person_a, person_b = index.index("person"), full.index("person")
    assert person_a.exceptAll(person_b).count() == 0 and person_b.exceptAll(person_a).count() == 0


def test_sync_until_caught_up_does_not_depend_on_pass_size(spark):
    path = data_dir("sf0.001")
    catalog = read_catalog(spark, path)
    bound = dt.datetime(2027, 6, 1)
    results = []
    for size in (60, 100_000):
        index = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
        results.append(sync.sync_until_caught_up(index, catalog, None, bound, size))
    assert same(results[0], results[1])
    valid_docs = docs.film_documents(catalog).where(F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$") & F.col("title").isNotNull() & F.col("director").isNotNull())
    assert same(results[0], valid_docs)


def test_late_rows_inside_the_lookback(spark):
    _, cat = small_catalog(spark)
    got = {(r["table"], r["id"]) for r in sync.late_row_lookback(cat, MARK, dt.timedelta(days=1)).collect()}
    assert got == {("film_work", uid("f3"))}


def test_full_build_counts(spark):
    folder = write_tables(spark, {})
    from tests.catalog_fixture import rows

    write_tables(spark, rows(), folder)
    cat = read_catalog(spark, folder)
    out = {r["index"]: (r["documents"], r["rejected"], r["mark"]) for r in sync.full_index_build(spark, cat, tempfile.mkdtemp()).collect()}
    assert out["movies"][:2] == (4, 0)
    assert out["person"][:2] == (4, 1)
    assert out["genre"][:2] == (3, 0)
    assert {v[2] for v in out.values()} == {NEW}


def test_rejects_come_from_the_stored_documents(spark, monkeypatch):
    inputs, materialize = {}, sync._materialize

    def recorded(df, prefix):
        inputs[prefix.rsplit("/", 1)[1]] = df.inputFiles()
        return materialize(df, prefix)

    monkeypatch.setattr(sync, "_materialize", recorded)
    index = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
    index.run_pass(read_catalog(spark, data_dir("sf0.001")), None, None)
    assert any(file.endswith("/film_work.parquet") for file in inputs["movies"])
    assert not any(file.endswith("/film_work.parquet") for file in inputs["pass"])


def test_a_pass_finds_the_films_to_rebuild_once(spark, monkeypatch):
    _, cat = small_catalog(spark)
    index = sync.IndexSync(spark, tempfile.mkdtemp(prefix="reelhouse-sync-"))
    index.run_pass(cat, None, MARK)
    build, plans = docs.film_documents, []

    def watched(catalog, film_ids):
        plans.append(film_ids._jdf.queryExecution().executedPlan().toString())
        return build(catalog, film_ids)

    monkeypatch.setattr(sync.docs, "film_documents", watched)
    index.run_pass(cat, MARK, NEW)
    assert len(plans) == 1 and "Exchange" not in plans[0]
