from pyspark.sql import functions as F

from reelhouse.operators import documents as docs
from reelhouse.operators import listing
from tests.catalog_fixture import MARK, small_catalog, uid


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_film_documents_edge_cases(spark):
    _, cat = small_catalog(spark)
    d = by_id(docs.film_documents(cat))
    assert len(d) == 4
    f1 = d[uid("f1")]
    assert f1["actors_names"] == ["Ann", "Bob", "Bob"]
    assert f1["director"] == "Cy"
    assert f1["writers_names"] == ["Cy"]
    assert [a["id"] for a in f1["writers"]] == [uid("a3")]
    assert f1["genre"] == ["Drama"]
    f2 = d[uid("f2")]
    assert f2["actors"] == [] and f2["writers"] == [] and f2["genre"] == []
    assert f2["director"] == "" and f2["imdb_rating"] == 0.0
    assert d[uid("f3")]["actors_names"] == ["Bob"]
    assert d[uid("f4")]["genre"] == ["Drama", "Short"]


def test_writer_roles_are_a_parameter(spark):
    _, cat = small_catalog(spark)
    d = by_id(docs.film_documents(cat, writer_roles=("writer", "scenarist")))
    assert d[uid("f1")]["writers_names"] == ["Cy", "Bob"]


def test_current_version_wins_and_null_modified_ranks_lowest(spark):
    import datetime as dt

    older = (uid("f1"), "old Alpha", None, None, None, "movie", "", None, dt.datetime(2019, 1, 1), dt.datetime(2019, 6, 1))
    nulls = (uid("f4"), "undated Delta", None, None, None, "movie", "", None, dt.datetime(2019, 1, 1), None)
    from tests.catalog_fixture import FILMS

    _, cat = small_catalog(spark, {"film_work": FILMS + [older, older, nulls]})
    cur = by_id(docs.current_versions(cat.film_work))
    assert len(cur) == 4
    assert cur[uid("f1")]["title"] == "Alpha"
    assert cur[uid("f4")]["title"] == "Delta"


def test_api_items(spark):
    _, cat = small_catalog(spark)
    items = by_id(listing.movie_items(cat))
    assert items[uid("f1")]["directors"] == ["Bob", "Cy"]
    assert items[uid("f1")]["writers"] == ["Bob"]
    assert items[uid("f2")]["rating"] is None
    assert items[uid("f3")]["actors"] == ["Bob", "Bob"]
    assert items[uid("f3")]["genres"] == ["Drama"]


def test_people_documents_and_rejects(spark):
    _, cat = small_catalog(spark)
    assert docs.person_films_by_role(cat).count() == 9
    people = by_id(docs.person_documents(cat))
    assert people[uid("a2")]["role"] == "director"
    assert people[uid("a3")]["role"] == "writer"
    assert people[uid("a4")]["role"] == "scenarist"
    assert people[uid("a2")]["film_ids"] == [uid("f1")]
    rejects = by_id(docs.person_rejects(cat))
    assert list(rejects) == [uid("a5")]
    assert rejects[uid("a5")]["errors"] == ["role_missing"]


def test_flatten_film_ids_round_trip(spark):
    _, cat = small_catalog(spark)
    by_role = docs.person_films_by_role(cat)
    back = by_role.select(
        "id", "role", docs.flatten_film_ids(docs.wrap_film_ids(F.col("film_ids"))).alias("film_ids")
    )
    assert back.exceptAll(by_role.select("id", "role", "film_ids")).count() == 0
    assert by_role.select("id", "role", "film_ids").exceptAll(back).count() == 0


def test_legacy_partial_documents_keep_only_changed_people(spark):
    _, cat = small_catalog(spark)
    legacy = by_id(docs.legacy_partial_documents(cat, MARK))
    assert list(legacy) == [uid("f1")]
    assert legacy[uid("f1")]["actors_names"] == ["Ann"]
    assert legacy[uid("f1")]["director"] == ""


def test_film_without_genre_gets_null_genre_in_legacy_form(spark):
    from tests.catalog_fixture import CREDITS, uid as u, OLD

    extra_credit = [(u("cb"), u("f2"), u("a1"), "actor", OLD)]
    base = [(u(i), u(f), u(p), r, OLD) for i, f, p, r in CREDITS]
    _, cat = small_catalog(spark, {"person_film_work": base + extra_credit})
    legacy = by_id(docs.legacy_partial_documents(cat, MARK))
    assert legacy[u("f2")]["genre"] == [None]


def test_film_documents_read_only_the_columns_they_show(spark):
    _, cat = small_catalog(spark)
    assert "file_path" not in docs.film_documents(cat)._jdf.queryExecution().executedPlan().toString()
