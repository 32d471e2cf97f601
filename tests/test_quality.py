import datetime as dt

from reelhouse.operators import documents as docs
from reelhouse.operators import quality
from tests.catalog_fixture import CREDITS, FILMS, GENRES, OLD, small_catalog, uid


def test_validate_catalog_flags_planted_rows(spark):
    bad_films = FILMS + [
        (uid("f5"), "Rated", "x", dt.date(2020, 1, 1), 101.5, "Movie", "c" * 513, None, OLD, OLD),
        (uid("f6"), "Negative", "x", dt.date(2020, 1, 1), -1.0, None, "", None, OLD, OLD),
    ]
    bad_genres = GENRES + [(uid("e4"), "   ", None, OLD, OLD), (uid("e5"), "g" * 256, None, OLD, OLD)]
    _, cat = small_catalog(spark, {"film_work": bad_films, "genre": bad_genres})
    got = {(r["table"], r["id"]): r["errors"] for r in quality.validate_catalog(cat).collect()}
    assert got[("film_work", uid("f2"))] == ["creation_date_missing"]
    assert got[("film_work", uid("f5"))] == ["rating_range", "type_enum", "certificate_length"]
    assert got[("film_work", uid("f6"))] == ["rating_range", "type_enum"]
    assert got[("person_film_work", uid("c6"))] == ["role_enum"]
    assert got[("genre", uid("e4"))] == ["name_blank"]
    assert got[("genre", uid("e5"))] == ["name_length"]
    assert len(got) == 6


def test_duplicate_keys_and_orphans(spark):
    links = [(uid(i), uid(f), uid(p), r, OLD) for i, f, p, r in CREDITS]
    links += [links[0], (uid("cc"), uid("f9"), uid("a9"), "actor", OLD)]
    _, cat = small_catalog(spark, {"person_film_work": links})
    dups = {(r["table"], r["kind"], r["key"]): r["rows"] for r in quality.duplicate_keys(cat).collect()}
    assert dups[("person_film_work", "link", f"{uid('f3')}:{uid('a2')}:actor")] == 2
    assert dups[("person_film_work", "id", uid("c1"))] == 2
    assert len(dups) == 2
    orphans = {(r["table"], r["id"]): r["missing"] for r in quality.orphan_links(cat).collect()}
    assert orphans == {("person_film_work", uid("cc")): ["film", "person"]}


def test_quality_report_lists_every_rule(spark):
    _, cat = small_catalog(spark)
    report = {(r["table"], r["rule"]): r["failing"] for r in quality.catalog_quality_report(cat).collect()}
    assert len(report) == len(quality.REPORT_RULES)
    assert report[("film_work", "creation_date_missing")] == 1
    assert report[("person_film_work", "role_enum")] == 1
    assert report[("person_film_work", "duplicate_link")] == 1
    assert report[("genre_film_work", "orphan_genre")] == 0


def test_document_rules(spark):
    _, cat = small_catalog(spark)
    films = docs.film_documents(cat)
    people = docs.person_films_by_role(cat)
    genres = docs.genre_documents(cat.genre)
    got = {(r["index"], r["id"], r["role"]): r["errors"] for r in quality.validate_documents(films, people, genres).collect()}
    assert got == {("person", uid("a5"), None): ["role_missing"]}
    bad = films.limit(1).selectExpr("'not-an-id' AS id", "CAST(NULL AS STRING) AS title", "description", "imdb_rating",
                                    "CAST(NULL AS ARRAY<STRING>) AS genre", "CAST(NULL AS STRING) AS director",
                                    "actors_names", "writers_names", "actors", "writers")
    valid, rejects = quality.split_valid(bad, "movies")
    assert valid.count() == 0
    assert rejects.first()["errors"] == ["id_not_uuid", "title_missing", "director_missing", "lists_missing"]
