"""Rules checked before data reaches the catalog.  Every edit and raw row is made up for the tests."""

import datetime as dt
import json

from reelhouse.operators import intake
from reelhouse.schemas import CATALOG_EDITS
from reelhouse.sources.catalog import Catalog
from tests.catalog_fixture import CREDITS, FILMS, GENRES, NEW, OLD, small_catalog, uid


def test_edits_that_break_rules_are_set_aside_with_reasons(spark):
    date = {"creation_date": "2020-02-29"}
    cases = [
        ("film_work", "update", {"rating": "abc"}, ["rating_range"]),
        ("film_work", "update", {"rating": "50"}, ["rating_range"]),
        ("film_work", "update", {"rating": True}, ["rating_range"]),
        ("film_work", "update", {"rating": 100.5, "type": "Movie", "certificate": "x" * 513}, ["rating_range", "type_enum", "certificate_length"]),
        ("film_work", "update", {"rating": 100}, []),
        ("film_work", "update", {"rating": None, "certificate": None}, []),
        ("film_work", "update", {}, []),
        ("film_work", "update", {"type": None, "creation_date": None}, ["type_enum", "creation_date_missing"]),
        ("film_work", "insert", date | {"type": None}, []),
        ("film_work", "insert", {"title": "undated"}, ["creation_date_missing"]),
        ("film_work", "insert", {"creation_date": "2021-02-29"}, ["creation_date_missing"]),
        ("film_work", "insert", {"creation_date": "2021-2-9"}, ["creation_date_missing"]),
        ("film_work", "insert", {"creation_date": 20210209}, ["creation_date_missing"]),
        ("person_film_work", "insert", {"role": None}, []),
        ("person_film_work", "update", {"role": None}, ["role_enum"]),
        ("person_film_work", "update", {"role": "Actor"}, ["role_enum"]),
        ("person_film_work", "update", {"film_work_id": "any"}, []),
        ("genre", "insert", {}, ["name_blank"]),
        ("genre", "update", {}, []),
        ("genre", "update", {"name": "  "}, ["name_blank"]),
        ("genre", "update", {"name": "й" * 256}, ["name_length"]),
        ("genre", "update", {"name": "й" * 255}, []),
        ("person", "insert", {"full_name": None}, []),
        ("film_work", "update", '{"rating": 1', ["payload_unreadable"]),
        ("person", "update", "[1]", ["payload_unreadable"]),
        ("genre", "insert", None, ["payload_unreadable"]),
        ("genre", "delete", None, []),
        ("film_work", "delete", {"rating": "abc"}, []),
    ]
    rows = [
        (k, entity, action, None, payload if isinstance(payload, str | None) else json.dumps(payload), OLD, OLD)
        for k, (entity, action, payload, _) in enumerate(cases)
    ]
    accepted, rejects = intake.split_edits(spark.createDataFrame([*rows, *rows], CATALOG_EDITS))
    assert {r["edit_id"]: r["errors"] for r in rejects.collect()} == {k: case[3] for k, case in enumerate(cases) if case[3]}
    assert sorted(r["edit_id"] for r in accepted.collect()) == [k for k, case in enumerate(cases) if not case[3]]


def test_an_imported_catalog_keeps_every_rule(spark):
    day = dt.date(2020, 1, 1)
    films = [
        *FILMS,  # f2 has no premiere date
        (uid("f1"), "old Alpha", None, day, 500.0, "movie", "", None, OLD, OLD - dt.timedelta(days=1)),
        (uid("f5"), "Now bad", None, day, 101.5, "movie", "", None, OLD, NEW),
        (uid("f5"), "Was good", None, day, 1.5, "movie", "", None, OLD, OLD),
        FILMS[0],
    ]
    credits = [(uid(i), uid(f), uid(p), r, OLD) for i, f, p, r in CREDITS]
    credits += [
        (uid("b1"), uid("f1"), uid("a1"), "actor", OLD - dt.timedelta(days=1)),  # before c1
        (uid("b2"), uid("f5"), uid("a1"), "actor", OLD),
        (uid("b3"), uid("f1"), uid("zz"), "actor", OLD),
        credits[0],
    ]
    genres = [*GENRES, (uid("e4"), " ", None, OLD, OLD)]
    links = [(uid("g1"), uid("f1"), uid("e4"), OLD), (uid("g2"), uid("f1"), uid("e1"), OLD), (uid("g0"), uid("f1"), uid("e1"), OLD)]
    _, raw = small_catalog(spark, {"film_work": films, "person_film_work": credits, "genre": genres, "genre_film_work": links})
    found = intake.import_catalog(raw)
    kept = Catalog(**{name: df.checkpoint() for name, df in found.kept.tables().items()})
    counts = {r[0]: tuple(r[1:]) for r in intake.import_summary(raw, kept, found.aside.checkpoint()).collect()}
    # read, superseded, invalid, orphaned, duplicate, kept
    assert counts == {
        "film_work": (8, 3, 2, 0, 0, 3),
        "person": (5, 0, 0, 0, 0, 5),
        "genre": (4, 0, 1, 0, 0, 3),
        "person_film_work": (14, 1, 1, 2, 2, 8),
        "genre_film_work": (3, 0, 0, 1, 1, 1),
    }
    ids = {r["id"] for r in kept.person_film_work.collect()}
    assert uid("b1") in ids and uid("c1") not in ids and uid("c8") in ids and uid("c9") not in ids
    assert [r["id"] for r in kept.genre_film_work.collect()] == [uid("g0")]
    again = intake.import_catalog(kept)
    assert again.aside.count() == 0
    assert all(sorted(map(str, getattr(again.kept, name).collect())) == sorted(map(str, df.collect())) for name, df in kept.tables().items())


def test_an_import_judges_each_table_once(spark):
    _, raw = small_catalog(spark)
    written = []

    def store(df):
        written.append(df.checkpoint())
        return written[-1]

    found = intake.import_catalog(raw, store)
    assert len(written) == 5
    # Rows kept and set aside are read from the stored tables, without another shuffle.
    for df in (found.aside, *found.kept.tables().values()):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
