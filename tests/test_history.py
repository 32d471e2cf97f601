"""Film states over time.  Every edit is made up for the tests."""

import datetime as dt
import json
import random

from reelhouse import jobs
from reelhouse.operators import edits, history
from reelhouse.schemas import CATALOG_EDITS
from reelhouse.sources.catalog import read_catalog, read_table
from tests.catalog_fixture import FILMS, OLD, small_catalog, uid
from tests.conftest import data_dir


def at(hour: int) -> dt.datetime:
    return OLD + dt.timedelta(hours=hour)


def feed(spark, rows):
    """Edits (hour, action, short id, payload) numbered in the given order, each delivered twice."""
    made = [
        (k, "film_work", action, film and uid(film), payload if isinstance(payload, str | None) else json.dumps(payload), at(hour), at(hour))
        for k, (hour, action, film, payload) in enumerate(rows)
    ]
    return edits.parse_edit_payloads(spark.createDataFrame([*made, *made], CATALOG_EDITS))


def titles(found, film):
    rows = [r for r in found if r["id"] == uid(film)]
    return sorted(((r["valid_from"], r["valid_to"], r["title"]) for r in rows), key=lambda r: r[0] or dt.datetime.min)


def test_states_follow_the_edits(spark):
    _, catalog = small_catalog(spark)
    parsed = feed(spark, [
        (1, "update", "f1", {"title": "Alpha"}),  # changes nothing
        (2, "update", "f1", {"title": "lost at once"}),
        (2, "update", "f1", {"title": "Alpha 2"}),
        (3, "update", "f1", '{"title": '),
        (4, "delete", "f1", None),
        (5, "update", "f1", {"title": "not there"}),
        (6, "insert", "f1", {"title": "Alpha 3"}),
        (7, "update", "f1", {"title": None}),
        (1, "delete", "f2", None),
        (1, "insert", "f2", {"title": "Beta", "rating": 0, "type": "tv_show"}),
        (1, "update", "f9", {"title": "never there"}),
        (1, "insert", None, {"title": "New"}),
    ])
    found = history.film_edit_history(catalog.film_work, parsed).collect()
    assert titles(found, "f1") == [(None, at(2), "Alpha"), (at(2), at(4), "Alpha 2"), (at(6), at(7), "Alpha 3"), (at(7), None, None)]
    assert titles(found, "f2") == [(None, None, "Beta")]
    assert titles(found, "f3") == [(None, None, FILMS[2][1])]
    assert titles(found, "f9") == []
    new = [r for r in found if r["title"] == "New"]
    assert len(new) == 1 and new[0]["valid_from"] == at(1) and new[0]["type"] == "movie" and len(new[0]["id"]) == 36
    assert len(found) == 8  # and f4


def test_states_equal_edits_applied_one_by_one(spark):
    _, catalog = small_catalog(spark)
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        action = rng.choice(["insert", "update", "update", "update", "delete"])
        payload = None if action == "delete" else {k: rng.choice(["x", "y", None]) for k in ("title", "description", "type") if rng.random() < 0.5}
        rows.append((rng.randrange(60), action, rng.choice(["f1", "f2", "f7", "f8"]), payload))
    expected = []
    stored = {row[0]: dict(zip(history.SHOWN_FIELDS, row[1:6])) for row in FILMS}
    for film in {*stored, uid("f7"), uid("f8")}:
        states = {None: stored.get(film)}
        for hour, action, target, payload in sorted(rows, key=lambda r: r[0]):
            before = list(states.values())[-1]
            if uid(target) != film:
                continue
            if action == "insert":
                states[at(hour)] = {**dict.fromkeys(history.SHOWN_FIELDS), **payload, "type": payload.get("type") or "movie"}
            else:
                states[at(hour)] = None if action == "delete" or before is None else {**before, **payload}
        previous = None
        for time, state in states.items():
            if state != previous:
                if previous is not None:
                    expected[-1][2] = time
                if state is not None:
                    expected.append([film, time, None, *state.values()])
            previous = state
    found = history.film_edit_history(catalog.film_work, feed(spark, rows)).collect()
    assert sorted(map(str, map(list, found))) == sorted(map(str, expected))


def test_lasting_states_are_the_films_of_the_edited_catalog(spark):
    path = data_dir("odd")
    parsed = edits.parse_edit_payloads(read_table(spark, path, "catalog_edits"))
    edited, _ = edits.apply_feed(read_catalog(spark, path), parsed.where("target_id is not null"))
    lasting = jobs.film_edit_history(spark, path).where("valid_to is null")
    shown = ["title", "description", "creation_date", "rating", "type"]
    films = edited.film_work.select("id", *shown)
    extra = lasting.select("id", *shown).exceptAll(films).count()
    unnamed = parsed.where("entity = 'film_work' and action = 'insert' and target_id is null and not bad_payload").count()
    assert films.exceptAll(lasting.select("id", *shown)).count() == 0 and extra == unnamed
