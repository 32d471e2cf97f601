"""The edit feed: parsing, folding in edit order, cascades and stamps.

Every edit below is made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelhouse.operators import edits
from reelhouse.operators.documents import current_versions
from reelhouse.schemas import CATALOG_EDITS
from tests.catalog_fixture import FILMS, OLD, small_catalog, uid

T1 = dt.datetime(2023, 1, 1)
T2 = dt.datetime(2023, 2, 1)
T3 = dt.datetime(2023, 3, 1)


def feed(spark, rows):
    data = []
    for edit_id, entity, action, target, payload, edited_at in rows:
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload, ensure_ascii=False)
        data.append((edit_id, entity, action, target, text, edited_at, edited_at + dt.timedelta(seconds=1)))
    return spark.createDataFrame(data, CATALOG_EDITS)


def test_parse_payloads(spark):
    raw = feed(spark, [
        (1, "film_work", "update", uid("F1").upper(), {"title": "A", "rating": 7.5, "creation_date": "2021-02-03"}, T1),
        (2, "film_work", "update", uid("f1"), '{"title": "trunc', T1),
        (3, "film_work", "delete", uid("f1"), None, T1),
        (4, "film_work", "update", uid("f1"), {"title": None}, T1),
        (4, "film_work", "update", uid("f1"), {"title": None}, T1),
    ])
    got = {r["edit_id"]: r for r in edits.parse_edit_payloads(raw).collect()}
    assert len(got) == 4
    assert got[1]["target_id"] == uid("f1") and got[1]["rating"] == 7.5
    assert got[1]["creation_date"] == dt.date(2021, 2, 3)
    assert got[2]["bad_payload"] and got[2]["title"] is None
    assert not got[3]["bad_payload"]
    assert got[4]["keys"] == ["title"] and got[4]["title"] is None


def test_updates_apply_in_edit_order_per_field(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [
        (10, "film_work", "update", uid("f1"), {"title": "Late but older"}, T1),
        (11, "film_work", "update", uid("f1"), {"title": "Newest", "rating": 1.0}, T3),
        (12, "film_work", "update", uid("f1"), {"description": None}, T2),
        (13, "film_work", "update", uid("f9"), {"title": "Unknown film"}, T2),
    ])
    rows = {r["id"]: r for r in edits.update_rows(cat, edits.parse_edit_payloads(raw)).collect()}
    assert list(rows) == [uid("f1")]
    f1 = rows[uid("f1")]
    assert (f1["title"], f1["rating"], f1["description"]) == ("Newest", 1.0, None)
    assert f1["modified"] == T3 and f1["created"] == OLD
    assert f1["creation_date"] == dt.date(2020, 5, 1)


def test_insert_rows_fill_defaults(spark):
    raw = feed(spark, [
        (20, "film_work", "insert", None, {"title": "New one", "type": None}, T1),
        (21, "film_work", "insert", uid("F7").upper(), {"title": "Named", "type": "tv_show"}, T2),
        (22, "film_work", "insert", None, '{"broken', T2),
    ])
    rows = {r["edit_id"]: r for r in edits.insert_rows(edits.with_insert_ids(edits.parse_edit_payloads(raw))).collect()}
    assert set(rows) == {20, 21}
    assert rows[20]["type"] == "movie" and rows[20]["certificate"] == "" and rows[20]["created"] == T1
    assert len(rows[20]["id"]) == 36
    assert rows[21]["id"] == uid("f7") and rows[21]["type"] == "tv_show"


def test_fold_handles_delete_reinsert_and_updates_of_missing_rows(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [
        (30, "person", "delete", uid("a5"), None, T1),
        (31, "person", "update", uid("a5"), {"full_name": "Ghost"}, T2),
        (32, "person", "update", uid("a1"), {"full_name": "Anna"}, T2),
        (33, "person", "delete", uid("a3"), None, T1),
        (34, "person", "insert", uid("a3"), {"full_name": "Cy again"}, T2),
        (35, "person", "update", uid("a9"), {"full_name": "Nobody"}, T2),
        (36, "person", "insert", uid("a8"), {"full_name": "Dee"}, T1),
        (37, "person", "update", uid("a8"), {"full_name": "Dee Dee"}, T3),
    ])
    parsed = edits.parse_edit_payloads(raw)
    new, log = edits.fold_entity(cat.person, edits.usable_edits(parsed, "person"), "person")
    people = {r["id"]: r["full_name"] for r in new.collect()}
    assert uid("a5") not in people and uid("a9") not in people
    assert people[uid("a1")] == "Anna" and people[uid("a3")] == "Cy again" and people[uid("a8")] == "Dee Dee"
    assert people[uid("a2")] == "Bob"
    touched = {r["id"]: r["touched"] for r in log.collect()}
    assert touched[uid("a9")] is False and touched[uid("a5")] is True


def test_edit_links_stamp_films(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [
        (40, "person_film_work", "delete", uid("c8"), None, T1),
        (41, "person_film_work", "insert", None, {"film_work_id": uid("f2"), "person_id": uid("a1"), "role": "actor"}, T2),
        (42, "person_film_work", "update", uid("ca"), {"film_work_id": uid("f1")}, T3),
        (43, "person_film_work", "delete", uid("zz"), None, T3),
    ])
    new_links, affected = edits.edit_links(cat, edits.with_insert_ids(edits.parse_edit_payloads(raw)))
    got = {r["film_work_id"]: (r["links"], r["modified"]) for r in affected.collect()}
    assert got == {uid("f3"): (1, T1), uid("f2"): (1, T2), uid("f1"): (8, T3), uid("f4"): (0, T3)}
    assert new_links.count() == 10


def test_delete_cascade_leaves_no_orphans(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [(50, "person", "delete", uid("a2"), None, T1), (51, "genre", "delete", uid("E2").upper(), None, T1)])
    parsed = edits.parse_edit_payloads(raw)
    after, summary = edits.delete_cascade(cat, parsed)
    counts = {r["table"]: (r["removed"], r["remaining"]) for r in summary.collect()}
    assert counts["person_film_work"] == (4, 6)
    assert counts["person"] == (1, 4) and counts["genre"] == (1, 2) and counts["genre_film_work"] == (1, 3)
    people = after.person.select("id")
    assert after.person_film_work.join(people.withColumnRenamed("id", "person_id"), "person_id", "left_anti").count() == 0
    preview = {(r["kind"], r["id"]): (r["exists"], r["credit_links"], r["genre_links"]) for r in edits.cascade_preview(cat, parsed).collect()}
    assert preview == {("person", uid("a2")): (True, 4, 0), ("genre", uid("e2")): (True, 0, 1)}


def test_propagate_deletes(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [
        (60, "film_work", "delete", uid("f2"), None, T1),
        (61, "genre", "delete", uid("e2"), None, T1),
        (62, "person_film_work", "delete", uid("c8"), None, T1),
        (63, "film_work", "delete", uid("f9"), None, T1),
    ])
    got = {r["film_work_id"]: r["removed"] for r in edits.propagate_deletes(cat, edits.parse_edit_payloads(raw)).collect()}
    assert got == {uid("f2"): True, uid("f4"): False, uid("f3"): False}


def test_apply_feed_stamps_films_whose_links_changed(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [
        (70, "genre_film_work", "insert", uid("g9"), {"film_work_id": uid("f2"), "genre_id": uid("e1")}, T2),
        (71, "film_work", "delete", uid("f4"), None, T1),
    ])
    new, summary = edits.apply_feed(cat, edits.with_insert_ids(edits.parse_edit_payloads(raw)))
    films = {r["id"]: r["modified"] for r in new.film_work.collect()}
    assert uid("f4") not in films
    assert films[uid("f2")] == max(T2, dt.datetime(2022, 1, 1))
    assert new.genre_film_work.where(F.col("film_work_id") == uid("f4")).count() == 0
    assert new.person_film_work.where(F.col("film_work_id") == uid("f4")).count() == 0


def test_reinserted_films_come_back_without_their_old_links(spark):
    _, cat = small_catalog(spark)
    link = {"film_work_id": uid("f1"), "person_id": uid("a5"), "role": "actor"}
    raw = feed(spark, [
        (100, "film_work", "delete", uid("f1"), None, T1),
        (101, "film_work", "insert", uid("f1"), {"title": "Alpha again", "creation_date": "2023-01-01"}, T2),
        (102, "person_film_work", "insert", uid("d1"), link, T3),
        (103, "person_film_work", "update", uid("c1"), {"role": "director"}, T3),  # gone since the delete
        (104, "person_film_work", "update", uid("c8"), {"film_work_id": uid("f1")}, T2),  # moved in after the delete
        (105, "person_film_work", "insert", uid("c2"), link | {"person_id": uid("a2")}, T2),  # made anew
        (106, "person", "delete", uid("a3"), None, T2),
        (107, "person", "insert", uid("a3"), {"full_name": "Cy"}, T3),
        (108, "person_film_work", "update", uid("ca"), {"person_id": uid("a2")}, T1),  # moved away before the delete
    ])
    new, summary = edits.apply_feed(cat, edits.with_insert_ids(edits.parse_edit_payloads(raw)))
    credits = {r["id"]: (r["film_work_id"], r["person_id"], r["role"]) for r in new.person_film_work.collect()}
    assert credits == {
        uid("d1"): (uid("f1"), uid("a5"), "actor"),
        uid("c2"): (uid("f1"), uid("a2"), "actor"),
        uid("c8"): (uid("f1"), uid("a2"), "actor"),
        uid("c9"): (uid("f3"), uid("a2"), "actor"),
        uid("ca"): (uid("f4"), uid("a2"), "actor"),
    }
    assert {r["id"] for r in new.genre_film_work.collect()} == {uid("g2"), uid("g3"), uid("g4")}
    counts = {r["table"]: (r["inserted"], r["changed"], r["deleted"]) for r in summary.collect()}
    assert counts["person_film_work"] == (1, 3, 6) and counts["genre_film_work"] == (0, 0, 1)


def test_stamps_never_bring_old_versions_back(spark):
    old = (uid("f1"), "old Alpha", "z", dt.date(2020, 5, 1), 9.9, "tv_show", "zz", "zz", OLD, OLD - dt.timedelta(days=9))
    _, cat = small_catalog(spark, {"film_work": [*FILMS, old, old]})
    stamps = spark.createDataFrame([(uid("f1"), T3), (uid("f2"), OLD)], "id string, stamp timestamp")
    stamped = edits.stamp_films(cat.film_work, stamps)
    assert stamped.count() == len(FILMS) + 2
    films = {r["id"]: (r["title"], r["modified"]) for r in current_versions(stamped).collect()}
    assert films[uid("f1")] == ("Alpha", T3) and films[uid("f2")][0] == "Beta" and films[uid("f2")][1] > OLD
    deleted = edits.parse_edit_payloads(feed(spark, [(109, "person", "delete", uid("a2"), None, T3)]))
    after, _ = edits.delete_cascade(cat, deleted)
    assert {r["title"] for r in current_versions(after.film_work).collect()} == {film[1] for film in FILMS}


def test_premiere_alerts(spark):
    today = dt.date(2024, 5, 1)
    raw = feed(spark, [
        (80, "film_work", "insert", None, {"title": "  Премьера ", "creation_date": "2024-05-01"}, T1),
        (81, "film_work", "update", uid("f1"), {"creation_date": "2024-05-01"}, T1),
        (82, "film_work", "insert", None, '{"title": "cut', T1),
        (83, "film_work", "insert", None, {"title": "Other day", "creation_date": "2024-05-02"}, T1),
    ])
    rows = edits.premiere_alerts(edits.parse_edit_payloads(raw), today).collect()
    assert [(r["edit_id"], r["message"]) for r in rows] == [(80, "Сегодня премьера   Премьера ! 🥳")]


def test_late_flag(spark):
    late = [(90, "person", "update", uid("a1"), "{}", T1, T1 + dt.timedelta(days=2)),
            (91, "person", "update", uid("a1"), "{}", T1, T1 + dt.timedelta(hours=1))]
    got = {r["edit_id"]: r["late"] for r in edits.edit_feed_dedup(spark.createDataFrame(late, CATALOG_EDITS)).collect()}
    assert got == {90: True, 91: False}


def test_premiere_alerts_on_the_save_day(spark):
    saved = dt.datetime(2024, 5, 1, 23, 30)
    raw = feed(spark, [
        (84, "film_work", "insert", None, {"title": "Same day", "creation_date": "2024-05-01"}, saved),
        (85, "film_work", "insert", None, {"title": "Next day", "creation_date": "2024-05-02"}, saved),
    ])
    rows = edits.premiere_alerts(edits.parse_edit_payloads(raw)).collect()
    assert [r["edit_id"] for r in rows] == [84]


def test_a_link_ends_with_the_first_delete_of_a_parent_after_it(spark):
    _, cat = small_catalog(spark)
    links = cat.person_film_work.distinct()
    link = links.where(F.col("film_work_id") == uid("f1")).orderBy("id").first()
    raw = feed(spark, [
        *[(20 + k, "film_work", "delete", uid("f1"), None, T1 + dt.timedelta(days=k)) for k in range(5)],
        (30, "person_film_work", "insert", link["id"], {"film_work_id": uid("f1"), "person_id": link["person_id"]}, T1 + dt.timedelta(days=2, hours=1)),
    ])
    parsed = edits.parse_edit_payloads(raw)
    deletes = {"film_work_id": edits.usable_edits(parsed, "film_work")}
    found = edits.cascaded_deletes(links, edits.usable_edits(parsed, "person_film_work"), "person_film_work", deletes)
    ended = {}
    for row in found.collect():
        ended.setdefault(row["target_id"], []).append(row["edit_id"])
    assert sorted(ended.pop(link["id"])) == [20, 23]
    assert all(ids == [20] for ids in ended.values())
    assert len(ended) == links.where(F.col("film_work_id") == uid("f1")).count() - 1
    # Links and deletes of one parent are never paired by a condition on their times.
    plan = found._jdf.queryExecution().explainString(found.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    conditions = [line for line in plan.splitlines() if line.startswith("Join condition")]
    assert conditions and all(line.endswith("None") for line in conditions)


def test_stored_link_changes_are_not_folded_again(spark):
    _, cat = small_catalog(spark)
    raw = feed(spark, [(40, "person_film_work", "update", cat.person_film_work.first()["id"], {"role": "director"}, T3)])
    parsed, stored = edits.parse_edit_payloads(raw), []

    def store(df):
        stored.append(df.checkpoint())
        return stored[-1]

    _, plain = edits.edit_links(cat, parsed)
    _, affected = edits.edit_links(cat, parsed, store)
    assert len(stored) == 2 and affected is stored[1]
    assert affected.collect() == plain.collect() != []


def test_a_link_log_keeps_the_film_before_the_edits(spark):
    links = spark.createDataFrame([("c1", "f1", "p1", "actor", None)], "id string, film_work_id string, person_id string, role string, created timestamp")
    feed = spark.sql(
        """SELECT 1L AS edit_id, 'person_film_work' AS entity, 'update' AS action, 'c1' AS target_id,
        '{"film_work_id": "f2"}' AS payload, timestamp'2026-01-01' AS edited_at, timestamp'2026-01-01' AS received_at"""
    )
    _, log = edits.fold_entity(links, edits.parse_edit_payloads(feed), "person_film_work")
    assert [(r["old_film"], r["film_work_id"]) for r in log.collect()] == [("f1", "f2")]
