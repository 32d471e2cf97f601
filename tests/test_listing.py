import pytest
from pyspark.sql import functions as F

from reelhouse.operators import listing
from reelhouse.operators.documents import current_film_ids
from reelhouse.operators.positions import with_positions
from reelhouse.sources.catalog import read_catalog
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def catalog(spark):
    return read_catalog(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def film_ids(catalog):
    return sorted(r["id"] for r in current_film_ids(catalog.film_work).collect())


def test_first_page(catalog, film_ids):
    row = listing.movies_page(catalog, None).collect()[0]
    total = -(-len(film_ids) // 50)
    assert (row["count"], row["total_pages"], row["prev"], row["next"]) == (len(film_ids), total, None, 2)
    assert [r["id"] for r in row["results"]] == film_ids[:50]
    assert set(row["results"][0].asDict()) == {
        "id", "title", "description", "creation_date", "rating", "type", "genres", "actors", "directors", "writers"
    }


def test_second_and_last_page(catalog, film_ids):
    total = -(-len(film_ids) // 50)
    second = listing.movies_page(catalog, "2").collect()[0]
    assert (second["prev"], second["next"]) == (1, 3)
    assert [r["id"] for r in second["results"]] == film_ids[50:100]
    last = listing.movies_page(catalog, "last").collect()[0]
    assert (last["prev"], last["next"]) == (total - 1, None)
    assert [r["id"] for r in last["results"]] == film_ids[(total - 1) * 50:]


@pytest.mark.parametrize("raw", ["0", "abc", "99999999999999999999999", "-1", "1.5", ""])
def test_invalid_pages_are_not_found(catalog, raw):
    assert listing.movies_page(catalog, raw).count() == 0


@pytest.mark.parametrize("raw,page", [(" 2", 2), ("+3", 3), ("2 ", 2), ("003", 3)])
def test_page_text_with_blanks_and_sign(catalog, raw, page):
    row = listing.movies_page(catalog, raw).collect()[0]
    assert row["prev"] == page - 1


def test_page_summary(catalog, film_ids):
    assert listing.page_summary(catalog, 0).count() == 0
    row = listing.page_summary(catalog, 1).collect()[0]
    assert row["prev"] is None and row["next"] == 2 and row["count"] == len(film_ids)


def test_detail_lookup(spark, catalog, film_ids):
    made_up = [
        (1, None, "detail", None, film_ids[0]),
        (2, None, "detail", None, "0000"),
        (3, None, "detail", None, film_ids[0].upper()),
        (4, None, "detail", None, "{" + film_ids[0] + "}"),
        (5, None, "detail", None, film_ids[0].replace("-", "")),
        (5, None, "detail", None, film_ids[0].replace("-", "")),
        (6, None, "detail", None, None),
    ]
    from reelhouse.schemas import API_REQUESTS

    requests = spark.createDataFrame(made_up, API_REQUESTS)
    out = {r["request_id"]: r for r in listing.movie_detail(catalog, requests).collect()}
    assert len(out) == 6
    assert out[1]["found"] and out[1]["id"] == film_ids[0] and out[1]["title"] is not None
    assert not any(out[i]["found"] for i in (2, 3, 4, 5, 6))
    canon = {r["request_id"]: r for r in listing.normalize_uuid_requests(requests).collect()}
    assert canon[3]["canonical"] == canon[4]["canonical"] == canon[5]["canonical"] == film_ids[0]
    assert canon[2]["canonical"] is None and canon[6]["canonical"] is None
    assert canon[1]["url_valid"] and not canon[3]["url_valid"]


def test_request_pages_are_disjoint_and_cover_every_film(spark, catalog, film_ids):
    from reelhouse.schemas import API_REQUESTS

    total = -(-len(film_ids) // 50)
    made_up = [(p, None, "list", str(p), None) for p in range(1, total + 2)]
    requests = spark.createDataFrame(made_up, API_REQUESTS)
    out = {r["request_id"]: r for r in listing.api_request_serving(catalog, requests).collect()}
    seen = [i for p in range(1, total + 1) for i in out[p]["film_ids"]]
    assert seen == film_ids
    assert out[total + 1]["status"] == 404 and out[total + 1]["film_ids"] == []


def test_keyset_paging_visits_every_film_once(catalog, film_ids):
    after, seen = None, []
    while True:
        page = listing.movies_page_after(catalog, after).orderBy("position").collect()
        if not page:
            break
        assert [r["position"] for r in page] == list(range(1, len(page) + 1))
        seen += [r["id"] for r in page]
        after = page[-1]["id"]
    assert seen == film_ids


def test_names_by_role_is_scoped_to_the_film(spark):
    from tests.catalog_fixture import small_catalog, uid

    _, cat = small_catalog(spark)
    names = {r["film_work_id"]: r["names"] for r in listing.names_by_role(cat, "director").collect()}
    assert names[uid("f1")] == ["Bob", "Cy"]
    assert names[uid("f3")] == [] and names[uid("f4")] == []


def test_page_ids_are_chosen_before_links_are_aggregated(catalog):
    plan = listing.movies_page(catalog, "2")._jdf.queryExecution().optimizedPlan().toString()
    assert "CartesianProduct" not in plan
    assert listing.movies_page(catalog, "2").select(F.size("results")).first()[0] == 50


def test_deep_pages_sort_only_the_ids_near_them(catalog, film_ids, monkeypatch):
    sorted_ids = []

    def noted(ids, order):
        sorted_ids.append(ids.count())
        return with_positions(ids, order)

    monkeypatch.setattr(listing, "TOP_K_IDS", 0)
    monkeypatch.setattr(listing, "with_positions", noted)
    blocks = listing.id_blocks(catalog.film_work).checkpoint()
    size, pages = 7, -(-len(film_ids) // 7)
    for page in ("2", str(pages // 2), str(pages), "last", "1"):
        number = pages if page == "last" else int(page)
        row = listing.movies_page(catalog, page, size, blocks).first()
        assert [r["id"] for r in row["results"]] == film_ids[(number - 1) * size : number * size]
        assert (row["count"], row["total_pages"]) == (len(film_ids), pages)
    assert listing.movies_page(catalog, str(pages + 1), size, blocks).count() == 0
    assert max(sorted_ids) < size + 5


def test_stored_id_blocks_follow_changed_films(catalog, film_ids):
    blocks = listing.id_blocks(catalog.film_work).checkpoint()
    gone = catalog.film_work.where(F.col("id").isin(film_ids[:3])).select("id")
    new = gone.select(F.concat(F.lit("zz"), "id").alias("id"))
    films = catalog.film_work.select("id").join(gone, "id", "left_anti").unionByName(new)
    renewed = listing.renewed_id_blocks(blocks, films, gone.unionByName(new))
    assert sorted(renewed.collect()) == sorted(listing.id_blocks(films).collect())


def test_last_page_of_no_films(catalog):
    empty = catalog.with_tables(film_work=catalog.film_work.limit(0))
    row = listing.movies_page(empty, "last").first()
    assert (row["count"], row["total_pages"], row["next"], row["results"]) == (0, 1, None, [])
