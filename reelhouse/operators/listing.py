"""The read API as DataFrame operations: items, pages and single-film lookups.

A page is served by choosing its film ids first and aggregating links for
those films only.  Pages are ordered by film id.  Deep pages are found by
counting the ids in blocks, a table that can be stored and kept up to date, so
only the ids of the page's own blocks are sorted.  Answers to a whole log of
calls need every film's position, which costs one distributed sort.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalar import HYPHENATED_UUID, is_canonical_uuid, normalize_uuid, rating_or_null
from reelhouse.operators.documents import (
    API_WRITER_ROLES,
    current_film_ids,
    current_versions,
    linked_genres,
    people_to_join,
    restrict_films,
    unique_by_id,
    unique_rows,
)
from reelhouse.operators.positions import with_positions
from reelhouse.operators.quality import rule_errors
from reelhouse.schemas import API_ITEM, API_ITEM_COLUMNS, S, empty_array
from reelhouse.sources.catalog import Catalog

PAGE_SIZE = 50


def _names(chosen: Column) -> Column:
    """Sorted names of the chosen credits; a person without a name stays as a NULL, at the end."""
    people = F.collect_list(F.when(chosen, F.struct("full_name")))
    return F.array_sort(F.transform(people, lambda person: person["full_name"]))


def names_by_role(catalog: Catalog, role: str, film_ids: DataFrame | None = None) -> DataFrame:
    """Names credited in ``role`` on each current film, one per distinct link id.

    The role test applies to the film's own links, so a person credited on
    this film in another role only is not listed.
    """
    links = unique_rows(catalog.person_film_work).where(F.col("role") == F.lit(role))
    if film_ids is not None:
        links = links.join(film_ids.select(F.col(film_ids.columns[0]).alias("film_work_id")), "film_work_id", "left_semi")
    people = people_to_join(catalog.person, "full_name")
    names = (
        links.join(people, "person_id")
        .groupBy("film_work_id")
        .agg(_names(F.lit(True)).alias("names"))
    )
    films = restrict_films(current_film_ids(catalog.film_work), film_ids)
    return films.join(names, films["id"] == names["film_work_id"], "left").select(
        films["id"].alias("film_work_id"), F.coalesce("names", empty_array(S)).alias("names")
    )


def movie_items(catalog: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """The API record of each current film.

    Lists are not deduplicated: a link repeated under a new id repeats the
    name, while copies of one link row count once.  All three credit lists
    come from one conditional aggregation over the film's links.
    """
    films = restrict_films(current_versions(catalog.film_work), film_ids)
    links = unique_rows(catalog.person_film_work)
    glinks = unique_rows(catalog.genre_film_work)
    if film_ids is not None:
        ids = film_ids.select(F.col(film_ids.columns[0]).alias("film_work_id"))
        links = links.join(ids, "film_work_id", "left_semi")
        glinks = glinks.join(ids, "film_work_id", "left_semi")
    people = people_to_join(catalog.person, "full_name")
    writers = list(API_WRITER_ROLES)
    credits = (
        links.join(people, "person_id")
        .groupBy("film_work_id")
        .agg(
            _names(F.col("role") == "actor").alias("actors"),
            _names(F.col("role") == "director").alias("directors"),
            _names(F.col("role").isin(writers)).alias("writers"),
        )
    )
    genre = unique_by_id(catalog.genre).select(F.col("id").alias("genre_id"), "name")
    genres = (
        glinks.join(genre, "genre_id")
        .groupBy("film_work_id")
        .agg(F.array_sort(F.collect_list("name")).alias("genres"))
    )
    out = films.join(credits, films["id"] == credits["film_work_id"], "left").drop("film_work_id")
    out = out.join(genres, out["id"] == genres["film_work_id"], "left").drop("film_work_id")
    return out.select(
        "id",
        "title",
        "description",
        "creation_date",
        rating_or_null(F.col("rating")).alias("rating"),
        "type",
        *[F.coalesce(c, empty_array(S)).alias(c) for c in ("genres", "actors", "directors", "writers")],
    )


def film_count(catalog: Catalog) -> DataFrame:
    """One row: the number of current film ids."""
    return catalog.film_work.agg(F.count_distinct("id").alias("count"))


def total_pages(count: Column, size: int = PAGE_SIZE) -> Column:
    """ceil(count / size), at least 1: an empty list still has one page."""
    return F.greatest(F.lit(1), F.ceil(count / F.lit(size))).cast("bigint")


def envelope(count: Column, page: Column, size: int = PAGE_SIZE) -> list[Column]:
    pages = total_pages(count, size)
    return [
        count.cast("bigint").alias("count"),
        pages.alias("total_pages"),
        F.when(page > 1, page - 1).cast("bigint").alias("prev"),
        F.when(page < pages, page + 1).cast("bigint").alias("next"),
    ]


def page_summary(catalog: Catalog, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Envelope numbers for page ``page``; no row when the page does not exist."""
    counted = film_count(catalog)
    p = F.lit(page).cast("bigint")
    return counted.where((p >= 1) & (p <= total_pages(F.col("count"), size))).select(*envelope(F.col("count"), p, size))


# Page parameter text: digits with optional blanks around and an optional
# plus sign.
PAGE_DIGITS = r"^\s*\+?([0-9]+)\s*$"


def resolve_page(raw: Column, pages: Column) -> Column:
    """The page a raw ``page`` parameter asks for, or NULL when not found.

    NULL means page 1 and ``last`` the last page; digits give that page.
    Anything else, 0, or a page beyond ``pages`` is not found.  Numbers too
    long for a bigint are beyond every page count and so not found.
    """
    digits = F.regexp_extract(raw, PAGE_DIGITS, 1)
    number = F.when(raw.rlike(PAGE_DIGITS) & (F.length(F.ltrim(digits, F.lit("0"))) <= 18), digits.cast("bigint"))
    asked = F.when(raw.isNull(), F.lit(1).cast("bigint")).when(raw == F.lit("last"), pages).otherwise(number)
    return F.when((asked >= 1) & (asked <= pages), asked)


def films_by_position(catalog: Catalog) -> DataFrame:
    """Current film ids with their 1-based position in id order."""
    return with_positions(current_film_ids(catalog.film_work), [F.col("id").asc()])


# Pages whose rows end within this many ids are cut from a top-k (each task
# keeps at most this many ids); deeper pages are found through id blocks.
TOP_K_IDS = 10_000
# Ids with the same first characters form a block: 4,096 of them for UUIDs.
BLOCK_CHARS = 3


def _block(id_: Column) -> Column:
    return F.substring(id_, 1, BLOCK_CHARS)


def id_blocks(films: DataFrame) -> DataFrame:
    """(block, films): the number of distinct film ids in each block; blocks sort like their ids."""
    return current_film_ids(films).groupBy(_block(F.col("id")).alias("block")).agg(F.count(F.lit(1)).alias("films"))


def renewed_id_blocks(blocks: DataFrame, films: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Stored ``blocks`` brought in line with ``films``, where films of ``changed_ids`` came or went."""
    touched = changed_ids.select(_block(F.col("id")).alias("block")).distinct()
    recounted = id_blocks(films.withColumn("block", _block(F.col("id"))).join(touched, "block", "left_semi"))
    return blocks.join(touched, "block", "left_anti").unionByName(recounted)


def _deep_page_ids(films: DataFrame, blocks: DataFrame, page: int, size: int) -> DataFrame:
    """(id, position) of the films on a page, sorting only the blocks that the page lies in."""
    start = (page - 1) * size
    # One row per block, so this window is small.
    counted = blocks.withColumn("until", F.sum("films").over(Window.orderBy("block"))).withColumn("before", F.col("until") - F.col("films"))
    inside = counted.where((F.col("until") > start) & (F.col("before") < start + size))
    first, last, before = inside.agg(F.min("block"), F.max("block"), F.min("before")).first()
    near = current_film_ids(films.where((F.col("id") >= first) & (_block(F.col("id")) <= last)))
    numbered = with_positions(near, [F.col("id").asc()]).withColumn("position", F.col("position") + before)
    return numbered.where((F.col("position") > start) & (F.col("position") <= start + size))


def _shallow_page(page: str | None, size: int) -> int | None:
    """The page number when it is a plain number small enough for a top-k."""
    if page is None:
        return 1
    m = re.fullmatch(r"\s*\+?([0-9]+)\s*", page)
    if m and len(m.group(1).lstrip("0")) <= 18 and 1 <= int(m.group(1)) and int(m.group(1)) * size <= TOP_K_IDS:
        return int(m.group(1))
    return None


def _counted(catalog: Catalog, blocks: DataFrame | None) -> DataFrame:
    return film_count(catalog) if blocks is None else blocks.agg(F.coalesce(F.sum("films"), F.lit(0)).alias("count"))


def ids_on_page(catalog: Catalog, page: str | None, size: int = PAGE_SIZE, blocks: DataFrame | None = None) -> DataFrame:
    """(id, position) of the films on a page; empty when it is not found.

    They come from a bounded top-k for shallow pages and through id blocks for
    deep ones and ``last``.  ``blocks`` may be a stored result of ``id_blocks``;
    without it, the ids are counted anew.
    """
    number = shallow = _shallow_page(page, size)
    if shallow is None:
        pages = total_pages(F.col("count"), size)
        number = _counted(catalog, blocks).select(resolve_page(F.lit(page).cast(S), pages)).first()[0]
        if number is not None and number > 1:
            return _deep_page_ids(catalog.film_work, id_blocks(catalog.film_work) if blocks is None else blocks, number, size)
    top = current_film_ids(catalog.film_work).orderBy("id").limit((number or 0) * size)
    # The limit has already gathered these few rows.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy("id")).cast("bigint"))
    return numbered.where(F.col("position") > ((number or 1) - 1) * size)


def movies_page(catalog: Catalog, page: str | None, size: int = PAGE_SIZE, blocks: DataFrame | None = None) -> DataFrame:
    """One page of API items in its envelope; no row when not found.

    The film count enters as a scalar subquery; the page's ids are chosen
    before any link is aggregated (see ``ids_on_page``).
    """
    count = _counted(catalog, blocks).scalar()
    asked = resolve_page(F.lit(page).cast(S), total_pages(count, size))
    on_page = ids_on_page(catalog, page, size, blocks)
    items = movie_items(catalog, on_page.select("id"))
    # A global aggregate yields exactly one row (an empty list for an empty
    # page); the envelope numbers are scalar subqueries on that row.
    results = items.join(on_page, "id").agg(
        F.sort_array(F.collect_list(F.struct("position", F.struct(*API_ITEM_COLUMNS).alias("item")))).alias("r")
    )
    return results.where(asked.isNotNull()).select(
        *envelope(count, asked, size),
        F.transform("r", lambda x: x["item"]).alias("results"),
    )


def movies_page_after(catalog: Catalog, after_id: str | None, size: int = PAGE_SIZE) -> DataFrame:
    """Keyset paging: the ``size`` smallest film ids greater than ``after_id``.

    The id predicate prunes before the top-k, and the top-k keeps only
    ``size`` rows per task, so any depth costs the same.
    """
    ids = current_film_ids(catalog.film_work)
    if after_id is not None:
        ids = ids.where(F.col("id") > F.lit(after_id))
    chosen = ids.orderBy("id").limit(size)
    chosen = chosen.select("id", F.row_number().over(_by_id()).cast("bigint").alias("position"))
    items = movie_items(catalog, chosen.select("id"))
    return chosen.join(items, "id").select("position", *API_ITEM_COLUMNS)


def _by_id():
    # Orders at most ``size`` rows that a limit already gathered.
    return Window.orderBy("id")


def detail_requests(api_requests: DataFrame) -> DataFrame:
    """Distinct ``detail`` calls with the canonical id they name, if any."""
    return (
        api_requests.where(F.col("endpoint") == "detail")
        .dropDuplicates(["request_id"])
        .select("request_id", "film_ref")
    )


def normalize_uuid_requests(api_requests: DataFrame) -> DataFrame:
    """Canonical form of each detail call's raw id, and whether the URL takes it."""
    req = detail_requests(api_requests)
    return req.select(
        "request_id",
        "film_ref",
        normalize_uuid(F.col("film_ref")).alias("canonical"),
        is_canonical_uuid(F.col("film_ref")).alias("url_valid"),
    )


def movie_detail(catalog: Catalog, api_requests: DataFrame) -> DataFrame:
    """The API record for each detail call; malformed or unknown ids are not found.

    Items are built once per distinct requested film, then joined back to
    the calls, so a popular film is aggregated once however often it is
    asked for.  The join back is skew-split by adaptive execution.
    """
    req = detail_requests(api_requests).withColumn(
        "_ref", F.when(is_canonical_uuid(F.col("film_ref")), F.col("film_ref"))
    )
    asked = req.where(F.col("_ref").isNotNull()).select(F.col("_ref").alias("id")).distinct()
    items = movie_items(catalog, asked)
    answered = req.where(F.col("_ref").isNotNull()).join(items, F.col("_ref") == items["id"], "left").select(
        "request_id",
        items["id"].isNotNull().alias("found"),
        *[items[c].alias(c) for c in API_ITEM_COLUMNS],
    )
    # Malformed ids need no join, where their NULL keys would all meet in one task.
    malformed = req.where(F.col("_ref").isNull()).select(
        "request_id", F.lit(False).alias("found"), *[F.lit(None).cast(items.schema[c].dataType).alias(c) for c in API_ITEM_COLUMNS]
    )
    return answered.unionByName(malformed)


def api_request_serving(catalog: Catalog, api_requests: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Answer logged API calls in bulk: status, resolved page and film ids.

    Every film gets its page number from a distributed ranking; pages are
    gathered into one row each and equi-joined to the list calls on the
    page number.  Detail calls are equi-joined to the current film ids.
    """
    requests = api_requests.dropDuplicates(["request_id"])
    pages_total = total_pages(film_count(catalog).scalar(), size)
    pages = (
        films_by_position(catalog)
        .withColumn("page", ((F.col("position") - 1) / size).cast("bigint") + 1)
        .groupBy("page")
        .agg(F.sort_array(F.collect_list(F.struct("position", "id"))).alias("_ids"))
        .select("page", F.transform("_ids", lambda x: x["id"]).alias("page_ids"))
    )
    lists = (
        requests.where(F.col("endpoint") == "list")
        .select("request_id", resolve_page(F.col("page"), pages_total).alias("page"))
    )
    lists = lists.join(pages, "page", "left").select(
        "request_id",
        F.when(F.col("page").isNotNull(), 200).otherwise(404).cast("bigint").alias("status"),
        "page",
        F.coalesce("page_ids", empty_array(S)).alias("film_ids"),
    )
    films = current_film_ids(catalog.film_work).withColumnRenamed("id", "_film")
    details = requests.where(F.col("endpoint") == "detail").withColumn(
        "_ref", F.when(is_canonical_uuid(F.col("film_ref")), F.col("film_ref"))
    )
    details = details.join(films, details["_ref"] == films["_film"], "left").select(
        "request_id",
        F.when(F.col("_film").isNotNull(), 200).otherwise(404).cast("bigint").alias("status"),
        F.lit(None).cast("bigint").alias("page"),
        F.when(F.col("_film").isNotNull(), F.array(F.col("_film"))).otherwise(empty_array(S)).alias("film_ids"),
    )
    other = requests.where(~F.col("endpoint").isin("list", "detail")).select(
        "request_id", F.lit(404).cast("bigint").alias("status"), F.lit(None).cast("bigint").alias("page"), empty_array(S).alias("film_ids")
    )
    return lists.unionByName(details).unionByName(other)


def genre_demand(catalog: Catalog, api_requests: DataFrame) -> DataFrame:
    """Single-film calls that found their film, per UTC month and genre name.

    A call counts under each of its film's genres, and under NULL when it has
    none.  Calls are counted per film first, so a film that everybody asks for
    is one row a month when it meets its genres.
    """
    calls = api_requests.where((F.col("endpoint") == "detail") & is_canonical_uuid(F.col("film_ref")))
    calls = calls.select("request_id", F.trunc(F.to_date("requested_at"), "month").alias("month"), F.col("film_ref").alias("id")).distinct()
    per_film = calls.groupBy("month", "id").agg(F.count(F.lit(1)).alias("calls"))
    per_film = per_film.join(catalog.film_work, "id", "left_semi")
    genres = linked_genres(catalog, once_per_link=False).select(F.col("film_work_id").alias("id"), F.col("name").alias("genre")).distinct()
    return per_film.join(genres, "id", "left").groupBy("month", "genre").agg(
        F.sum("calls").alias("requests"),
        F.count(F.lit(1)).alias("films"),
        F.min(F.struct(-F.col("calls"), "id"))["id"].alias("top_film"),
    )


# The API record's name lists and the role each one shows.
LISTED_ROLES = {"actors": "actor", "directors": "director", "writers": "scenarist"}


def api_schema_check(catalog: Catalog, size: int = PAGE_SIZE) -> DataFrame:
    """Films whose API record breaks the schema that clients rely on: their page and the fields at fault.

    Ids must be UUIDs, and titles, ratings, types and listed names must not be
    NULL.  Only credits of people without a name are looked at, so the lists
    themselves are never built.
    """
    nameless = catalog.person.where("full_name is null").select(F.col("id").alias("person_id"))
    lists = catalog.person_film_work.where(F.col("role").isin(*LISTED_ROLES.values())).join(nameless, "person_id", "left_semi")
    roles = lists.groupBy(F.col("film_work_id").alias("id")).agg(F.collect_set("role").alias("roles"))
    films = current_versions(catalog.film_work, ["title", "rating", "type"]).join(roles, "id", "left")
    rules = [("id", ~F.col("id").rlike(HYPHENATED_UUID))]
    rules += [(field, F.col(field).isNull()) for field in ("title", "rating", "type")]
    rules += [(field, F.array_contains("roles", role)) for field, role in LISTED_ROLES.items()]
    broken = films.withColumn("rating", rating_or_null(F.col("rating"))).select("id", rule_errors(rules).alias("errors"))
    page = F.ceil(F.col("position") / size).cast("bigint")
    return films_by_position(catalog).join(broken.where(F.size("errors") > 0), "id").select("id", page.alias("page"), "errors")
