"""Folding the normalized catalog into search documents.

Plan shape, chosen for scale: every per-film list is aggregated from its link
table on its own (one shuffle on ``film_work_id`` each) and the aggregates are
then joined to the current films one to one.  The aggregates and the current
films are all hash-partitioned on the film id, so those joins add no
exchange.  Joining the raw link tables first would multiply credits by genres
per film and then undo the fan-out with DISTINCT; this plan never builds that
product.

Repeated rows are collapsed with aggregations that combine map-side, so a
key holding a large share of the rows (a placeholder person on a tenth of all
credits, many copies of one film row) is reduced inside each map task before
it is shuffled.  Joins against people on ``person_id`` run under adaptive
execution with skew-join splitting, which divides the hot person's partition
among several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import CREDIT, FILM_DOCUMENT_COLUMNS, S, empty_array
from reelhouse.sources.catalog import Catalog, scan_modified_since, ts_literal

DOCUMENT_WRITER_ROLES = ("writer",)
API_WRITER_ROLES = ("scenarist",)


# ---------------------------------------------------------------- row identity


def current_versions(film_work: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per film id: the version with the greatest ``modified``.

    With ``columns``, only those are read besides ``id`` and ``modified``: the
    pick keeps whole rows, so Spark cannot leave out long texts by itself.

    NULL ``modified`` ranks below every value.  ``max`` over a struct led by
    ``modified`` picks that row and is a map-side-combinable aggregate, so
    copies of one id collapse before the shuffle.
    """
    if columns is not None:
        film_work = film_work.select("id", "modified", *[c for c in columns if c not in ("id", "modified")])
    others = [c for c in film_work.columns if c not in ("id", "modified")]
    latest = F.max(F.struct(F.col("modified"), *[F.col(c) for c in others])).alias("_v")
    return film_work.groupBy("id").agg(latest).select(
        *[F.col("id") if c == "id" else F.col(f"_v.{c}").alias(c) for c in film_work.columns]
    )


def unique_by_id(df: DataFrame) -> DataFrame:
    """One row per id, for tables whose rows with equal ids are copies."""
    return df.dropDuplicates(["id"])


def people_to_join(person: DataFrame, *columns: str) -> DataFrame:
    """``person_id`` and some columns, one row per person, ready for a join with credits.

    Rows with equal ids are copies, so this is one row per id.  As they were not
    dealt out by id alone, both sides of the join are exchanged for it, and
    Spark can split a person who holds a large share of all credits.
    """
    return person.select(F.col("id").alias("person_id"), *columns).distinct()


def current_film_ids(film_work: DataFrame) -> DataFrame:
    """Distinct film ids (every stored id has a current version)."""
    return film_work.select("id").distinct()


def restrict_links(links: DataFrame, film_ids: DataFrame | None) -> DataFrame:
    if film_ids is None:
        return links
    return links.join(film_ids.select(F.col(film_ids.columns[0]).alias("film_work_id")), "film_work_id", "left_semi")


def restrict_films(films: DataFrame, film_ids: DataFrame | None) -> DataFrame:
    if film_ids is None:
        return films
    return films.join(film_ids.select(F.col(film_ids.columns[0]).alias("id")), "id", "left_semi")


# ------------------------------------------------------------------- credits


def unique_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeats with a hash aggregate (combined map-side).

    For tables whose rows with equal ids are copies this equals one row per
    id, without a sort-based aggregate.
    """
    return df.distinct()


def credited_people(
    catalog: Catalog, film_ids: DataFrame | None = None, once_per_link: bool = True
) -> DataFrame:
    """Credit links joined to existing people.

    Columns: link_id, film_work_id, person_id, role, name.  Links to missing
    people drop out here.  Callers that deduplicate credits themselves pass
    ``once_per_link=False`` and skip collapsing repeated link rows, which
    would cost a shuffle of the largest table.  They get the plain person
    table, too: both sides of the join are then exchanged for it, and Spark
    can split a person who holds a large share of all credits.
    """
    links = catalog.person_film_work
    if once_per_link:
        links = unique_rows(links)
    links = restrict_links(links, film_ids)
    if once_per_link:
        people = people_to_join(catalog.person, "full_name")
    else:
        people = catalog.person.select(F.col("id").alias("person_id"), "full_name")
    people = people.withColumnRenamed("full_name", "name")
    return links.select(F.col("id").alias("link_id"), "film_work_id", "person_id", "role").join(people, "person_id")


def film_credits(catalog: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """Distinct (person id, name, role) credits per current film, sorted.

    ``collect_set`` deduplicates repeated links inside the partial aggregate;
    the sorted struct order is (person id, name, role) with NULLs first.
    """
    credits = (
        credited_people(catalog, film_ids, once_per_link=False)
        .groupBy("film_work_id")
        .agg(F.sort_array(F.collect_set(F.struct("person_id", "name", "role"))).alias("credits"))
    )
    films = restrict_films(current_film_ids(catalog.film_work), film_ids)
    return films.join(credits, films["id"] == credits["film_work_id"], "left").select(
        films["id"].alias("film_work_id"), F.coalesce("credits", empty_array(CREDIT)).alias("credits")
    )


def film_genres(catalog: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """Distinct names of the existing genres linked to each current film."""
    genres = genre_names_per_film(catalog, film_ids)
    films = restrict_films(current_film_ids(catalog.film_work), film_ids)
    return films.join(genres, films["id"] == genres["film_work_id"], "left").select(
        films["id"].alias("film_work_id"), F.coalesce("genres", empty_array(S)).alias("genres")
    )


def linked_genres(
    catalog: Catalog, film_ids: DataFrame | None = None, once_per_link: bool = True
) -> DataFrame:
    """Genre links (one per link id) joined to existing genres.

    The genre table is a fixed, small list; the planner broadcasts it when its
    measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    links = catalog.genre_film_work
    if once_per_link:
        links = unique_rows(links)
    links = restrict_links(links, film_ids)
    genres = unique_by_id(catalog.genre).select(F.col("id").alias("genre_id"), "name", F.col("modified").alias("genre_modified"))
    return links.select(F.col("id").alias("link_id"), "film_work_id", "genre_id").join(genres, "genre_id")


def genre_names_per_film(catalog: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    return (
        linked_genres(catalog, film_ids, once_per_link=False)
        .groupBy("film_work_id")
        .agg(F.array_sort(F.collect_set("name")).alias("genres"))
    )


def _id_name(c: Column) -> Column:
    return F.struct(c["person_id"].alias("id"), c["name"].alias("name"))


def split_roles(credits: Column, writer_roles: Iterable[str] = DOCUMENT_WRITER_ROLES) -> dict[str, Column]:
    """Actors and writers, as {id, name} pairs and as name lists, in credit order.

    Roles compare exactly; any other role goes to neither list.
    """
    roles = list(writer_roles)
    actors = F.filter(credits, lambda c: c["role"] == F.lit("actor"))
    writers = F.filter(credits, lambda c: c["role"].isin(roles))
    return {
        "actors": F.transform(actors, _id_name),
        "actors_names": F.transform(actors, lambda c: c["name"]),
        "writers": F.transform(writers, _id_name),
        "writers_names": F.transform(writers, lambda c: c["name"]),
    }


def pick_director(credits: Column) -> Column:
    """Name of the last ``director`` credit in credit order; '' when none.

    Credits are sorted by person id first, so this is the director with the
    greatest person id.  A NULL name of that person stays NULL.
    """
    directors = F.filter(credits, lambda c: c["role"] == F.lit("director"))
    return F.when(F.size(directors) > 0, F.try_element_at(directors, F.lit(-1))["name"]).otherwise(F.lit(""))


def film_documents(
    catalog: Catalog,
    film_ids: DataFrame | None = None,
    writer_roles: Iterable[str] = DOCUMENT_WRITER_ROLES,
) -> DataFrame:
    """One search document per current film.

    ``film_ids`` (one column of ids) limits the work to those films: links
    are semi-joined to the ids before any aggregation, so an incremental pass
    touches only the films it rebuilds.
    """
    films = restrict_films(current_versions(catalog.film_work, ["title", "description", "creation_date", "rating"]), film_ids)
    credits = (
        credited_people(catalog, film_ids, once_per_link=False)
        .groupBy("film_work_id")
        .agg(F.sort_array(F.collect_set(F.struct("person_id", "name", "role"))).alias("credits"))
    )
    genres = genre_names_per_film(catalog, film_ids)
    joined = films.join(credits, films["id"] == credits["film_work_id"], "left").drop("film_work_id")
    joined = joined.join(genres, joined["id"] == genres["film_work_id"], "left").drop("film_work_id")
    cr = F.coalesce(F.col("credits"), empty_array(CREDIT))
    parts = split_roles(cr, writer_roles)
    return joined.select(
        "id",
        "title",
        "description",
        F.col("rating").alias("imdb_rating"),
        F.coalesce(F.col("genres"), empty_array(S)).alias("genre"),
        pick_director(cr).alias("director"),
        parts["actors_names"].alias("actors_names"),
        parts["writers_names"].alias("writers_names"),
        parts["actors"].alias("actors"),
        parts["writers"].alias("writers"),
    )


def legacy_partial_documents(catalog: Catalog, mark) -> DataFrame:
    """Documents as the original person sync built them, kept for comparison.

    That sync filtered credits to changed people before aggregating, so each
    film reached through a changed person keeps only those credits, and a
    film without genres gets ``[NULL]``.
    """
    changed = unique_by_id(catalog.person).where(F.col("modified") > ts_literal(mark))
    people = changed.select(F.col("id").alias("person_id"), F.col("full_name").alias("name"))
    links = catalog.person_film_work.select("film_work_id", "person_id", "role")
    credits = (
        links.join(people, "person_id")
        .groupBy("film_work_id")
        .agg(F.sort_array(F.collect_set(F.struct("person_id", "name", "role"))).alias("credits"))
    )
    films = current_versions(catalog.film_work).join(
        credits, F.col("id") == credits["film_work_id"], "inner"
    ).drop("film_work_id")
    genres = genre_names_per_film(catalog)
    joined = films.join(genres, films["id"] == genres["film_work_id"], "left").drop("film_work_id")
    parts = split_roles(F.col("credits"))
    null_genre = F.array(F.lit(None).cast(S))
    genre = F.when(F.size(F.coalesce("genres", empty_array(S))) > 0, F.col("genres")).otherwise(null_genre)
    return joined.select(
        "id",
        "title",
        "description",
        F.col("rating").alias("imdb_rating"),
        genre.alias("genre"),
        pick_director(F.col("credits")).alias("director"),
        *[parts[c].alias(c) for c in ("actors_names", "writers_names", "actors", "writers")],
    ).select(*FILM_DOCUMENT_COLUMNS)


def legacy_sync_pass(catalog: Catalog, mark) -> DataFrame:
    """The film index that one pass of the original sync leaves, kept for comparison.

    Three feeds wrote whole documents one after the other: changed films, films
    of changed people with only those people's credits, and films of changed
    genres with only those genres.  The last feed to write a film wins, so its
    document may lack unchanged credits or genres.  ``feed`` names that feed.
    """
    changed = scan_modified_since(current_versions(catalog.film_work, []), mark).where("modified is not null").select("id")
    genres = catalog.genre.where(F.col("modified") > ts_literal(mark))
    linked = catalog.genre_film_work.join(genres.select(F.col("id").alias("genre_id")), "genre_id", "left_semi")
    feeds = {
        "film": film_documents(catalog, changed),
        "person": legacy_partial_documents(catalog, mark),
        "genre": film_documents(catalog.with_tables(genre=genres), linked.select("film_work_id").distinct()),
    }
    written = None
    for place, (name, rows) in enumerate(feeds.items()):
        rows = rows.select(*FILM_DOCUMENT_COLUMNS, F.lit(name).alias("feed"), F.lit(place).alias("place"))
        written = rows if written is None else written.unionByName(rows)
    others = [c for c in written.columns if c not in ("id", "place")]
    last = written.groupBy("id").agg(F.max(F.struct("place", *others)).alias("last")).select("id", "last.*")
    genre = F.when(F.size("genre") > 0, F.col("genre")).otherwise(F.array(F.lit(None).cast(S)))
    return last.withColumn("genre", genre).select(*FILM_DOCUMENT_COLUMNS, "feed")


# -------------------------------------------------------------------- people


def person_films_by_role(catalog: Catalog) -> DataFrame:
    """Distinct existing film ids per (person, role), NULL role a group of its own.

    Links are pre-aggregated per (person, role) before meeting the people
    table, so a prolific person contributes one row per role to that join.
    A person without links gives one row with NULL role and [].
    """
    links = catalog.person_film_work
    films = current_film_ids(catalog.film_work).select(F.col("id").alias("film_work_id"), F.lit(True).alias("_exists"))
    per_role = (
        links.join(films, "film_work_id", "left")
        .groupBy("person_id", "role")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("_exists"), F.col("film_work_id")))).alias("film_ids"),
        )
    )
    people = unique_by_id(catalog.person)
    return people.join(per_role, people["id"] == per_role["person_id"], "left").select(
        people["id"],
        "role",
        "full_name",
        F.coalesce("film_ids", empty_array(S)).alias("film_ids"),
        "modified",
    )


def person_documents_and_rejects(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Person documents (one role per person) and the people kept aside.

    A document takes the person's greatest role by code point and the films
    credited in it.  People with no role (no links, or only NULL roles) or
    with no name cannot form a valid document and go to the rejects.
    """
    by_role = person_films_by_role(catalog)
    per_person = by_role.groupBy("id").agg(
        F.first("full_name").alias("full_name"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("role", "film_ids"))).alias("_best"),
    )
    documents = per_person.where(F.col("_best").isNotNull()).select(
        "id", "full_name", F.col("_best.role").alias("role"), F.col("_best.film_ids").alias("film_ids")
    )
    return documents, person_rejects(catalog)


def person_documents(catalog: Catalog) -> DataFrame:
    return person_documents_and_rejects(catalog)[0]


def person_rejects(catalog: Catalog) -> DataFrame:
    """People without a role or a name, with the reasons; needs no film lists."""
    roles = catalog.person_film_work.groupBy("person_id").agg(F.max("role").alias("_role"))
    people = unique_by_id(catalog.person)
    errors = F.array_compact(
        F.array(
            F.when(F.col("_role").isNull(), F.lit("role_missing")),
            F.when(F.col("full_name").isNull(), F.lit("full_name_missing")),
        )
    )
    found = people.join(roles, people["id"] == roles["person_id"], "left")
    return found.select("id", "full_name", errors.alias("errors")).where(F.size("errors") > 0)


def flatten_film_ids(wrapped: Column) -> Column:
    """A JSON array of ``{"films": id}`` objects as a flat list of ids."""
    parsed = F.from_json(wrapped, "array<struct<films:string>>")
    return F.coalesce(F.transform(parsed, lambda o: o["films"]), empty_array(S))


def wrap_film_ids(film_ids: Column) -> Column:
    """The inverse: a list of ids as a JSON array of ``{"films": id}``."""
    return F.to_json(F.transform(film_ids, lambda i: F.struct(i.alias("films"))))


# -------------------------------------------------------------------- genres


def genre_documents(genre: DataFrame) -> DataFrame:
    """``{id, name}`` per genre, used by a film or not, name as stored."""
    return unique_by_id(genre).select("id", "name")


def genre_latest(genre: DataFrame, mark=None) -> DataFrame:
    """One row per genre id with its latest ``modified`` (after ``mark`` if given)."""
    rows = scan_modified_since(genre, mark)
    return rows.groupBy("id").agg(F.max(F.struct("modified", "name")).alias("_v")).select(
        "id", F.col("_v.name").alias("name"), F.col("_v.modified").alias("modified")
    )


def film_last_change(catalog: Catalog) -> DataFrame:
    """Latest ``modified`` among each film's existing people and genres."""
    people = people_to_join(catalog.person, "modified").withColumnRenamed("modified", "m")
    by_person = (
        catalog.person_film_work.select("film_work_id", "person_id")
        .join(people, "person_id")
        .groupBy("film_work_id")
        .agg(F.max("m").alias("person_modified"))
    )
    by_genre = linked_genres(catalog, once_per_link=False).groupBy("film_work_id").agg(F.max("genre_modified").alias("genre_modified"))
    films = current_film_ids(catalog.film_work)
    out = films.join(by_person, films["id"] == by_person["film_work_id"], "left").drop("film_work_id")
    out = out.join(by_genre, out["id"] == by_genre["film_work_id"], "left").drop("film_work_id")
    return out.select(F.col("id").alias("film_work_id"), "person_modified", "genre_modified")
