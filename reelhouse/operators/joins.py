"""Flat join views of the catalog.

These views are the joined rows themselves (a film's credits paired with its
genres, a person's films, a page's links), for consumers that want rows rather
than nested documents.  Every join is an equi-join on ids.  The film-side
joins all key on the film id, so their inputs share one hash partitioning.
The person-side join keys on ``person_id``, where adaptive execution splits
the hot placeholder person's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.documents import current_versions, people_to_join, unique_by_id, unique_rows
from reelhouse.sources.catalog import Catalog


def film_star_join(catalog: Catalog) -> DataFrame:
    """Every current film with each credit link paired with each genre link.

    A film without credits or without genres keeps one row with NULLs on
    that side.  Names come from existing people and genres (NULL when the
    link points to a missing one); repeated links under different ids stay
    separate rows.
    """
    films = current_versions(catalog.film_work, ["title"]).select(F.col("id").alias("film_id"), "title")
    people = people_to_join(catalog.person, "full_name").withColumnRenamed("full_name", "person_name")
    credits = (
        unique_rows(catalog.person_film_work)
        .select(F.col("id").alias("person_link_id"), F.col("film_work_id").alias("film_id"), "person_id", "role")
        .join(people, "person_id", "left")
    )
    genres = unique_by_id(catalog.genre).select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    glinks = (
        unique_rows(catalog.genre_film_work)
        .select(F.col("id").alias("genre_link_id"), F.col("film_work_id").alias("film_id"), "genre_id")
        .join(genres, "genre_id", "left")
    )
    return (
        films.join(credits, "film_id", "left")
        .join(glinks, "film_id", "left")
        .select(
            "film_id", "title", "person_link_id", "person_id", "person_name", "role",
            "genre_link_id", "genre_id", "genre_name",
        )
    )


def person_film_join(catalog: Catalog) -> DataFrame:
    """Every person with each of their credit links; people without links keep one row.

    Credited people come from an inner join (which adaptive execution can
    split on a hot person); people without links are an anti-join against
    the distinct credited ids, so no outer join has to hold the hot person's
    links on its preserved side.
    """
    people = people_to_join(catalog.person, "full_name")
    links = unique_rows(catalog.person_film_work).select(
        "person_id", F.col("id").alias("link_id"), "role", F.col("film_work_id").alias("_film")
    )
    films = current_versions(catalog.film_work, ["title"]).select(F.col("id").alias("_film"), "title", F.lit(True).alias("_exists"))
    credited = people.join(links, "person_id").join(films, "_film", "left").select(
        "person_id", "full_name", "link_id", "role",
        F.when(F.col("_exists"), F.col("_film")).alias("film_id"), "title",
    )
    uncredited = people.join(links.select("person_id").distinct(), "person_id", "left_anti").select(
        "person_id", "full_name",
        F.lit(None).cast("string").alias("link_id"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("film_id"), F.lit(None).cast("string").alias("title"),
    )
    return credited.unionByName(uncredited)


def film_links(catalog: Catalog, film_ids: DataFrame) -> DataFrame:
    """Genre and credit links of the chosen films whose genre or person exists.

    ``film_ids`` (one column) is semi-joined to the link tables first, so
    only the chosen films' links are read past the scan.
    """
    ids = film_ids.select(F.col(film_ids.columns[0]).alias("film_work_id")).distinct()
    genres = unique_by_id(catalog.genre).select(F.col("id").alias("target_id"), F.col("name").alias("label"))
    people = unique_by_id(catalog.person).select(F.col("id").alias("target_id"), F.col("full_name").alias("label"))
    glinks = (
        unique_rows(catalog.genre_film_work).join(ids, "film_work_id", "left_semi")
        .select("film_work_id", F.col("id").alias("link_id"), F.col("genre_id").alias("target_id"))
        .join(genres, "target_id")
        .select("film_work_id", "link_id", F.lit("genre").alias("kind"), "target_id", "label",
                F.lit(None).cast("string").alias("role"))
    )
    credits = (
        unique_rows(catalog.person_film_work).join(ids, "film_work_id", "left_semi")
        .select("film_work_id", F.col("id").alias("link_id"), F.col("person_id").alias("target_id"), "role")
        .join(people, "target_id")
        .select("film_work_id", "link_id", F.lit("credit").alias("kind"), "target_id", "label", "role")
    )
    return glinks.unionByName(credits)
