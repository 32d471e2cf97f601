"""Declared schemas of the catalog, its feeds and the documents built from it.

Every column is nullable: the editors' database leaves many of them blank, and
the jobs must report such rows rather than fail on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()

FILM_WORK = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("creation_date", T.DateType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("type", S),
        T.StructField("certificate", S),
        T.StructField("file_path", S),
        T.StructField("created", TS),
        T.StructField("modified", TS),
    ]
)

PERSON = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("full_name", S),
        T.StructField("created", TS),
        T.StructField("modified", TS),
    ]
)

GENRE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("description", S),
        T.StructField("created", TS),
        T.StructField("modified", TS),
    ]
)

PERSON_FILM_WORK = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("film_work_id", S),
        T.StructField("person_id", S),
        T.StructField("role", S),
        T.StructField("created", TS),
    ]
)

GENRE_FILM_WORK = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("film_work_id", S),
        T.StructField("genre_id", S),
        T.StructField("created", TS),
    ]
)

CATALOG_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("entity", S),
        T.StructField("action", S),
        T.StructField("target_id", S),
        T.StructField("payload", S),
        T.StructField("edited_at", TS),
        T.StructField("received_at", TS),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", TS),
        T.StructField("endpoint", S),
        T.StructField("page", S),
        T.StructField("film_ref", S),
    ]
)

ADMIN_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("searched_at", TS),
        T.StructField("model", S),
        T.StructField("terms", S),
        T.StructField("filter_field", S),
        T.StructField("filter_value", S),
        T.StructField("date_range", S),
        T.StructField("order_by", S),
        T.StructField("page", T.LongType()),
    ]
)

SYNC_MARKS = T.StructType(
    [
        T.StructField("sync_job", S),
        T.StructField("mark", S),
        T.StructField("saved_at", TS),
    ]
)

CATALOG_SCHEMAS = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
}

FEED_SCHEMAS = {
    "catalog_edits": CATALOG_EDITS,
    "api_requests": API_REQUESTS,
    "admin_searches": ADMIN_SEARCHES,
    "sync_marks": SYNC_MARKS,
}

ALL_SCHEMAS = {**CATALOG_SCHEMAS, **FEED_SCHEMAS}

ID_NAME = T.StructType([T.StructField("id", S), T.StructField("name", S)])

CREDIT = T.StructType(
    [T.StructField("person_id", S), T.StructField("name", S), T.StructField("role", S)]
)

FILM_DOCUMENT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("imdb_rating", T.DoubleType()),
        T.StructField("genre", T.ArrayType(S)),
        T.StructField("director", S),
        T.StructField("actors_names", T.ArrayType(S)),
        T.StructField("writers_names", T.ArrayType(S)),
        T.StructField("actors", T.ArrayType(ID_NAME)),
        T.StructField("writers", T.ArrayType(ID_NAME)),
    ]
)

PERSON_DOCUMENT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("full_name", S),
        T.StructField("role", S),
        T.StructField("film_ids", T.ArrayType(S)),
    ]
)

GENRE_DOCUMENT = T.StructType([T.StructField("id", S), T.StructField("name", S)])

API_ITEM = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("creation_date", T.DateType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("type", S),
        T.StructField("genres", T.ArrayType(S)),
        T.StructField("actors", T.ArrayType(S)),
        T.StructField("directors", T.ArrayType(S)),
        T.StructField("writers", T.ArrayType(S)),
    ]
)

DOCUMENT_SCHEMAS = {"movies": FILM_DOCUMENT, "person": PERSON_DOCUMENT, "genre": GENRE_DOCUMENT}

FILM_DOCUMENT_COLUMNS = [f.name for f in FILM_DOCUMENT.fields]
API_ITEM_COLUMNS = [f.name for f in API_ITEM.fields]


def empty_array(element: T.DataType):
    """A typed empty array literal, for lists that must be [] and never NULL."""
    from pyspark.sql import functions as F

    return F.array().cast(T.ArrayType(element))
