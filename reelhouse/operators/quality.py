"""Data rules of the catalog and of the documents built from it.

Each check is a Spark job that returns the failing rows with the rules they
break (``array_compact`` over one ``when`` per rule, in a fixed order), so
one pass over a table evaluates every rule.  Valid rows continue; failing
ones are written aside instead of stopping a sync.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.scalar import is_canonical_uuid
from reelhouse.operators.documents import current_versions, unique_by_id, unique_rows
from reelhouse.sources.catalog import Catalog

FILM_TYPES = ("movie", "tv_show")
CREDIT_ROLES = ("actor", "director", "scenarist")
MAX_CERTIFICATE = 512
MAX_GENRE_NAME = 255
# Empty or white space only (Unicode white space and separators included).
BLANK = r"^[\s\p{Z}]*$"


def rule_errors(rules: list[tuple[str, Column]]) -> Column:
    """The names of the rules whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


# ----------------------------------------------------------- documents


def movie_document_rules() -> list[tuple[str, Column]]:
    lists = ["genre", "actors_names", "writers_names", "actors", "writers"]
    missing_list = F.lit(False)
    for c in lists:
        missing_list = missing_list | F.col(c).isNull()
    return [
        ("id_not_uuid", ~is_canonical_uuid(F.col("id"))),
        ("title_missing", F.col("title").isNull()),
        ("director_missing", F.col("director").isNull()),
        ("lists_missing", missing_list),
    ]


def person_document_rules() -> list[tuple[str, Column]]:
    return [
        ("id_not_uuid", ~is_canonical_uuid(F.col("id"))),
        ("full_name_missing", F.col("full_name").isNull()),
        ("role_missing", F.col("role").isNull()),
    ]


def genre_document_rules() -> list[tuple[str, Column]]:
    return [
        ("id_not_uuid", ~is_canonical_uuid(F.col("id"))),
        ("name_missing", F.col("name").isNull()),
    ]


DOCUMENT_RULES = {
    "movies": movie_document_rules,
    "person": person_document_rules,
    "genre": genre_document_rules,
}


def with_errors(documents: DataFrame, index: str) -> DataFrame:
    """The documents with the names of the rules they break in ``errors``."""
    return documents.withColumn("errors", rule_errors(DOCUMENT_RULES[index]()))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid documents, rejects with ``errors``) of documents that have their ``errors``.

    Callers that use both sides store the checked documents first, so that
    they are built once.
    """
    return checked.where(F.size("errors") == 0).drop("errors"), checked.where(F.size("errors") > 0)


def split_valid(documents: DataFrame, index: str) -> tuple[DataFrame, DataFrame]:
    """(valid documents, rejects with ``errors``) for one index."""
    return split_checked(with_errors(documents, index))


def validate_documents(movies: DataFrame, people_by_role: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per (index, id, role) breaking a document rule, with the rules."""
    parts = []
    for index, docs, role in (
        ("movies", movies, F.lit(None).cast("string")),
        ("person", people_by_role, F.col("role")),
        ("genre", genres, F.lit(None).cast("string")),
    ):
        _, rejects = split_valid(docs, index)
        parts.append(rejects.select(F.lit(index).alias("index"), "id", role.alias("role"), "errors"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------- catalog


def film_rules() -> list[tuple[str, Column]]:
    return [
        ("rating_range", (F.col("rating") < 0) | (F.col("rating") > 100)),
        ("type_enum", F.col("type").isNull() | ~F.col("type").isin(*FILM_TYPES)),
        ("certificate_length", F.length("certificate") > MAX_CERTIFICATE),
        ("creation_date_missing", F.col("creation_date").isNull()),
    ]


def credit_rules() -> list[tuple[str, Column]]:
    return [("role_enum", F.col("role").isNull() | ~F.col("role").isin(*CREDIT_ROLES))]


def genre_rules() -> list[tuple[str, Column]]:
    return [
        ("name_blank", F.col("name").isNull() | F.col("name").rlike(BLANK)),
        ("name_length", F.length("name") > MAX_GENRE_NAME),
    ]


def validate_catalog(catalog: Catalog) -> DataFrame:
    """One row per failing (table, id): current films, credit links, genres."""
    checks = (
        ("film_work", current_versions(catalog.film_work, ["rating", "type", "certificate", "creation_date"]), film_rules()),
        ("person_film_work", unique_by_id(catalog.person_film_work), credit_rules()),
        ("genre", unique_by_id(catalog.genre), genre_rules()),
    )
    parts = [
        rows.select(F.lit(table).alias("table"), "id", rule_errors(rules).alias("errors")).where(F.size("errors") > 0)
        for table, rows, rules in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LINK_KEYS = {
    "genre_film_work": ("film_work_id", "genre_id"),
    "person_film_work": ("film_work_id", "person_id", "role"),
}


def repeated_ids(catalog: Catalog) -> DataFrame:
    """(table, id, rows) for every id stored on more than one row."""
    parts = [
        df.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
            F.lit(name).alias("table"), "id", "rows"
        )
        for name, df in catalog.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_links(catalog: Catalog) -> DataFrame:
    """(table, key, rows): link keys held by more than one distinct link id.

    Distinct (key, id) pairs are formed first (combined map-side), so a key
    repeated on many rows is reduced before the count.
    """
    parts = []
    for name, keys in LINK_KEYS.items():
        df = getattr(catalog, name)
        key = F.concat_ws(":", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
        parts.append(
            df.select(*keys, "id")
            .distinct()
            .groupBy(*keys)
            .agg(F.count("id").alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table"), key.alias("key"), "rows")
        )
    return parts[0].unionByName(parts[1])


def duplicate_keys(catalog: Catalog) -> DataFrame:
    ids = repeated_ids(catalog).select("table", F.lit("id").alias("kind"), F.col("id").alias("key"), "rows")
    links = repeated_links(catalog).select("table", F.lit("link").alias("kind"), "key", "rows")
    return ids.unionByName(links).select("table", "kind", "key", F.col("rows").cast("bigint"))


def _missing_parents(catalog: Catalog) -> DataFrame:
    """The distinct link rows that lack a parent, with a flag for each kind of parent.

    The tables meet as they are stored, so Spark can split a person who holds a
    large share of all credits.  Repeated rows are collapsed afterwards, when few
    are left.
    """
    found = None
    for table, parents in (("person_film_work", ("film_work", "person")), ("genre_film_work", ("film_work", "genre"))):
        links = getattr(catalog, table)
        orphans = None
        for parent in parents:
            key = f"{parent}_id"
            ids = getattr(catalog, parent).select(F.col("id").alias(key))
            part = links.join(ids, key, "left_anti").select(*links.columns, F.lit(parent).alias("parent"))
            orphans = part if orphans is None else orphans.unionByName(part)
        lacking = {"no_film": "film_work", "no_person": "person", "no_genre": "genre"}
        flags = [F.bool_or(F.col("parent") == parent).alias(flag) for flag, parent in lacking.items()]
        rows = orphans.groupBy(*links.columns).agg(*flags).select(F.lit(table).alias("table"), "id", *lacking)
        found = rows if found is None else found.unionByName(rows)
    return found


def orphan_links(catalog: Catalog) -> DataFrame:
    """Links whose film, person or genre does not exist."""
    flags = _missing_parents(catalog)
    missing = rule_errors(
        [("film", F.col("no_film")), ("person", F.col("no_person")), ("genre", F.col("no_genre"))]
    )
    return flags.select("table", "id", missing.alias("missing")).where(F.size("missing") > 0)


# Every (table, rule) of the quality report, in report order.
REPORT_RULES = [
    ("film_work", "rating_range"),
    ("film_work", "type_enum"),
    ("film_work", "certificate_length"),
    ("film_work", "creation_date_missing"),
    ("person_film_work", "role_enum"),
    ("genre", "name_blank"),
    ("genre", "name_length"),
    ("film_work", "duplicate_id"),
    ("person", "duplicate_id"),
    ("genre", "duplicate_id"),
    ("person_film_work", "duplicate_id"),
    ("genre_film_work", "duplicate_id"),
    ("person_film_work", "duplicate_link"),
    ("genre_film_work", "duplicate_link"),
    ("person_film_work", "orphan_film"),
    ("person_film_work", "orphan_person"),
    ("genre_film_work", "orphan_film"),
    ("genre_film_work", "orphan_genre"),
]


def failing_rows(catalog: Catalog) -> DataFrame:
    """(table, row, rules) for every distinct catalog row breaking a value rule.

    This is the quarantine table; ``row`` is the row as JSON.
    """
    checks = (
        ("film_work", unique_rows(catalog.film_work), film_rules()),
        ("person_film_work", unique_rows(catalog.person_film_work), credit_rules()),
        ("genre", unique_rows(catalog.genre), genre_rules()),
    )
    parts = [
        rows.select(
            F.lit(table).alias("table"),
            "id",
            F.to_json(F.struct(*rows.columns)).alias("row"),
            rule_errors(rules).alias("rules"),
        ).where(F.size("rules") > 0)
        for table, rows, rules in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catalog_quality_report(catalog: Catalog, quarantine: DataFrame | None = None) -> DataFrame:
    """Failing counts per (table, rule), every rule present even at 0."""
    spark = catalog.film_work.sparkSession
    rows = quarantine if quarantine is not None else failing_rows(catalog)
    value_counts = rows.select("table", F.explode("rules").alias("rule")).groupBy("table", "rule").agg(
        F.count(F.lit(1)).alias("failing")
    )
    dup_ids = repeated_ids(catalog).groupBy("table").agg(F.count(F.lit(1)).alias("failing")).select(
        "table", F.lit("duplicate_id").alias("rule"), "failing"
    )
    dup_links = repeated_links(catalog).groupBy("table").agg(F.count(F.lit(1)).alias("failing")).select(
        "table", F.lit("duplicate_link").alias("rule"), "failing"
    )
    flags = _missing_parents(catalog)
    orphans = flags.groupBy("table").agg(
        F.count_if("no_film").alias("orphan_film"),
        F.count_if("no_person").alias("orphan_person"),
        F.count_if("no_genre").alias("orphan_genre"),
    )
    orphans = orphans.select(
        "table",
        F.explode(
            F.array(
                *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failing")) for r in ("orphan_film", "orphan_person", "orphan_genre")]
            )
        ).alias("_r"),
    ).select("table", "_r.rule", "_r.failing")
    counts = value_counts.unionByName(dup_ids).unionByName(dup_links).unionByName(orphans)
    rules = spark.createDataFrame(REPORT_RULES, "table string, rule string")
    return rules.join(counts, ["table", "rule"], "left").select(
        "table", "rule", F.coalesce(F.col("failing"), F.lit(0)).cast("bigint").alias("failing")
    )
