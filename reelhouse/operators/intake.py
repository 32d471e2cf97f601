"""Keeping bad data out of the catalog: edits and raw rows checked against the model's rules.

``split_edits`` checks an edit feed before it is applied.  Payloads are read as
VARIANT, so a value of the wrong type can be told from a missing key and from
JSON null.  ``import_catalog`` reduces raw tables to rows that keep every rule
together; it goes through the rules in stages, because a film that is dropped
takes its links with it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.documents import current_versions, unique_by_id
from reelhouse.operators.quality import (
    BLANK,
    CREDIT_ROLES,
    FILM_TYPES,
    LINK_KEYS,
    MAX_CERTIFICATE,
    MAX_GENRE_NAME,
    credit_rules,
    film_rules,
    genre_rules,
    rule_errors,
)
from reelhouse.sources.catalog import Catalog

NUMBERS = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


# ------------------------------------------------------------- edits


def edit_errors(payload: Column, entity: Column, action: Column) -> Column:
    """The names of the rules an insert or update breaks, in a fixed order; empty for deletes.

    An unreadable payload breaks no other rule.  An absent key passes, except
    where an insert must give a value.  NULL means "use the default" in an
    insert, so it passes there for a type and a role, but not in an update.
    """
    data = F.try_parse_json(payload)
    readable = F.coalesce(F.schema_of_variant(data).startswith("OBJECT"), F.lit(False))
    inserts = action == "insert"

    def kind(key: str) -> Column:
        """The type of a key's value: VOID for JSON null, NULL for an absent key."""
        return F.schema_of_variant(F.try_variant_get(data, f"$.{key}", "variant"))

    def value(key: str, type_: str = "string") -> Column:
        return F.try_variant_get(data, f"$.{key}", type_)

    def given(key: str) -> Column:
        return kind(key).isNotNull() & (kind(key) != "VOID")

    def not_one_of(key: str, allowed: tuple[str, ...]) -> Column:
        listed = (kind(key) == "STRING") & value(key).isin(*allowed)
        return given(key) & ~listed | (kind(key) == "VOID") & ~inserts

    number = kind("rating").rlike(NUMBERS)
    dated = (kind("creation_date") == "STRING") & value("creation_date").rlike(ISO_DATE)
    dated &= F.try_to_date(value("creation_date"), "yyyy-MM-dd").isNotNull()
    named = given("name") & ~value("name").rlike(BLANK)
    rules = {
        "film_work": [
            ("rating_range", given("rating") & ~(number & value("rating", "double").between(0, 100))),
            ("type_enum", not_one_of("type", FILM_TYPES)),
            ("certificate_length", F.length(value("certificate")) > MAX_CERTIFICATE),
            ("creation_date_missing", (kind("creation_date").isNotNull() | inserts) & ~F.coalesce(dated, F.lit(False))),
        ],
        "person_film_work": [("role_enum", not_one_of("role", CREDIT_ROLES))],
        "genre": [
            ("name_blank", (kind("name").isNotNull() | inserts) & ~F.coalesce(named, F.lit(False))),
            ("name_length", F.length(value("name")) > MAX_GENRE_NAME),
        ],
    }
    broken = [(name, readable & (entity == table) & rule) for table, checks in rules.items() for name, rule in checks]
    found = rule_errors([("payload_unreadable", ~readable), *broken])
    return F.when(action == "delete", F.array().cast("array<string>")).otherwise(found)


def split_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edits that keep the rules, the others with their ``errors``); one row per edit id."""
    checked = edits.dropDuplicates(["edit_id"]).withColumn("errors", edit_errors(F.col("payload"), F.col("entity"), F.col("action")))
    return checked.where(F.size("errors") == 0).drop("errors"), checked.where(F.size("errors") > 0)


# ----------------------------------------------------------- raw rows


@dataclass
class Import:
    """The kept rows of all five tables, and the rows set aside: ``table``, ``id``, ``reason``, ``row`` (JSON)."""

    kept: Catalog
    aside: DataFrame


REASONS = ("invalid", "orphaned", "duplicate")


def _judged_links(links: DataFrame, keys: tuple[str, ...], kept: dict[str, DataFrame]) -> DataFrame:
    """Links with ``reason`` completed: orphaned, or not the first created for their keys (ties: the smallest id).

    Films come last, so the rows lie together by film when links with equal keys are compared.
    """
    for parent in ("genre", "person", "film_work"):
        if f"{parent}_id" in links.columns:
            present = kept[parent].select(F.col("id").alias(f"{parent}_id"), F.lit(True).alias("_present"))
            orphaned = F.when(F.col("_present").isNull(), F.lit("orphaned"))
            links = links.join(present, f"{parent}_id", "left").withColumn("reason", F.coalesce("reason", orphaned)).drop("_present")
    place = F.row_number().over(Window.partitionBy(*keys, "reason").orderBy("created", "id"))
    return links.withColumn("_place", place).withColumn("reason", F.coalesce("reason", F.when(F.col("_place") > 1, F.lit("duplicate"))))


def import_catalog(raw: Catalog, store: Callable[[DataFrame], DataFrame] | None = None) -> Import:
    """Keep the rows that satisfy all rules of the model at once, unchanged.

    Stages: the current version of each film and one copy of every other row;
    rows with allowed values; links whose parents were kept; one link for each
    film and genre, and for each film, person and role.  ``store`` may write
    each table with its rows' reasons once and return it read back; the kept
    rows, those set aside and the checks of links then do not repeat the work.
    """
    store = store or (lambda df: df)
    rows = {name: current_versions(df) if name == "film_work" else unique_by_id(df) for name, df in raw.tables().items()}
    rules = {"film_work": film_rules(), "person_film_work": credit_rules(), "genre": genre_rules()}
    aside, kept = [], {}

    for table in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
        columns = rows[table].columns
        broken = F.size(rule_errors(rules[table])) > 0 if table in rules else F.lit(False)
        judged = rows[table].withColumn("reason", F.when(broken, F.lit("invalid")))
        if table in LINK_KEYS:
            judged = _judged_links(judged, LINK_KEYS[table], kept)
        judged = store(judged.select(*columns, "reason"))
        kept[table] = judged.where("reason is null").select(columns)
        row = F.to_json(F.struct(*columns)).alias("row")
        aside.append(judged.where("reason is not null").select(F.lit(table).alias("table"), "id", "reason", row))
    together = aside[0]
    for part in aside[1:]:
        together = together.unionByName(part)
    return Import(Catalog(**kept), together)


def import_summary(raw: Catalog, kept: Catalog, aside: DataFrame) -> DataFrame:
    """Per table: rows read, and how many ended in each class."""
    counts = aside.groupBy("table").agg(*(F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS))
    sizes = None
    for name, df in raw.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("read")).select(
            F.lit(name).alias("table"), "read", getattr(kept, name).agg(F.count(F.lit(1))).scalar().alias("kept")
        )
        sizes = part if sizes is None else sizes.unionByName(part)
    found = sizes.join(counts, "table", "left").fillna(0)
    superseded = F.col("read") - F.col("kept") - sum((F.col(reason) for reason in REASONS), F.lit(0))
    return found.select("table", "read", superseded.alias("superseded"), *REASONS, "kept")
