"""The admin's edit feed applied as set-based changes.

The feed carries inserts, updates and deletes of all five tables, with
repeated deliveries and late arrivals.  Edits are deduplicated by edit id,
payloads are parsed once into typed columns, and every table is folded with
the same rule per row id, in (edited_at, edit_id) order:

* the last insert or delete decides whether the row exists at the end;
* an insert sets every field from its payload (absent keys give NULL or the
  model default); a row that had no insert or delete keeps its stored fields;
* updates after that last insert (or after the start) set only their own
  payload keys, the latest per field winning; updates of rows that do not
  exist at that point do nothing.

Deleting a film, person or genre deletes the links it has at that moment.
Those become link deletes of the same time, so a film that is deleted and
inserted again comes back without its old links, and keeps its later ones.

Only rows that some edit names are shuffled for the fold; untouched rows pass
through with a semi/anti join on the edited ids.
"""

from __future__ import annotations

from dataclasses import replace

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.documents import current_versions, unique_by_id, unique_rows
from reelhouse.sources.catalog import Catalog

# Editable fields of each table, as the payloads name them.
ENTITY_FIELDS = {
    "film_work": ("title", "description", "creation_date", "rating", "type", "certificate", "file_path"),
    "person": ("full_name",),
    "genre": ("name", "description"),
    "person_film_work": ("film_work_id", "person_id", "role"),
    "genre_film_work": ("film_work_id", "genre_id"),
}
# Model defaults an insert fills in when its payload leaves a field out.
INSERT_DEFAULTS = {
    ("film_work", "type"): "movie",
    ("film_work", "certificate"): "",
    ("person_film_work", "role"): "actor",
}
TEXT_KEYS = (
    "title", "full_name", "name", "description", "type", "role",
    "film_work_id", "person_id", "genre_id", "certificate", "file_path",
)
PAYLOAD = T.StructType(
    [T.StructField(k, T.StringType()) for k in TEXT_KEYS]
    + [T.StructField("creation_date", T.StringType()), T.StructField("rating", T.DoubleType())]
)
PARSED_COLUMNS = (
    "title", "full_name", "name", "description", "type", "role",
    "film_work_id", "person_id", "genre_id", "creation_date", "rating",
)
LATE_AFTER = "INTERVAL 1 DAY"


def edit_feed_dedup(edits: DataFrame) -> DataFrame:
    """One row per edit id (redeliveries are identical rows) with a lateness flag."""
    return edits.dropDuplicates(["edit_id"]).withColumn(
        "late", F.col("received_at") > F.col("edited_at") + F.expr(LATE_AFTER)
    )


def parse_edit_payloads(edits: DataFrame) -> DataFrame:
    """Typed payload columns, the payload's key list, and a bad-payload flag.

    A payload that is not a JSON object (truncated text, an array) is bad and
    gives NULL in every typed column.  A NULL payload (deletes) is not bad.
    """
    keys = F.json_object_keys(F.col("payload"))
    bad = F.col("payload").isNotNull() & keys.isNull()
    parsed = F.from_json(F.col("payload"), PAYLOAD)
    typed = []
    for k in PARSED_COLUMNS:
        v = parsed[k]
        if k == "creation_date":
            v = F.try_to_date(v, "yyyy-MM-dd")
        typed.append(F.when(~bad, v).alias(k))
    for k in ("certificate", "file_path"):
        typed.append(F.when(~bad, parsed[k]).alias(k))
    return edits.dropDuplicates(["edit_id"]).select(
        "edit_id",
        "entity",
        "action",
        F.lower(F.col("target_id")).alias("target_id"),
        *typed,
        F.coalesce(keys, F.array().cast("array<string>")).alias("keys"),
        bad.alias("bad_payload"),
        "edited_at",
        "received_at",
    )


def usable_edits(parsed: DataFrame, entity: str) -> DataFrame:
    return parsed.where((F.col("entity") == entity) & ~F.col("bad_payload"))


def with_insert_ids(parsed: DataFrame) -> DataFrame:
    """Inserts without a target get a fresh random UUID.

    ``uuid()`` is not reproducible, so callers write the result once before
    using it twice.
    """
    return parsed.withColumn(
        "target_id",
        F.when((F.col("action") == "insert") & F.col("target_id").isNull(), F.expr("uuid()")).otherwise(
            F.col("target_id")
        ),
    )


def id_from_edit(edit_id: Column) -> Column:
    """A UUID-shaped id derived from the edit id, the same on every run."""
    h = F.md5(F.concat(F.lit("edit:"), edit_id.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def _order(c_prefix: str = "") -> Column:
    return F.struct(F.col(f"{c_prefix}edited_at"), F.col(f"{c_prefix}edit_id"))


def fold_entity(rows: DataFrame, edits: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Apply one table's edits; returns (new table, per-id change log).

    ``rows`` has one row per id.  ``edits`` are parsed, usable edits of this
    entity with ``target_id`` set.  The change log has one row per edited
    id: ``existed``, ``exists``, ``changed_at`` (latest applied edit),
    ``touched`` (some edit took effect) and, for links, ``old_film`` (the film
    of the row before its edits).
    """
    fields = ENTITY_FIELDS[entity]
    e = edits.where(F.col("target_id").isNotNull()).withColumnRenamed("target_id", "id")
    life = (
        e.where(F.col("action").isin("insert", "delete"))
        .groupBy("id")
        .agg(F.max(F.struct("edited_at", "edit_id", "action", *fields)).alias("_life"))
    )
    ups = e.where(F.col("action") == "update").join(life, "id", "left")
    after_life = F.col("_life").isNull() | (_order() > F.struct(F.col("_life.edited_at"), F.col("_life.edit_id")))
    ups = ups.where(after_life)
    field_aggs = [
        F.max(F.when(F.array_contains("keys", f), F.struct("edited_at", "edit_id", F.col(f).alias("v")))).alias(f"_u_{f}")
        for f in fields
    ]
    updates = ups.groupBy("id").agg(F.max("edited_at").alias("_u_at"), *field_aggs)
    edited_ids = e.select("id").distinct()

    touched_rows = rows.join(edited_ids, "id", "left_semi").withColumn("_existed", F.lit(True))
    untouched = rows.join(edited_ids, "id", "left_anti")

    folded = (
        edited_ids.join(touched_rows, "id", "left")
        .join(life, "id", "left")
        .join(updates, "id", "left")
    )
    existed = F.coalesce(F.col("_existed"), F.lit(False))
    born = F.col("_life.action") == "insert"
    alive_before_updates = F.when(F.col("_life").isNotNull(), born).otherwise(existed)
    exists = F.coalesce(alive_before_updates, F.lit(False))
    out_cols = []
    for c in rows.columns:
        if c == "id":
            out_cols.append(F.col("id"))
        elif c in fields:
            base = F.when(born, F.col(f"_life.{c}")).otherwise(F.col(c))
            default = INSERT_DEFAULTS.get((entity, c))
            if default is not None:
                base = F.when(born, F.coalesce(F.col(f"_life.{c}"), F.lit(default))).otherwise(base)
            upd = F.col(f"_u_{c}")
            out_cols.append(F.when(upd.isNotNull(), upd["v"]).otherwise(base).cast(rows.schema[c].dataType).alias(c))
        elif c == "created":
            out_cols.append(F.when(born, F.col("_life.edited_at")).otherwise(F.col("created")).alias(c))
        elif c == "modified":
            out_cols.append(F.coalesce(_latest_applied(existed), F.col("modified")).alias(c))
        else:
            out_cols.append(F.col(c))
    applied_at = _latest_applied(existed)
    log = folded.select(
        "id",
        existed.alias("existed"),
        exists.alias("exists"),
        applied_at.alias("changed_at"),
        applied_at.isNotNull().alias("touched"),
        *out_cols[1:],
        *([F.col("film_work_id").alias("old_film")] if "film_work_id" in rows.columns else []),
    )
    new_rows = log.where("exists").select(*rows.columns)
    return untouched.unionByName(new_rows), log


def cascaded_deletes(
    links: DataFrame, edits: DataFrame, entity: str, deletes: dict[str, DataFrame], store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The link deletes that follow from deleted parents, as edits of ``entity``.

    ``links`` has one row per id and ``edits`` are the usable edits of that link
    table.  ``deletes`` maps each parent column to the parent's delete edits.
    A link's life is cut into spans in which its parents stay the same; a
    parent's delete ends the lives of the links whose span it falls into.
    ``film_work_id`` is the film that lost the link.  ``store`` may write the
    links, marked as edited or not, once and return them read back.
    """
    parents = list(deletes)
    edits = edits.where(F.col("target_id").isNotNull())
    events = edits.select(F.col("target_id").alias("id"), _order().alias("at"), "action", "keys", *parents)
    edited = events.select("id").distinct()
    marked = links.select("id", *parents).join(edited.withColumn("_edited", F.lit(True)), "id", "left")
    marked = marked if store is None else store(marked)
    stored = marked.where("_edited").select("id", F.lit(None).cast(events.schema["at"].dataType).alias("at"), F.lit("insert").alias("action"), F.array().cast("array<string>").alias("keys"), *parents)
    events = events.unionByName(stored)
    in_order = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first())
    events = events.withColumn("life", F.count_if(F.col("action") != "update").over(in_order)).withColumn("until", F.lead("at").over(in_order))
    so_far = Window.partitionBy("id", "life").orderBy(F.col("at").asc_nulls_first())
    spans = events.select(
        "id",
        "life",
        "at",
        "until",
        F.first("action").over(so_far).alias("born"),
        *[
            F.last(F.when((F.col("action") == "insert") | F.array_contains("keys", c), F.struct(c)), ignorenulls=True).over(so_far)[c].alias(c)
            for c in parents
        ],
    ).where("born = 'insert'")
    untouched = marked.where("_edited is null").select("id", F.lit(1).cast("long").alias("life"), *parents)
    # Only the first delete inside a span matters.  Pairing spans with all deletes of a
    # parent would grow with their product, as a genre has many links and many deletes.
    ended = None
    for column, gone in deletes.items():
        gone = gone.select(F.col("target_id").alias(column), _order().alias("deleted"))
        first = gone.groupBy(column).agg(F.min("deleted").alias("deleted"))
        part = untouched.join(first, column).select("id", "life", "deleted", "film_work_id")
        ended = part if ended is None else ended.unionByName(part)
        both = spans.where(F.col(column).isNotNull()).select(
            F.col(column).alias("_parent"), "id", "life", "at", "until", "film_work_id", F.lit(None).cast(events.schema["at"].dataType).alias("deleted")
        ).unionByName(gone.select(F.col(column).alias("_parent"), F.col("deleted").alias("at"), "deleted"), allowMissingColumns=True)
        latest_first = Window.partitionBy("_parent").orderBy(F.col("at").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
        following = both.withColumn("deleted", F.min("deleted").over(latest_first)).where("id is not null")
        inside = F.col("deleted").isNotNull() & (F.col("until").isNull() | (F.col("deleted") < F.col("until")))
        ended = ended.unionByName(following.where(inside).select("id", "life", "deleted", "film_work_id"))
    first = ended.groupBy("id", "life").agg(F.min(F.struct("deleted", "film_work_id")).alias("end"))
    return first.select(
        "end.deleted.edit_id",
        F.lit(entity).alias("entity"),
        F.lit("delete").alias("action"),
        F.col("id").alias("target_id"),
        "end.film_work_id",
        F.array().cast("array<string>").alias("keys"),
        F.lit(False).alias("bad_payload"),
        "end.deleted.edited_at",
    )


def _latest_applied(existed: Column) -> Column:
    """Latest edit time that took effect on a row, NULL when none did.

    The last insert or delete takes effect unless it deletes a row that never
    existed; updates take effect while the row exists.
    """
    born = F.col("_life.action") == "insert"
    life_at = F.when(F.col("_life").isNotNull() & (born | existed), F.col("_life.edited_at"))
    updates_apply = F.when(F.col("_life").isNull(), existed).otherwise(born)
    return F.greatest(life_at, F.when(updates_apply, F.col("_u_at")))


# ---------------------------------------------------------------- views


def insert_rows(parsed_with_ids: DataFrame) -> DataFrame:
    """New film rows from film insert edits, filling id, stamps and defaults."""
    ins = usable_edits(parsed_with_ids, "film_work").where(F.col("action") == "insert")
    return ins.select(
        "edit_id",
        F.col("target_id").alias("id"),
        "title",
        "description",
        "creation_date",
        "rating",
        F.coalesce("type", F.lit("movie")).alias("type"),
        F.lit("").alias("certificate"),
        F.lit(None).cast("string").alias("file_path"),
        F.col("edited_at").alias("created"),
        F.col("edited_at").alias("modified"),
    )


def update_rows(catalog: Catalog, parsed: DataFrame) -> DataFrame:
    """Current films after their update edits, for films that have any."""
    films = current_versions(catalog.film_work)
    ups = usable_edits(parsed, "film_work").where(F.col("action") == "update")
    fields = ENTITY_FIELDS["film_work"]
    agg = ups.groupBy(F.col("target_id").alias("id")).agg(
        F.max("edited_at").alias("_at"),
        *[
            F.max(F.when(F.array_contains("keys", f), F.struct("edited_at", "edit_id", F.col(f).alias("v")))).alias(f"_u_{f}")
            for f in fields
        ],
    )
    joined = films.join(agg, "id")
    cols = []
    for c in films.columns:
        if c in fields:
            cols.append(F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}.v")).otherwise(F.col(c)).cast(films.schema[c].dataType).alias(c))
        elif c == "modified":
            cols.append(F.col("_at").alias("modified"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def edit_links(
    catalog: Catalog, parsed_with_ids: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new credit link table, affected films with link counts and stamps).

    ``store`` may write the change log and the affected films once each and
    return them read back; later uses then do not repeat the fold.
    """
    store = store or (lambda df: df)
    links = unique_rows(catalog.person_film_work)
    log = store(fold_entity(links, usable_edits(parsed_with_ids, "person_film_work"), "person_film_work")[1])
    untouched = links.join(log.select("id"), "id", "left_anti")
    new_links = untouched.unionByName(log.where("exists").select(*links.columns))
    old = catalog.person_film_work.select("id", F.col("film_work_id").alias("fid"))
    changed = log.where("touched")
    affected = (
        changed.select("id", F.col("film_work_id").alias("fid"), "changed_at", "exists")
        .where("exists")
        .select("fid", "changed_at")
        .unionByName(changed.join(old, "id").select("fid", "changed_at"))
        .groupBy("fid")
        .agg(F.max("changed_at").alias("modified"))
    )
    films = catalog.film_work.select(F.col("id").alias("fid"))
    # Only links of affected films are counted.
    own = new_links.select(F.col("film_work_id").alias("fid"), "id").join(affected, "fid", "left_semi")
    counts = own.groupBy("fid").agg(F.count_distinct("id").alias("links"))
    out = affected.join(films, "fid", "left_semi").join(counts, "fid", "left").select(
        F.col("fid").alias("film_work_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), "modified"
    )
    return new_links, store(out)


def stamp_films(films: DataFrame, stamps: DataFrame) -> DataFrame:
    """Films with ``modified`` moved up to their ``stamp``, where ``stamps`` (id, stamp) has a later one.

    Only a film's current version is stamped, so an older one never takes its
    place.
    """
    current = current_versions(films.join(stamps, "id", "left_semi"))
    version = [F.col(c) for c in films.columns]
    current = current.select("id", F.struct(*version).alias("_current")).join(stamps, "id")
    is_current = F.struct(*version).eqNullSafe(F.col("_current"))
    stamped = films.join(current, "id", "left").withColumn(
        "modified", F.when(is_current, F.greatest("modified", "stamp")).otherwise(F.col("modified"))
    )
    return stamped.select(films.columns)


def without_deleted_links(catalog: Catalog, parsed: DataFrame) -> Catalog:
    """The catalog without the links that the feed deletes by their own ids."""
    gone = parsed.where((F.col("action") == "delete") & F.col("target_id").isNotNull())

    def left(entity: str) -> DataFrame:
        ids = gone.where(F.col("entity") == entity).select(F.col("target_id").alias("id"))
        return getattr(catalog, entity).join(ids, "id", "left_anti")

    return replace(catalog, person_film_work=left("person_film_work"), genre_film_work=left("genre_film_work"))


PARENTS = {"film_work": "film", "person": "person", "genre": "genre"}
# The tables that a link's columns point to.
LINK_PARENTS = {
    "person_film_work": {"film_work_id": "film_work", "person_id": "person"},
    "genre_film_work": {"film_work_id": "film_work", "genre_id": "genre"},
}


def deleted_ids(parsed: DataFrame) -> DataFrame:
    """(entity, id) of distinct delete edits of films, people and genres."""
    return (
        parsed.where((F.col("action") == "delete") & F.col("entity").isin(*PARENTS) & F.col("target_id").isNotNull())
        .select("entity", F.col("target_id").alias("id"), "edited_at")
        .groupBy("entity", "id")
        .agg(F.max("edited_at").alias("deleted_at"))
    )


def delete_cascade(catalog: Catalog, parsed: DataFrame) -> tuple[Catalog, DataFrame]:
    """(catalog without deleted parents and their links, removed/remaining per table)."""
    gone = deleted_ids(parsed)

    def ids(entity: str) -> DataFrame:
        return gone.where(F.col("entity") == entity).select("id")

    films = catalog.film_work.join(ids("film_work"), "id", "left_anti")
    people = catalog.person.join(ids("person"), "id", "left_anti")
    genres = catalog.genre.join(ids("genre"), "id", "left_anti")
    credits = catalog.person_film_work.join(
        ids("film_work").withColumnRenamed("id", "film_work_id"), "film_work_id", "left_anti"
    ).join(ids("person").withColumnRenamed("id", "person_id"), "person_id", "left_anti")
    glinks = catalog.genre_film_work.join(
        ids("film_work").withColumnRenamed("id", "film_work_id"), "film_work_id", "left_anti"
    ).join(ids("genre").withColumnRenamed("id", "genre_id"), "genre_id", "left_anti")
    # Films that lost a credit or a genre are stamped, so that the next sync rebuilds them.
    lost = None
    for entity, links in (("person", catalog.person_film_work), ("genre", catalog.genre_film_work)):
        parents = gone.where(F.col("entity") == entity).select(F.col("id").alias(f"{entity}_id"), "deleted_at")
        part = links.join(parents, f"{entity}_id").select(F.col("film_work_id").alias("id"), "deleted_at")
        lost = part if lost is None else lost.unionByName(part)
    films = stamp_films(films, lost.groupBy("id").agg(F.max("deleted_at").alias("stamp")))
    after = Catalog(films, people, genres, credits, glinks)
    counts = None
    for name, before in catalog.tables().items():
        part = before.agg(F.count(F.lit(1)).alias("b")).select(
            F.lit(name).alias("table"), "b", getattr(after, name).agg(F.count(F.lit(1))).scalar().alias("remaining")
        )
        counts = part if counts is None else counts.unionByName(part)
    summary = counts.select("table", (F.col("b") - F.col("remaining")).alias("removed"), "remaining")
    return after, summary


def cascade_preview(catalog: Catalog, parsed: DataFrame) -> DataFrame:
    """Per deleted (kind, id): whether it exists and how many links would go."""
    gone = deleted_ids(parsed).select(
        F.when(F.col("entity") == "film_work", "film").otherwise(F.col("entity")).alias("kind"), "id"
    )
    existing = (
        catalog.film_work.select(F.lit("film").alias("kind"), "id")
        .unionByName(catalog.person.select(F.lit("person").alias("kind"), "id"))
        .unionByName(catalog.genre.select(F.lit("genre").alias("kind"), "id"))
        .join(gone, ["kind", "id"], "left_semi")
        .distinct()
        .withColumn("exists", F.lit(True))
    )
    # Link counts per parent are aggregated before meeting the deletes, so a
    # parent on many links arrives as one row.
    credit_counts = (
        catalog.person_film_work.select(F.lit("film").alias("kind"), F.col("film_work_id").alias("id"))
        .unionByName(catalog.person_film_work.select(F.lit("person").alias("kind"), F.col("person_id").alias("id")))
        .join(gone, ["kind", "id"], "left_semi")
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("credit_links"))
    )
    genre_counts = (
        catalog.genre_film_work.select(F.lit("film").alias("kind"), F.col("film_work_id").alias("id"))
        .unionByName(catalog.genre_film_work.select(F.lit("genre").alias("kind"), F.col("genre_id").alias("id")))
        .join(gone, ["kind", "id"], "left_semi")
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("genre_links"))
    )
    out = gone.join(existing, ["kind", "id"], "left").join(credit_counts, ["kind", "id"], "left").join(
        genre_counts, ["kind", "id"], "left"
    )
    return out.select(
        "kind",
        "id",
        F.coalesce("exists", F.lit(False)).alias("exists"),
        F.coalesce("credit_links", F.lit(0)).cast("bigint").alias("credit_links"),
        F.coalesce("genre_links", F.lit(0)).cast("bigint").alias("genre_links"),
    )


def propagate_deletes(catalog: Catalog, parsed: DataFrame) -> DataFrame:
    """Films a delete affects: removed (the film itself, or it no longer exists) or to rebuild."""
    deletes = parsed.where((F.col("action") == "delete") & F.col("target_id").isNotNull())

    def targets(entity: str, col: str) -> DataFrame:
        return deletes.where(F.col("entity") == entity).select(F.col("target_id").alias(col)).distinct()

    films = docs_ids = catalog.film_work.select("id").distinct()
    direct = targets("film_work", "id").join(docs_ids, "id", "left_semi").select(
        F.col("id").alias("film_work_id"), F.lit(True).alias("direct")
    )
    via = (
        catalog.person_film_work.join(targets("person_film_work", "id"), "id", "left_semi").select("film_work_id")
        .unionByName(catalog.genre_film_work.join(targets("genre_film_work", "id"), "id", "left_semi").select("film_work_id"))
        .unionByName(catalog.person_film_work.join(targets("person", "person_id"), "person_id", "left_semi").select("film_work_id"))
        .unionByName(catalog.genre_film_work.join(targets("genre", "genre_id"), "genre_id", "left_semi").select("film_work_id"))
        .select("film_work_id", F.lit(False).alias("direct"))
    )
    affected = direct.unionByName(via).groupBy("film_work_id").agg(F.bool_or("direct").alias("direct"))
    present = films.select(F.col("id").alias("film_work_id"), F.lit(True).alias("_present"))
    return affected.join(present, "film_work_id", "left").select(
        "film_work_id", (F.col("direct") | F.col("_present").isNull()).alias("removed")
    )


def apply_feed(
    catalog: Catalog, parsed_with_ids: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[Catalog, DataFrame]:
    """Apply every usable edit: folds, cascades of deleted parents, film stamps.

    Returns the new catalog and one summary row per table (ids inserted,
    changed and deleted).  ``store`` may write each table's change log once
    and return it read back; the logs feed the new tables, the cascades, the
    stamps and the summary, which then do not repeat the folds.
    """
    tables = {}
    logs = {}
    base = {
        "film_work": current_versions(catalog.film_work),
        "person": unique_by_id(catalog.person),
        "genre": unique_by_id(catalog.genre),
        # Dealt out by id first, so that the joins on it need no further shuffle.
        "person_film_work": unique_rows(catalog.person_film_work.repartition("id")),
        "genre_film_work": unique_rows(catalog.genre_film_work.repartition("id")),
    }
    link_changes = None
    for entity, rows in base.items():
        feed = usable_edits(parsed_with_ids, entity)
        if entity in LINK_PARENTS:
            deletes = {
                column: usable_edits(parsed_with_ids, parent).where((F.col("action") == "delete") & F.col("target_id").isNotNull())
                for column, parent in LINK_PARENTS[entity].items()
            }
            cascaded = cascaded_deletes(rows, feed, entity, deletes, store)
            if store is not None:
                cascaded = store(cascaded)
            feed = feed.unionByName(cascaded, allowMissingColumns=True)
            # Films that lose links because their person or genre is deleted are stamped.
            part = cascaded.select(F.col("film_work_id").alias("fid"), F.col("edited_at").alias("changed_at"))
            link_changes = part if link_changes is None else link_changes.unionByName(part)
        _, log = fold_entity(rows, feed, entity)
        if store is not None:
            log = store(log)
        logs[entity] = log
        untouched = rows.join(log.select("id"), "id", "left_anti")
        tables[entity] = untouched.unionByName(log.where("exists").select(*rows.columns))
    removed = {e: logs[e].where(~F.col("exists")).select("id") for e in ("film_work", "person", "genre")}
    # Links made after their parent was deleted for good point to nothing.
    credits = tables["person_film_work"].join(
        removed["film_work"].withColumnRenamed("id", "film_work_id"), "film_work_id", "left_anti"
    ).join(removed["person"].withColumnRenamed("id", "person_id"), "person_id", "left_anti")
    glinks = tables["genre_film_work"].join(
        removed["film_work"].withColumnRenamed("id", "film_work_id"), "film_work_id", "left_anti"
    ).join(removed["genre"].withColumnRenamed("id", "genre_id"), "genre_id", "left_anti")
    # Films whose links changed are stamped so that the next sync sees them.
    for entity in LINK_PARENTS:
        part = logs[entity].where("touched").select(
            F.explode(F.array_compact(F.array(F.when(F.col("exists"), F.col("film_work_id")), F.col("old_film")))).alias("fid"),
            "changed_at",
        )
        link_changes = link_changes.unionByName(part)
    stamps = link_changes.groupBy("fid").agg(F.max("changed_at").alias("_stamp"))
    films = tables["film_work"].join(stamps, F.col("id") == F.col("fid"), "left").select(
        *[
            F.greatest(F.col("modified"), F.col("_stamp")).alias("modified") if c == "modified" else F.col(c)
            for c in tables["film_work"].columns
        ]
    )
    new = Catalog(films, tables["person"], tables["genre"], credits, glinks)
    summary = None
    for entity, log in logs.items():
        part = log.agg(
            F.count_if(~F.col("existed") & F.col("exists")).alias("inserted"),
            F.count_if(F.col("existed") & F.col("exists") & F.col("touched")).alias("changed"),
            F.count_if(F.col("existed") & ~F.col("exists")).alias("deleted"),
        ).select(F.lit(entity).alias("table"), "inserted", "changed", "deleted")
        summary = part if summary is None else summary.unionByName(part)
    return new, summary


def premiere_alerts(parsed: DataFrame, today=None) -> DataFrame:
    """Messages for newly inserted films whose premiere date is ``today``.

    Without ``today`` each insert is judged on the day it was saved (the UTC
    date of ``edited_at``), as the notifier does when an insert happens.
    """
    day = F.to_date(F.col("edited_at")) if today is None else F.lit(today)
    ins = parsed.where(
        (F.col("entity") == "film_work")
        & (F.col("action") == "insert")
        & ~F.col("bad_payload")
        & (F.col("creation_date") == day)
    )
    return ins.select("edit_id", "title", alert_message(F.col("title")).alias("message"))


# The announcement text: "Today is the premiere of <title>!" in Russian, with
# a party emoji, as the catalog's notifier prints it.
ALERT_PREFIX = "Сегодня премьера "
ALERT_SUFFIX = "! 🥳"


def alert_message(title: Column) -> Column:
    return F.concat(F.lit(ALERT_PREFIX), title, F.lit(ALERT_SUFFIX))
