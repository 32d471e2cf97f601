"""What every film looked like at any time, worked out from the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.documents import current_versions
from reelhouse.operators.edits import INSERT_DEFAULTS, id_from_edit, usable_edits

SHOWN_FIELDS = ("title", "description", "creation_date", "rating", "type")


def film_edit_history(film_work: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per film and stretch of time in which its shown fields stayed the same.

    ``valid_from`` is NULL where a stretch began with the stored row, ``valid_to``
    where it still lasts.  Edits count in (edited_at, edit_id) order: an insert
    sets every field, an update only the keys of its payload, and updates of a
    film that does not exist do nothing.  Edits of one film at the same time act
    as one.  Films inserted without an id get one derived from the edit.

    All windows run over one film in one order, so edited films are shuffled and
    sorted once; the others are passed through.
    """
    films = current_versions(film_work, SHOWN_FIELDS).select("id", *SHOWN_FIELDS)
    edits = usable_edits(parsed, "film_work")
    new_id = F.when(F.col("action") == "insert", id_from_edit(F.col("edit_id")))
    kind = F.when(F.col("action") == "insert", F.coalesce("type", F.lit(INSERT_DEFAULTS["film_work", "type"]))).otherwise(F.col("type"))
    events = edits.withColumn("type", kind).select(
        F.coalesce("target_id", new_id).alias("id"), "edited_at", "edit_id", "action", "keys", *SHOWN_FIELDS
    ).where("id is not null")
    edited = events.select("id").distinct()
    stored = films.join(edited, "id", "left_semi").withColumn("action", F.lit("insert"))

    in_order = Window.partitionBy("id").orderBy(F.col("edited_at").asc_nulls_first(), F.col("edit_id").asc_nulls_first())
    replaces = F.col("action") != "update"

    def latest(field: str):
        given = F.when(replaces | F.array_contains("keys", field), F.struct(field))
        return F.last(given, ignorenulls=True).over(in_order)[field].alias(field)

    exists = F.last(F.when(replaces, F.col("action") == "insert"), ignorenulls=True).over(in_order)
    states = events.unionByName(stored, allowMissingColumns=True).select(
        "id",
        "edited_at",
        "edit_id",
        F.when(exists, F.struct(*map(latest, SHOWN_FIELDS))).alias("state"),
        F.lead("edited_at").over(in_order).alias("next_edit"),
    )
    lasting = states.where("edited_at is null or next_edit is null or edited_at < next_edit")
    changed = ~F.col("state").eqNullSafe(F.col("previous"))
    starts = lasting.withColumn("previous", F.lag("state").over(in_order)).where(changed)
    stretches = starts.withColumn("valid_to", F.lead("edited_at").over(in_order)).where("state is not null")
    never = F.lit(None).cast("timestamp")
    untouched = films.join(edited, "id", "left_anti").select("id", never.alias("valid_from"), never.alias("valid_to"), *SHOWN_FIELDS)
    return untouched.unionByName(stretches.select("id", F.col("edited_at").alias("valid_from"), "valid_to", "state.*"))
