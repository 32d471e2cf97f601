"""Bulk index requests and JSON export.

A document becomes two NDJSON lines: an ``index`` action naming the index
and id, then the document body with every field present (NULL written as
``null``).  Requests hold at most 200 documents; each request is written as
one file, or handed to a caller's sender partition by partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelhouse.operators.positions import with_positions

BULK_SIZE = 200
JSON_OPTIONS = {"ignoreNullFields": "false"}


def action_json(index: Column, doc_id: Column) -> Column:
    return F.to_json(F.struct(F.struct(index.alias("_index"), doc_id.alias("_id")).alias("index")))


def body_json(documents: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in documents.columns]), JSON_OPTIONS)


def bulk_lines(documents: DataFrame, index: str) -> DataFrame:
    """(_id, action, body, line) per document; ``line`` is action, newline, body."""
    action = action_json(F.lit(index), F.col("id"))
    body = body_json(documents)
    return documents.select(
        F.col("id").alias("_id"),
        action.alias("action"),
        body.alias("body"),
        F.concat_ws("\n", action, body).alias("line"),
    )


def film_delivery_order() -> list[Column]:
    """Films go out in the order of their own last change, NULL last, then id."""
    return [F.col("modified").asc_nulls_last(), F.col("id").asc()]


def bulk_requests(documents: DataFrame, index: str, order: list[Column], size: int = BULK_SIZE) -> DataFrame:
    """(index, _id, batch, position, action, body) with batch = position // size.

    ``documents`` carries the order columns next to the document columns;
    only the document columns go into the body.  Positions come from range
    partitions, so batches never need one task to see every document.
    """
    doc_cols = [c for c in documents.columns if c not in ("modified",)]
    ranked = with_positions(documents, order, name="_pos")
    body = F.to_json(F.struct(*[F.col(c) for c in doc_cols]), JSON_OPTIONS)
    return ranked.select(
        F.lit(index).alias("index"),
        F.col("id").alias("_id"),
        ((F.col("_pos") - 1) / size).cast("bigint").alias("batch"),
        F.col("_pos").alias("position"),
        action_json(F.lit(index), F.col("id")).alias("action"),
        body.alias("body"),
    )


def batch_summary(requests: DataFrame) -> DataFrame:
    """One row per request: its size and first and last document ids."""
    return requests.groupBy("batch").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min_by("_id", "position").alias("first_id"),
        F.max_by("_id", "position").alias("last_id"),
    )


def write_requests(requests: DataFrame, path: str) -> None:
    """One NDJSON file per (index, batch): action line before body line.

    Rows of a batch are gathered into one task (a batch is at most 200
    documents) and sorted by position before writing.
    """
    lines = requests.select("index", "batch", "position", F.concat_ws("\n", "action", "body").alias("value"))
    (
        lines.repartition("index", "batch")
        .sortWithinPartitions("index", "batch", "position")
        .select("index", "batch", "value")
        .write.mode("overwrite")
        .partitionBy("index", "batch")
        .text(path)
    )


def send_requests(requests: DataFrame, sender: Callable[[str, int, list[str]], None]) -> None:
    """Hand each request's NDJSON lines to ``sender(index, batch, lines)``.

    Requests are sent from the executors, partition by partition; nothing
    passes through the driver.  ``sender`` must be idempotent (an ``index``
    action replaces the document), because a retried task sends again.
    """

    def send_partition(rows: Iterable[Row]) -> None:
        current, lines = None, []
        for r in rows:
            key = (r["index"], r["batch"])
            if key != current and lines:
                sender(current[0], current[1], lines)
                lines = []
            current = key
            lines.extend([r["action"], r["body"]])
        if lines:
            sender(current[0], current[1], lines)

    (
        requests.repartition("index", "batch")
        .sortWithinPartitions("index", "batch", "position")
        .foreachPartition(send_partition)
    )


def export_items_json(items: DataFrame) -> DataFrame:
    """(id, json) per API item: explicit nulls, ISO dates, ids as text."""
    return items.select("id", F.to_json(F.struct(*[F.col(c) for c in items.columns]), JSON_OPTIONS).alias("json"))


def write_ndjson(rows: DataFrame, column: str, path: str) -> None:
    rows.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
