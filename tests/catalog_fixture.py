"""A small catalog built row by row for edge cases.

Films, people and genres are made up for the tests.  An id such as ``f1``
stands for the UUID ``00000000-0000-0000-0000-0000000000f1``.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reelhouse.schemas import CATALOG_SCHEMAS, FEED_SCHEMAS
from reelhouse.sources.catalog import read_catalog, table_path

OLD = dt.datetime(2020, 1, 1)
MARK = dt.datetime(2021, 1, 1)
NEW = dt.datetime(2022, 1, 1)


def uid(short: str) -> str:
    return "00000000-0000-0000-0000-" + short.rjust(12, "0")


FILMS = [
    (uid("f1"), "Alpha", "first film", dt.date(2020, 5, 1), 7.9, "movie", "", None, OLD, OLD),
    (uid("f2"), "Beta", None, None, 0.0, "tv_show", "", None, OLD, NEW),
    (uid("f3"), "Премьера 100%", "", dt.date(2021, 1, 1), None, "movie", "", None, OLD, MARK),
    (uid("f4"), "Delta", "last film", dt.date(2019, 12, 31), 8.5, "movie", "", None, OLD, OLD),
]
PEOPLE = [
    (uid("a1"), "Ann", OLD, NEW),
    (uid("a2"), "Bob", OLD, OLD),
    (uid("a3"), "Cy", OLD, OLD),
    (uid("a4"), "Bob", OLD, OLD),
    (uid("a5"), "Eve", OLD, OLD),
]
GENRES = [
    (uid("e1"), "Drama", "Serious", OLD, OLD),
    (uid("e2"), "Short", "Brief", OLD, NEW),
    (uid("e3"), "Unused", None, OLD, OLD),
]
CREDITS = [
    ("c1", "f1", "a1", "actor"),
    ("c2", "f1", "a2", "actor"),
    ("c3", "f1", "a4", "actor"),
    ("c4", "f1", "a2", "director"),
    ("c5", "f1", "a3", "director"),
    ("c6", "f1", "a3", "writer"),
    ("c7", "f1", "a4", "scenarist"),
    ("c8", "f3", "a2", "actor"),
    ("c9", "f3", "a2", "actor"),
    ("ca", "f4", "a3", "actor"),
]
GENRE_LINKS = [("g1", "f1", "e1"), ("g2", "f3", "e1"), ("g3", "f4", "e1"), ("g4", "f4", "e2")]


def rows() -> dict[str, list[tuple]]:
    return {
        "film_work": FILMS,
        "person": PEOPLE,
        "genre": GENRES,
        "person_film_work": [(uid(i), uid(f), uid(p), r, OLD) for i, f, p, r in CREDITS],
        "genre_film_work": [(uid(i), uid(f), uid(g), OLD) for i, f, g in GENRE_LINKS],
    }


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write tables (name -> rows) as ``<folder>/<name>.parquet`` with declared types."""
    folder = folder or tempfile.mkdtemp(prefix="reelhouse-fixture-")
    schemas = {**CATALOG_SCHEMAS, **FEED_SCHEMAS}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas[name]).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


def small_catalog(spark, extra: dict[str, list[tuple]] | None = None):
    tables = rows()
    if extra:
        tables.update(extra)
    folder = write_tables(spark, tables)
    assert os.path.isdir(folder)
    return folder, read_catalog(spark, folder)
