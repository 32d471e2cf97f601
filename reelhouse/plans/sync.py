"""Keeping the search indexes in step with the catalog.

A pass fixes its upper bound first and syncs changes in (mark, bound]: it
finds the films to rebuild (changed themselves, through a person or through a
genre), rebuilds their whole documents from all current rows, validates
them, upserts documents of films, people and genres by id, writes rejects,
and only then appends the new mark.  A failed pass leaves the mark where it
was, so the next run replays it; upserts make the replay harmless.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import documents as docs
from reelhouse.operators import quality
from reelhouse.operators.positions import with_positions
from reelhouse.schemas import DOCUMENT_SCHEMAS, FILM_DOCUMENT_COLUMNS
from reelhouse.sinks.buckets import BUCKETS, BucketedIndexes, Change
from reelhouse.sinks.store import append_marks, stored_mark
from reelhouse.sources.catalog import Catalog, scan_modified_since, ts_literal

SYNC_JOBS = ("movies", "person", "genre")


def catalog_as_of(catalog: Catalog, bound: datetime | None) -> Catalog:
    """The catalog as it stood at ``bound``: film versions changed later are left out.

    A film version with NULL ``modified`` has no known change time and is
    kept.  People, genres and links have one row per id and are kept.
    """
    if bound is None:
        return catalog
    films = catalog.film_work.where(F.col("modified").isNull() | (F.col("modified") <= ts_literal(bound)))
    return catalog.with_tables(film_work=films)


def changed_ids(df: DataFrame, mark: datetime | None, bound: datetime | None) -> DataFrame:
    """Distinct ids of rows with mark < modified <= bound (all rows without a mark)."""
    return scan_modified_since(df, mark, bound).select("id").distinct()


def changed_films(catalog: Catalog, mark: datetime | None, bound: datetime | None) -> DataFrame:
    """Current films one pass must rebuild, with the reasons.

    Each reason is a narrow, pushed-down scan; people and genres reach films
    through semi-joins with the (small) changed id sets, and the three
    reasons are combined with one aggregation on the film id.
    """
    as_of = catalog_as_of(catalog, bound)
    films = docs.current_film_ids(as_of.film_work)
    by_film = changed_ids(as_of.film_work, mark, bound).select(
        F.col("id").alias("film_work_id"), F.lit(True).alias("f"), F.lit(False).alias("p"), F.lit(False).alias("g")
    )
    # Not made distinct: a semi-join needs that not, and can then be split where one person has very many credits.
    people = scan_modified_since(catalog.person, mark, bound).select(F.col("id").alias("person_id"))
    by_person = (
        catalog.person_film_work.join(people, "person_id", "left_semi")
        .select("film_work_id", F.lit(False).alias("f"), F.lit(True).alias("p"), F.lit(False).alias("g"))
    )
    genres = changed_ids(catalog.genre, mark, bound).select(F.col("id").alias("genre_id"))
    by_genre = (
        catalog.genre_film_work.join(genres, "genre_id", "left_semi")
        .select("film_work_id", F.lit(False).alias("f"), F.lit(False).alias("p"), F.lit(True).alias("g"))
    )
    reasons = (
        by_film.unionByName(by_person)
        .unionByName(by_genre)
        .groupBy("film_work_id")
        .agg(F.bool_or("f").alias("by_film"), F.bool_or("p").alias("by_person"), F.bool_or("g").alias("by_genre"))
    )
    return reasons.join(films.withColumnRenamed("id", "film_work_id"), "film_work_id", "left_semi")


def films_changed_by(catalog: Catalog, mark: datetime | None, table: str) -> DataFrame:
    """Whole documents of films linked to a person or genre changed after ``mark``."""
    if table == "person":
        ids = scan_modified_since(catalog.person, mark).select(F.col("id").alias("person_id"))
        films = catalog.person_film_work.join(ids, "person_id", "left_semi")
    else:
        ids = changed_ids(catalog.genre, mark, None).select(F.col("id").alias("genre_id"))
        films = catalog.genre_film_work.join(ids, "genre_id", "left_semi")
    return docs.film_documents(catalog, films.select("film_work_id").distinct())


def next_watermark(catalog: Catalog, mark: datetime | None, bound: datetime | None) -> DataFrame:
    """One row: the greatest ``modified`` extracted in (mark, bound], or the old mark."""
    rows = None
    for df in (catalog.film_work, catalog.person, catalog.genre):
        part = scan_modified_since(df, mark, bound).where(F.col("modified").isNotNull()).select("modified")
        rows = part if rows is None else rows.unionByName(part)
    old = ts_literal(mark) if mark is not None else F.lit(None).cast("timestamp")
    return rows.agg(
        F.coalesce(F.max("modified"), old).alias("mark"), F.count(F.lit(1)).cast("bigint").alias("changed_rows")
    )


def late_row_lookback(catalog: Catalog, mark: datetime, lookback: timedelta) -> DataFrame:
    """Rows changed in (mark - lookback, mark]: late arrivals a pass may have missed."""
    parts = []
    for name in ("film_work", "person", "genre"):
        df = getattr(catalog, name)
        parts.append(
            scan_modified_since(df, mark - lookback, mark)
            .groupBy("id")
            .agg(F.max("modified").alias("modified"))
            .select(F.lit(name).alias("table"), "id", "modified")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def films_in_change_order(catalog: Catalog, film_ids: DataFrame) -> DataFrame:
    """Films of a pass ranked by their own last change (NULL last), then id."""
    films = docs.current_versions(catalog.film_work, []).join(
        film_ids.select(F.col(film_ids.columns[0]).alias("id")), "id", "left_semi"
    )
    ranked = with_positions(films.select("id", "modified"), [F.col("modified").asc_nulls_last(), F.col("id").asc()])
    return ranked.select("id", "modified", "position")


# ------------------------------------------------------------ the passes


@dataclass
class SyncResult:
    movies: DataFrame
    rejects: DataFrame
    mark: datetime | None
    counts: dict[str, tuple[int, int]]


def people_to_rebuild(catalog: Catalog, mark: datetime, bound: datetime | None) -> DataFrame:
    """Ids of people whose document a pass over (mark, bound] must renew.

    A person's document lists their existing films, so people credited on films
    that changed themselves are renewed too.
    """
    films = changed_ids(catalog_as_of(catalog, bound).film_work, mark, bound).select(F.col("id").alias("film_work_id"))
    credited = catalog.person_film_work.join(films, "film_work_id", "left_semi").select(F.col("person_id").alias("id"))
    return changed_ids(catalog.person, mark, bound).unionByName(credited).distinct()


def of_people(catalog: Catalog, ids: DataFrame | None) -> Catalog:
    """The catalog with only some people and their credits, so that other credits are never grouped."""
    if ids is None:
        return catalog
    credits = catalog.person_film_work.join(ids.select(F.col("id").alias("person_id")), "person_id", "left_semi")
    people = catalog.person.join(ids, "id", "left_semi")
    return catalog.with_tables(person=people, person_film_work=credits.select(catalog.person_film_work.columns))


def sync_people(index: IndexSync, catalog: Catalog, mark: datetime | None, bound: datetime | None) -> DataFrame:
    """Renew the person index over (mark, bound] and return the documents written.

    People to renew who have no valid document any more lose their stored one.
    """
    ids = None if mark is None else _materialize(people_to_rebuild(catalog, mark, bound), f"{index.root}/stage/people")
    found = docs.person_documents(of_people(catalog_as_of(catalog, bound), ids))
    batch = _materialize(quality.split_valid(found, "person")[0], f"{index.root}/stage/person")
    index.store.upsert({"person": Change(batch, ids)})
    return batch


class IndexSync:
    """Film, person and genre indexes kept under ``root``, with their marks."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = BucketedIndexes(spark, f"{self.root}/indexes", buckets)
        self.marks_path = f"{self.root}/sync_marks"

    def index(self, name: str) -> DataFrame:
        return self.store.read(name, DOCUMENT_SCHEMAS[name])

    def mark(self, job: str = "movies") -> datetime | None:
        return stored_mark(self.spark, self.marks_path, job)

    def run_pass(
        self,
        catalog: Catalog,
        mark: datetime | None,
        bound: datetime | None,
        film_ids: DataFrame | None = None,
        deleted_films: DataFrame | None = None,
        advance: bool = True,
    ) -> SyncResult:
        """One pass over (mark, bound]; ``film_ids`` overrides the films to rebuild.

        A rebuilt id whose new document is rejected loses its old one.  Without
        ``advance`` the marks stay, for a pass that takes several steps.
        """
        as_of = catalog_as_of(catalog, bound)
        full = mark is None
        if film_ids is None:
            film_ids = None if full else changed_films(catalog, mark, bound).select("film_work_id")
        # Ids to rebuild and checked documents are written once and read back, so the
        # upsert, the rejects, the returned rows and the counts all come from one build.
        stage = f"{self.root}/stage"
        if film_ids is not None:
            film_ids = _materialize(film_ids, f"{stage}/films")

        def built(documents: DataFrame, index: str) -> tuple[DataFrame, DataFrame]:
            return quality.split_checked(_materialize(quality.with_errors(documents, index), f"{stage}/{index}"))

        batch, movie_rejects = built(docs.film_documents(as_of, film_ids), "movies")

        people_changed = None if full else _materialize(people_to_rebuild(catalog, mark, bound), f"{stage}/people")
        credited = of_people(as_of, people_changed)
        if not full:
            credits = credited.person_film_work.select("film_work_id", "person_id", "role")
            credited = credited.with_tables(person_film_work=_materialize(credits, f"{stage}/credits"))
        people_docs, people_out = docs.person_documents_and_rejects(credited)
        # People with a role but no name fail the document rules below;
        # only those without any role are rejected here.
        people_out = people_out.where(F.array_contains("errors", "role_missing"))
        genre_docs = docs.genre_documents(as_of.genre)
        genres_changed = None
        if not full:
            genres_changed = changed_ids(catalog.genre, mark, bound)
            genre_docs = genre_docs.join(genres_changed, "id", "left_semi")
        people_batch, people_bad = built(people_docs, "person")
        genre_batch, genre_bad = built(genre_docs, "genre")
        none = F.lit(None).cast("string")
        rejects = (
            movie_rejects.select(F.lit("movies").alias("index"), "id", none.alias("role"), "errors")
            .unionByName(people_bad.select(F.lit("person").alias("index"), "id", "role", "errors"))
            .unionByName(people_out.select(F.lit("person").alias("index"), "id", none.alias("role"), "errors"))
            .unionByName(genre_bad.select(F.lit("genre").alias("index"), "id", none.alias("role"), "errors"))
        )
        rejects = _materialize(rejects, f"{self.root}/rejects/pass")

        rebuilt, current = film_ids, batch
        if deleted_films is not None:
            gone = deleted_films.select(F.col(deleted_films.columns[0]).alias("id"))
            current = batch.join(gone, "id", "left_anti").select(batch.columns)
            if film_ids is not None:
                rebuilt = film_ids.select(F.col(film_ids.columns[0]).alias("id")).unionByName(gone)
        self.store.upsert(
            {
                "movies": Change(current, rebuilt),
                "person": Change(people_batch, people_changed),
                "genre": Change(genre_batch, genres_changed),
            }
        )
        new_mark = next_watermark(catalog, mark, bound).first()["mark"]
        if advance:
            append_marks(self.spark, self.marks_path, list(SYNC_JOBS), new_mark)

        sizes = (
            batch.select(F.lit("movies").alias("index"), F.lit(0).alias("rejected"))
            .unionByName(people_batch.select(F.lit("person").alias("index"), F.lit(0).alias("rejected")))
            .unionByName(genre_batch.select(F.lit("genre").alias("index"), F.lit(0).alias("rejected")))
            .unionByName(rejects.select("index", F.lit(1).alias("rejected")))
            .groupBy("index")
            .agg(F.count_if(F.col("rejected") == 0).alias("documents"), F.sum("rejected").alias("rejected"))
            .collect()
        )
        found = {r["index"]: (int(r["documents"]), int(r["rejected"])) for r in sizes}
        counts = {name: found.get(name, (0, 0)) for name in SYNC_JOBS}
        return SyncResult(batch, rejects, new_mark, counts)


def _materialize(df: DataFrame, path_prefix: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back (cuts the lineage)."""
    path = f"{path_prefix}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def full_index_build(spark: SparkSession, catalog: Catalog, root: str, bound: datetime | None = None) -> DataFrame:
    """Build all three indexes from scratch and write the first mark.

    Returns one row per index with documents written, rows rejected and the
    mark (the greatest non-NULL ``modified`` over films, people and genres).
    """
    sync = IndexSync(spark, root)
    result = sync.run_pass(catalog, None, bound)
    rows = [(name, docs_n, rej_n, result.mark) for name, (docs_n, rej_n) in result.counts.items()]
    return spark.createDataFrame(rows, "index string, documents bigint, rejected bigint, mark timestamp")


def incremental_sync(sync: IndexSync, catalog: Catalog, mark: datetime | None, bound: datetime) -> DataFrame:
    """One pass over (mark, bound]; returns the rebuilt, valid film documents."""
    return sync.run_pass(catalog, mark, bound).movies.select(*FILM_DOCUMENT_COLUMNS)


def _due(df: DataFrame, mark: datetime | None, bound: datetime) -> DataFrame:
    """Rows changed in (mark, bound]; without a mark also those without a change time."""
    if mark is not None:
        return scan_modified_since(df, mark, bound)
    return df.where(F.col("modified").isNull() | (F.col("modified") <= ts_literal(bound)))


def _first_changes(catalog: Catalog, mark: datetime | None, bound: datetime) -> DataFrame:
    """Current films to rebuild for (mark, bound], each with its earliest change in ``first``."""
    films = _due(catalog.film_work, mark, bound).select("id", "modified")
    people = _due(catalog.person, mark, bound).select(F.col("id").alias("person_id"), "modified").distinct()
    genres = _due(catalog.genre, mark, bound).select(F.col("id").alias("genre_id"), "modified").distinct()
    linked = catalog.person_film_work.join(people, "person_id").unionByName(
        catalog.genre_film_work.join(genres, "genre_id"), allowMissingColumns=True
    )
    changes = films.unionByName(linked.select(F.col("film_work_id").alias("id"), "modified"))
    present = catalog_as_of(catalog, bound).film_work.select("id")
    return changes.groupBy("id").agg(F.min("modified").alias("first")).join(present, "id", "left_semi")


def _people_changes(catalog: Catalog, mark: datetime, bound: datetime) -> DataFrame:
    """The people of ``people_to_rebuild``, each with the earliest change that concerns them in ``first``."""
    films = _due(catalog.film_work, mark, bound).groupBy(F.col("id").alias("film_work_id")).agg(F.min("modified").alias("modified"))
    credited = catalog.person_film_work.join(films, "film_work_id").select(F.col("person_id").alias("id"), "modified")
    changes = _due(catalog.person, mark, bound).select("id", "modified").unionByName(credited)
    return changes.groupBy("id").agg(F.min("modified").alias("first"))


class Backlog:
    """All changes in (mark, bound], cut into passes of at most ``pass_size`` films.

    Films are taken in the order of their earliest change.  Every document is
    built once, from the rows as of ``bound``, and stored under the number of its
    pass, so a pass reads only its own documents and no later one repeats them.
    ``marks`` holds the mark after each pass: all that changed up to it is done.
    Where one instant changes more films than a pass may take, as when a
    prolific person is renamed, the mark moves after the last of its passes.
    Without a mark, people and genres are all renewed by the first pass.
    """

    def __init__(self, sync: IndexSync, catalog: Catalog, mark: datetime | None, bound: datetime, pass_size: int):
        self.sync, self.mark = sync, mark
        self.folder = f"{sync.root}/stage/backlog-{uuid.uuid4().hex}"
        films = with_positions(_first_changes(catalog, mark, bound), [F.col("first").asc_nulls_first(), F.col("id").asc()])
        films = films.select("id", "first", F.ceil(F.col("position") / pass_size).cast("int").alias("pass")).checkpoint()
        self.marks = self._marks(films, next_watermark(catalog, mark, bound).first()["mark"])
        as_of = catalog_as_of(catalog, bound)
        people = genres = None
        if mark is not None:
            people = self._dealt(_people_changes(catalog, mark, bound)).checkpoint()
            genres = self._dealt(_due(catalog.genre, mark, bound).groupBy("id").agg(F.min("modified").alias("first")))
        credited = of_people(as_of, None if people is None else people.select("id"))
        self.staged = {
            "movies": self._stage("movies", docs.film_documents(as_of, films.select("id")), films.select("id", "pass")),
            "person": self._stage("person", docs.person_documents(credited), people),
            "genre": self._stage("genre", docs.genre_documents(as_of.genre), genres),
        }
        self.filled = {name: {row[0] for row in df.select("pass").distinct().collect()} for name, df in self.staged.items()}
        none = F.lit(None).cast("string")
        rejects = docs.person_rejects(credited).where(F.array_contains("errors", "role_missing"))
        rejects = rejects.select(F.lit("person").alias("index"), "id", none.alias("role"), "errors")
        for name, df in self.staged.items():
            role = F.col("role") if name == "person" else none
            broken = df.where(F.size("errors") > 0).select(F.lit(name).alias("index"), "id", role.alias("role"), "errors")
            rejects = rejects.unionByName(broken)
        _materialize(rejects, f"{sync.root}/rejects/pass")

    def _marks(self, films: DataFrame, end: datetime | None) -> list[datetime | None]:
        following = films.groupBy((F.col("pass") - 1).alias("pass")).agg(F.min("first").alias("next"))
        done = films.join(F.broadcast(following), "pass").groupBy("pass").agg(F.max(F.when(F.col("first") < F.col("next"), F.col("first"))).alias("mark"))
        marks, mark = [], self.mark
        for row in done.orderBy("pass").collect():
            mark = mark if row["mark"] is None else row["mark"]
            marks.append(mark)
        return [*marks, end]

    def _dealt(self, changes: DataFrame) -> DataFrame:
        """Ids with the first pass whose mark covers their earliest change."""
        marks = F.array(*[ts_literal(mark) for mark in self.marks[:-1]]).cast("array<timestamp>")
        return changes.select("id", (F.size(F.filter(marks, lambda mark: mark < F.col("first"))) + 1).alias("pass"))

    def _stage(self, name: str, documents: DataFrame, passes: DataFrame | None) -> DataFrame:
        """Write checked documents by pass; ids left without a document have NULL ``errors``."""
        checked = quality.with_errors(documents, name)
        staged = checked.withColumn("pass", F.lit(1)) if passes is None else passes.join(checked, "id", "left")
        staged = staged.select(*checked.columns, "pass")
        staged.repartition("pass").write.partitionBy("pass").parquet(f"{self.folder}/{name}")
        return self.sync.spark.read.schema(staged.schema).parquet(f"{self.folder}/{name}")

    def run(self, number: int) -> None:
        """Apply one pass, counted from 1, to the indexes and then write its mark."""
        changes = {}
        for name, df in self.staged.items():
            if number not in self.filled[name]:
                continue
            own = self.sync.spark.read.schema(df.drop("pass").schema).parquet(f"{self.folder}/{name}/pass={number}")
            whole = self.mark is None and name != "movies"
            changes[name] = Change(quality.split_checked(own)[0], None if whole else own.select("id"))
        if changes:
            self.sync.store.upsert(changes)
        append_marks(self.sync.spark, self.sync.marks_path, list(SYNC_JOBS), self.marks[number - 1])


def sync_until_caught_up(
    sync: IndexSync,
    catalog: Catalog,
    start_mark: datetime | None,
    bound: datetime,
    pass_size: int,
) -> DataFrame:
    """Repeat passes, each advancing the stored mark, until nothing is left to change.

    No pass rebuilds more than ``pass_size`` films; see ``Backlog``.

    Resumes from the last stored mark when one exists; every pass writes its
    mark after its upserts, so stopping between passes loses nothing.
    """
    stored = sync.mark("movies")
    mark = stored if stored is not None else start_mark
    while True:
        if next_watermark(catalog, mark, bound).first()["changed_rows"] == 0:
            if mark is None:
                # Nothing has a change time; one full pass builds what exists.
                sync.run_pass(catalog, None, bound)
            break
        backlog = Backlog(sync, catalog, mark, bound, pass_size)
        for number in range(1, len(backlog.marks) + 1):
            backlog.run(number)
        mark = backlog.marks[-1]
    return sync.index("movies").select(*FILM_DOCUMENT_COLUMNS)
