"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

A folder holds one Parquet table per name (``film_work.parquet``, ...).  The
jobs fix their parameters to the standard values below, so that a run is
reproducible; the operators they call take every parameter explicitly.
Jobs that write (indexes, snapshots, rejects, stream checkpoints) write
under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.operators import admin
from reelhouse.operators import documents as docs
from reelhouse.operators import edits, history, intake, joins, listing, quality, relevance
from reelhouse.plans import publish, sync
from reelhouse.sinks import bulk, snapshots, store
from reelhouse.sinks.buckets import BucketedIndexes
from reelhouse.sources import catalog as catalog_source
from reelhouse.sources.catalog import Catalog, read_catalog, read_table

# Standard parameters of the jobs.
STANDARD_MARK = datetime(2026, 1, 1, tzinfo=timezone.utc)
STANDARD_BOUND = datetime(2027, 6, 1, tzinfo=timezone.utc)
STANDARD_TODAY = date(2026, 6, 15)
STANDARD_LOOKBACK = timedelta(days=40)
STANDARD_PAGE = 2
STANDARD_AFTER_ID = "8"
STANDARD_ROLE = "director"
STANDARD_FILM_SEARCH = 'ou "ei"'
STANDARD_PERSON_SEARCH = "ou"
STANDARD_GENRE_SEARCH = "a"
STANDARD_PASS_SIZE = 5000


def _catalog(spark: SparkSession, path: str) -> Catalog:
    session.configure(spark)
    return read_catalog(spark, path)


def _feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, path, name)


# ------------------------------------------------------------- scans


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Row and column counts of the five tables, read with declared types."""
    return catalog_source.scan_catalog(_catalog(spark, path))


def scan_modified_since(spark: SparkSession, path: str) -> DataFrame:
    """Film rows changed after the standard mark."""
    return catalog_source.scan_modified_since(_catalog(spark, path).film_work, STANDARD_MARK)


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every film."""
    return docs.current_versions(_catalog(spark, path).film_work)


# --------------------------------------------------------- documents


def film_documents(spark: SparkSession, path: str) -> DataFrame:
    """One search document per current film."""
    return docs.film_documents(_catalog(spark, path))


def film_credits(spark: SparkSession, path: str) -> DataFrame:
    """Distinct credits of each current film."""
    return docs.film_credits(_catalog(spark, path))


def film_genres(spark: SparkSession, path: str) -> DataFrame:
    """Distinct genre names of each current film."""
    return docs.film_genres(_catalog(spark, path))


def split_roles(spark: SparkSession, path: str) -> DataFrame:
    """Actors and writers of each film, as pairs and as names."""
    credits = docs.film_credits(_catalog(spark, path))
    parts = docs.split_roles(F.col("credits"))
    return credits.select(
        "film_work_id", *[parts[c].alias(c) for c in ("actors", "actors_names", "writers", "writers_names")]
    )


def pick_director(spark: SparkSession, path: str) -> DataFrame:
    """The director name each film document shows."""
    credits = docs.film_credits(_catalog(spark, path))
    return credits.select("film_work_id", docs.pick_director(F.col("credits")).alias("director"))


def person_documents(spark: SparkSession, path: str) -> DataFrame:
    """One search document per credited person; people without a document go to a rejects table."""
    catalog = _catalog(spark, path)
    docs.person_rejects(catalog).write.parquet(session.new_work_dir(spark, "person-rejects"))
    return docs.person_documents(catalog)


def person_rejects(spark: SparkSession, path: str) -> DataFrame:
    """People whose document cannot be built, with the reasons."""
    return docs.person_rejects(_catalog(spark, path))


def person_films_by_role(spark: SparkSession, path: str) -> DataFrame:
    """Distinct film ids per person and role."""
    return docs.person_films_by_role(_catalog(spark, path))


def genre_documents(spark: SparkSession, path: str) -> DataFrame:
    """One document per genre."""
    return docs.genre_documents(_catalog(spark, path).genre)


def genre_latest(spark: SparkSession, path: str) -> DataFrame:
    """Latest change time of every genre."""
    return docs.genre_latest(_catalog(spark, path).genre)


def film_last_change(spark: SparkSession, path: str) -> DataFrame:
    """Latest change among each film's people and genres."""
    return docs.film_last_change(_catalog(spark, path))


def legacy_partial_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents as the original person sync built them after the standard mark."""
    return docs.legacy_partial_documents(_catalog(spark, path), STANDARD_MARK)


def legacy_sync_pass(spark: SparkSession, path: str) -> DataFrame:
    """The film index one pass of the original sync leaves after the standard mark."""
    return docs.legacy_sync_pass(_catalog(spark, path), STANDARD_MARK)


# --------------------------------------------------------------- API


def movie_items(spark: SparkSession, path: str) -> DataFrame:
    """The API record of every current film."""
    return listing.movie_items(_catalog(spark, path))


def names_by_role(spark: SparkSession, path: str) -> DataFrame:
    """Director names of every film."""
    return listing.names_by_role(_catalog(spark, path), STANDARD_ROLE)


def rating_or_null(spark: SparkSession, path: str) -> DataFrame:
    """The API rating of every current film."""
    from reelhouse.functions.scalar import rating_or_null as api_rating

    films = docs.current_versions(_catalog(spark, path).film_work, ["rating"])
    return films.select("id", api_rating(F.col("rating")).alias("rating"))


def normalize_uuid(spark: SparkSession, path: str) -> DataFrame:
    """Canonical ids of the logged detail calls."""
    return listing.normalize_uuid_requests(_feed(spark, path, "api_requests"))


def page_summary(spark: SparkSession, path: str) -> DataFrame:
    """Envelope numbers of the standard page."""
    return listing.page_summary(_catalog(spark, path), STANDARD_PAGE)


def movies_page(spark: SparkSession, path: str) -> DataFrame:
    """The standard page of API items in its envelope."""
    return listing.movies_page(_catalog(spark, path), str(STANDARD_PAGE))


def movies_page_after(spark: SparkSession, path: str) -> DataFrame:
    """The 50 API items after the standard key."""
    return listing.movies_page_after(_catalog(spark, path), STANDARD_AFTER_ID)


def movie_detail(spark: SparkSession, path: str) -> DataFrame:
    """Answers to the logged detail calls."""
    return listing.movie_detail(_catalog(spark, path), _feed(spark, path, "api_requests"))


def api_request_serving(spark: SparkSession, path: str) -> DataFrame:
    """Answers to every logged API call."""
    return listing.api_request_serving(_catalog(spark, path), _feed(spark, path, "api_requests"))


def genre_demand(spark: SparkSession, path: str) -> DataFrame:
    """Which genres the API's users look at, month by month."""
    return listing.genre_demand(_catalog(spark, path), _feed(spark, path, "api_requests"))


def api_schema_check(spark: SparkSession, path: str) -> DataFrame:
    """API records that break the response schema, with the page that lists them."""
    return listing.api_schema_check(_catalog(spark, path))


# ------------------------------------------------------------- admin


def search_films(spark: SparkSession, path: str) -> DataFrame:
    """Films matching the standard admin search text."""
    return admin.search_films(_catalog(spark, path), STANDARD_FILM_SEARCH)


def search_persons(spark: SparkSession, path: str) -> DataFrame:
    """People matching the standard admin search text."""
    return admin.search_persons(_catalog(spark, path), STANDARD_PERSON_SEARCH)


def search_genres(spark: SparkSession, path: str) -> DataFrame:
    """Genres matching the standard admin search text."""
    return admin.search_genres(_catalog(spark, path), STANDARD_GENRE_SEARCH)


def ranked_film_search(spark: SparkSession, path: str) -> DataFrame:
    """The ten films that match each logged search text best."""
    return relevance.ranked_film_search(docs.film_documents(_catalog(spark, path)), _feed(spark, path, "admin_searches"))


def contains_ignore_case(spark: SparkSession, path: str) -> DataFrame:
    """Title matches of every logged film search."""
    return admin.contains_ignore_case_counts(_catalog(spark, path), _feed(spark, path, "admin_searches"))


def filter_by_value(spark: SparkSession, path: str) -> DataFrame:
    """Films whose type is exactly ``movie``."""
    return admin.filter_by_value(_catalog(spark, path), "type", "movie")


def filter_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Films premiering this year, as of the standard day."""
    return admin.filter_by_date(_catalog(spark, path), "this_year", STANDARD_TODAY)


def filter_values(spark: SparkSession, path: str) -> DataFrame:
    """Values offered by the admin's value filters."""
    return admin.filter_values(_catalog(spark, path))


def browse_table(spark: SparkSession, path: str) -> DataFrame:
    """Page 2 of the film listing: searched, movies only, best rated first."""
    return admin.browse_table(
        _catalog(spark, path),
        text=STANDARD_PERSON_SEARCH,
        type_value="movie",
        order_by="-rating",
        page=STANDARD_PAGE,
    )


def entity_labels(spark: SparkSession, path: str) -> DataFrame:
    """Display labels of every film, person and genre."""
    return admin.entity_labels(_catalog(spark, path))


# ----------------------------------------------------------- quality


def validate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all three indexes that break a field rule, stored as rejects."""
    catalog = _catalog(spark, path)
    rejects = quality.validate_documents(
        docs.film_documents(catalog), docs.person_films_by_role(catalog), docs.genre_documents(catalog.genre)
    )
    work = session.new_work_dir(spark, "rejects")
    rejects.write.parquet(work)
    return spark.read.parquet(work)


def validate_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows that break a value rule."""
    return quality.validate_catalog(_catalog(spark, path))


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Repeated ids and repeated link keys."""
    return quality.duplicate_keys(_catalog(spark, path))


def orphan_links(spark: SparkSession, path: str) -> DataFrame:
    """Links pointing to a missing film, person or genre."""
    return quality.orphan_links(_catalog(spark, path))


def catalog_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Failing counts per rule; the failing rows go to a quarantine table."""
    catalog = _catalog(spark, path)
    work = session.new_work_dir(spark, "quality")
    quality.failing_rows(catalog).write.mode("overwrite").parquet(f"{work}/quarantine")
    quarantine = spark.read.parquet(f"{work}/quarantine")
    return quality.catalog_quality_report(catalog, quarantine)


# -------------------------------------------------------------- sync


def normalize_timestamp(spark: SparkSession, path: str) -> DataFrame:
    """Stored mark texts read as instants and written back canonically."""
    from reelhouse.functions.scalar import mark_text, parse_mark

    marks = _feed(spark, path, "sync_marks").distinct()
    instant = parse_mark(F.col("mark"))
    return marks.select("sync_job", "saved_at", "mark", instant.alias("instant"), mark_text(instant).alias("text"))


def resume_from_watermark(spark: SparkSession, path: str) -> DataFrame:
    """The mark each sync job resumes from."""
    return store.resume_marks(_feed(spark, path, "sync_marks"))


def next_watermark(spark: SparkSession, path: str) -> DataFrame:
    """The mark after a pass over the standard window."""
    return sync.next_watermark(_catalog(spark, path), STANDARD_MARK, STANDARD_BOUND)


def changed_films(spark: SparkSession, path: str) -> DataFrame:
    """Films a pass over the standard window rebuilds, with the reasons."""
    return sync.changed_films(_catalog(spark, path), STANDARD_MARK, STANDARD_BOUND)


def films_changed_by_person(spark: SparkSession, path: str) -> DataFrame:
    """Documents of films crediting a person changed after the standard mark."""
    return sync.films_changed_by(_catalog(spark, path), STANDARD_MARK, "person")


def films_changed_by_genre(spark: SparkSession, path: str) -> DataFrame:
    """Documents of films linked to a genre changed after the standard mark."""
    return sync.films_changed_by(_catalog(spark, path), STANDARD_MARK, "genre")


def late_row_lookback(spark: SparkSession, path: str) -> DataFrame:
    """Rows changed within the lookback before the standard mark."""
    return sync.late_row_lookback(_catalog(spark, path), STANDARD_MARK, STANDARD_LOOKBACK)


def films_in_change_order(spark: SparkSession, path: str) -> DataFrame:
    """The standard pass's films in delivery order."""
    catalog = _catalog(spark, path)
    ids = sync.changed_films(catalog, STANDARD_MARK, STANDARD_BOUND).select("film_work_id")
    return sync.films_in_change_order(catalog, ids)


def full_index_build(spark: SparkSession, path: str) -> DataFrame:
    """Build the three indexes and the first mark in a fresh folder."""
    return sync.full_index_build(spark, _catalog(spark, path), session.new_work_dir(spark, "index"))


def incremental_sync(spark: SparkSession, path: str) -> DataFrame:
    """Index the catalog as of the standard mark, then sync up to the bound."""
    catalog = _catalog(spark, path)
    index = sync.IndexSync(spark, session.new_work_dir(spark, "index"))
    index.run_pass(catalog, None, STANDARD_MARK)
    return sync.incremental_sync(index, catalog, index.mark("movies"), STANDARD_BOUND)


def person_index_sync(spark: SparkSession, path: str) -> DataFrame:
    """Index all people as of the standard mark, then renew those that later changes concern."""
    catalog = _catalog(spark, path)
    index = sync.IndexSync(spark, session.new_work_dir(spark, "index"))
    sync.sync_people(index, catalog, None, STANDARD_MARK)
    return sync.sync_people(index, catalog, STANDARD_MARK, STANDARD_BOUND)


def sync_until_caught_up(spark: SparkSession, path: str) -> DataFrame:
    """Passes of bounded size from no mark up to the standard bound."""
    index = sync.IndexSync(spark, session.new_work_dir(spark, "index"))
    return sync.sync_until_caught_up(index, _catalog(spark, path), None, STANDARD_BOUND, STANDARD_PASS_SIZE)


# ------------------------------------------------------------- sinks


def _film_docs_in_delivery_order(catalog) -> DataFrame:
    films = docs.current_versions(catalog.film_work, [])
    return docs.film_documents(catalog).join(films, "id")


def bulk_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Bulk action and body lines of every film document."""
    return bulk.bulk_lines(docs.film_documents(_catalog(spark, path)), "movies")


def bulk_batches(spark: SparkSession, path: str) -> DataFrame:
    """Film documents as bulk requests of at most 200, one file each."""
    catalog = _catalog(spark, path)
    requests = bulk.bulk_requests(_film_docs_in_delivery_order(catalog), "movies", bulk.film_delivery_order())
    out = session.new_work_dir(spark, "bulk")
    bulk.write_requests(requests, out)
    return bulk.batch_summary(requests)


def bulk_index_export(spark: SparkSession, path: str) -> DataFrame:
    """All three indexes as bulk requests of at most 200, one file each."""
    catalog = _catalog(spark, path)
    movies = bulk.bulk_requests(_film_docs_in_delivery_order(catalog), "movies", bulk.film_delivery_order())
    people_valid, _ = quality.split_valid(docs.person_documents(catalog), "person")
    people = bulk.bulk_requests(people_valid, "person", [F.col("id").asc()])
    genres = bulk.bulk_requests(docs.genre_documents(catalog.genre), "genre", [F.col("id").asc()])
    requests = movies.unionByName(people).unionByName(genres)
    out = session.new_work_dir(spark, "bulk")
    bulk.write_requests(requests, out)
    return requests.select("index", "_id", "batch", "action", "body")


def export_json(spark: SparkSession, path: str) -> DataFrame:
    """API items as newline-delimited JSON, read back from the written files."""
    items = bulk.export_items_json(listing.movie_items(_catalog(spark, path)))
    out = session.new_work_dir(spark, "export")
    bulk.write_ndjson(items, "json", out)
    back = spark.read.text(out)
    return back.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


def write_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog stored as a new published snapshot, checked on read-back."""
    return snapshots.write_catalog(spark, _catalog(spark, path), session.new_work_dir(spark, "catalog"))


# ------------------------------------------------------------- edits


def _store_in(spark: SparkSession, work: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table into a new folder under ``work`` and returns it read back."""
    stored = itertools.count()

    def store_table(df: DataFrame) -> DataFrame:
        target = f"{work}/stored-{next(stored)}"
        df.write.parquet(target)
        return spark.read.schema(df.schema).parquet(target)

    return store_table


def _parsed_edits(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    parsed = edits.parse_edit_payloads(_feed(spark, path, "catalog_edits"))
    if not with_ids:
        return parsed
    # Generated ids are written once so that every later use sees the same ids.
    work = session.new_work_dir(spark, "edits")
    edits.with_insert_ids(parsed).write.mode("overwrite").parquet(work)
    return spark.read.parquet(work)


def edit_feed_dedup(spark: SparkSession, path: str) -> DataFrame:
    """The edit feed with redeliveries removed and late edits flagged."""
    return edits.edit_feed_dedup(_feed(spark, path, "catalog_edits"))


def parse_edit_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Typed payload columns of every edit."""
    return _parsed_edits(spark, path).drop("keys", "certificate", "file_path", "edited_at", "received_at")


def film_edit_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state of every film, with the time it held."""
    return history.film_edit_history(_catalog(spark, path).film_work, _parsed_edits(spark, path))


def insert_rows(spark: SparkSession, path: str) -> DataFrame:
    """New film rows from the feed's film inserts."""
    return edits.insert_rows(_parsed_edits(spark, path, with_ids=True))


def update_rows(spark: SparkSession, path: str) -> DataFrame:
    """Current films after the feed's film updates."""
    return edits.update_rows(_catalog(spark, path), _parsed_edits(spark, path))


def edit_links(spark: SparkSession, path: str) -> DataFrame:
    """Films whose credits the feed changes, with link counts and stamps."""
    catalog = _catalog(spark, path)
    work = session.new_work_dir(spark, "links")
    new_links, affected = edits.edit_links(catalog, _parsed_edits(spark, path, with_ids=True), _store_in(spark, work))
    new_links.write.parquet(f"{work}/person_film_work")
    stamps = affected.select(F.col("film_work_id").alias("id"), F.col("modified").alias("stamp"))
    edits.stamp_films(catalog.film_work, stamps).write.parquet(f"{work}/film_work")
    return affected


def delete_cascade(spark: SparkSession, path: str) -> DataFrame:
    """Rows removed and remaining per table after the feed's deletes cascade."""
    catalog = _catalog(spark, path)
    after, summary = edits.delete_cascade(catalog, _parsed_edits(spark, path))
    snapshots.write_snapshot(spark, after, session.new_work_dir(spark, "catalog"))
    return summary


def cascade_preview(spark: SparkSession, path: str) -> DataFrame:
    """Links each of the feed's deletes would remove."""
    return edits.cascade_preview(_catalog(spark, path), _parsed_edits(spark, path))


def propagate_deletes(spark: SparkSession, path: str) -> DataFrame:
    """Films the feed's deletes remove or force to rebuild, applied to an index."""
    catalog = _catalog(spark, path)
    store_table = _store_in(spark, session.new_work_dir(spark, "deletes"))
    parsed = store_table(_parsed_edits(spark, path))
    affected = store_table(edits.propagate_deletes(catalog, parsed))
    index = sync.IndexSync(spark, session.new_work_dir(spark, "index"))
    index.run_pass(catalog, None, None)
    after, _ = edits.delete_cascade(edits.without_deleted_links(catalog, parsed), parsed)
    # The pass reads these tables several times.
    after = Catalog(**{name: store_table(df) for name, df in after.tables().items()})
    for_ids = affected.where(~F.col("removed")).select("film_work_id")
    removed = affected.where(F.col("removed")).select("film_work_id")
    index.run_pass(after, index.mark("movies"), None, film_ids=for_ids, deleted_films=removed)
    return affected


def _apply_feed(spark: SparkSession, path: str) -> tuple[Catalog, DataFrame]:
    """The published catalog with the whole feed applied, and a summary per table."""
    store_log = _store_in(spark, session.new_work_dir(spark, "feed"))
    new, summary = edits.apply_feed(_catalog(spark, path), _parsed_edits(spark, path, with_ids=True), store_log)
    _, back = snapshots.write_snapshot(spark, new, session.new_work_dir(spark, "catalog"))
    return back, summary


def edit_feed_apply(spark: SparkSession, path: str) -> DataFrame:
    """The whole feed applied as one new published snapshot; a summary per table."""
    catalog = _catalog(spark, path)
    back, summary = _apply_feed(spark, path)
    rows = None
    for name, df in back.tables().items():
        part = catalog.tables()[name].agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table"), "rows_before", df.agg(F.count(F.lit(1))).scalar().alias("rows_after")
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.join(summary, "table")


def publish_edits(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole feed to the catalog and to its stored indexes; returns the index changes."""
    stored = BucketedIndexes(spark, session.new_work_dir(spark, "index"))
    publish.build(stored, _catalog(spark, path))
    edited, _ = _apply_feed(spark, path)
    work = session.new_work_dir(spark, "publish")
    rebuilt = BucketedIndexes(spark, f"{work}/rebuilt")
    publish.build(rebuilt, edited)
    publish.index_changes(stored, rebuilt).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    publish.apply_changes(stored, changes)
    return changes


def premiere_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Premiere announcements of inserted films on the standard day."""
    return edits.premiere_alerts(_parsed_edits(spark, path), STANDARD_TODAY)


# --------------------------------------------------------- streaming


def streaming_sync(spark: SparkSession, path: str) -> DataFrame:
    """The five tables read as streams into a movies index; returns the final index."""
    from reelhouse.streaming import catalog_stream

    session.configure(spark)
    return catalog_stream.streaming_sync(spark, path, session.new_work_dir(spark, "stream-sync"))


def streaming_edit_apply(spark: SparkSession, path: str) -> DataFrame:
    """The edit feed read as a stream into catalog snapshots; rows per table at the end."""
    from reelhouse.streaming import catalog_stream

    session.configure(spark)
    return catalog_stream.streaming_edit_apply(spark, path, session.new_work_dir(spark, "stream-edits"))


# ------------------------------------------------------------- joins


def film_star_join(spark: SparkSession, path: str) -> DataFrame:
    """Flat rows: each current film's credits paired with its genres."""
    return joins.film_star_join(_catalog(spark, path))


def person_film_join(spark: SparkSession, path: str) -> DataFrame:
    """Flat rows: each person with each film credited to them."""
    return joins.person_film_join(_catalog(spark, path))


def film_links(spark: SparkSession, path: str) -> DataFrame:
    """Links of the films on the standard API page."""
    catalog = _catalog(spark, path)
    page = listing.ids_on_page(catalog, str(STANDARD_PAGE))
    return joins.film_links(catalog, page.select("id"))


def admin_search_serving(spark: SparkSession, path: str) -> DataFrame:
    """Every logged admin list view rendered: its page of ids and labels, with counts."""
    return admin.admin_search_serving(_catalog(spark, path), _feed(spark, path, "admin_searches"))


def premiere_alerts_on_save_day(spark: SparkSession, path: str) -> DataFrame:
    """Premiere announcements of inserted films whose premiere is the day they were saved."""
    return edits.premiere_alerts(_parsed_edits(spark, path))


# ------------------------------------------------------------- intake


def edit_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Edits that break a rule of the model, stored with their reasons; the others are stored to be applied."""
    accepted, rejects = intake.split_edits(_feed(spark, path, "catalog_edits"))
    work = session.new_work_dir(spark, "intake")
    accepted.write.parquet(f"{work}/catalog_edits.parquet")
    rejects.write.parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects").select("edit_id", "entity", "action", "errors")


def catalog_import(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows loaded as a new catalog that keeps every rule; the rest is stored with its reason."""
    raw = _catalog(spark, path)
    work = session.new_work_dir(spark, "import")
    imported = intake.import_catalog(raw, _store_in(spark, work))
    imported.aside.write.parquet(f"{work}/aside")
    _, kept = snapshots.write_snapshot(spark, imported.kept, work)
    return intake.import_summary(raw, kept, spark.read.parquet(f"{work}/aside"))
