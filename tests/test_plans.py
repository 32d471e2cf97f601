"""Physical plans stay scale-safe: no pairing of all rows, no Python in the row path."""

import pytest

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators import documents, joins, listing, quality
from reelhouse.plans import sync
from tests.catalog_fixture import MARK, NEW, small_catalog
from tests.conftest import data_dir

READ_ONLY_JOBS = [
    "scan_modified_since", "current_versions", "film_documents", "film_credits", "film_genres", "split_roles",
    "pick_director", "person_documents", "person_rejects", "person_films_by_role", "genre_documents",
    "genre_latest", "film_last_change", "legacy_partial_documents", "movie_items", "names_by_role",
    "rating_or_null", "normalize_uuid", "page_summary", "movies_page", "movies_page_after", "movie_detail",
    "api_request_serving", "search_films", "search_persons", "search_genres", "contains_ignore_case",
    "filter_by_value", "filter_by_date", "filter_values", "browse_table", "entity_labels",
    "admin_search_serving", "validate_documents", "validate_catalog", "duplicate_keys", "orphan_links",
    "normalize_timestamp", "resume_from_watermark", "next_watermark", "changed_films",
    "films_changed_by_person", "films_changed_by_genre", "late_row_lookback", "films_in_change_order",
    "bulk_ndjson", "edit_feed_dedup", "parse_edit_payloads", "update_rows", "cascade_preview",
    "propagate_deletes", "premiere_alerts", "film_star_join", "person_film_join", "film_links",
    "film_edit_history", "genre_demand", "api_schema_check", "ranked_film_search",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_pairing_or_python_rows(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


def test_filters_reach_the_scan(spark):
    df = jobs.scan_modified_since(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(modified), GreaterThan(modified" in plan


def test_columns_are_pruned_at_the_scan(spark):
    df = jobs.genre_documents(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,name:string>" in plan


@pytest.mark.parametrize("name", ["filter_by_value", "filter_by_date", "filter_values", "validate_catalog"])
def test_short_answers_do_not_read_descriptions(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "description:string" not in plan


PERSON_JOINS = {
    "movie_items": listing.movie_items,
    "names_by_role": lambda catalog: listing.names_by_role(catalog, "actor"),
    "film_star_join": joins.film_star_join,
    "person_film_join": joins.person_film_join,
    "film_last_change": documents.film_last_change,
    "orphan_links": quality.orphan_links,
    "api_schema_check": lambda catalog: listing.api_schema_check(
        catalog.with_tables(person=catalog.person.withColumn("full_name", F.lit(None).cast("string")))  # only nameless people meet credits
    ),
    "changed_films": lambda catalog: sync.changed_films(catalog, MARK, NEW),
}


@pytest.mark.parametrize("name", PERSON_JOINS)
def test_a_person_with_most_credits_is_spread_over_tasks(spark, name):
    _, catalog = small_catalog(spark)
    hot = catalog.person_film_work.limit(1).crossJoin(spark.range(60_000).withColumnRenamed("id", "n"))
    hot = hot.withColumn("id", F.concat("id", F.lit("-"), "n")).withColumn("film_work_id", F.concat("film_work_id", F.lit("-"), F.col("n") % 5000))
    other = hot.where("n < 2000").withColumn("person_id", F.concat("person_id", F.lit("-"), "n"))
    credits = hot.unionByName(other).select(catalog.person_film_work.columns)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a partition is split by the tasks that wrote it
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100000",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = PERSON_JOINS[name](catalog.with_tables(person_film_work=credits.repartition(8).checkpoint()))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
