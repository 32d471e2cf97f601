from pyspark.sql import functions as F

from reelhouse.functions.scalar import is_canonical_uuid, normalize_uuid
from reelhouse.operators import documents

ID = "0a1b2c3d-0000-4000-8000-00000000000f"


def test_a_final_newline_is_not_part_of_a_uuid(spark):
    rows = spark.createDataFrame([(1, ID), (2, ID + "\n"), (3, "{" + ID.upper() + "}"), (4, "{" + ID), (5, None)], "n int, id string")
    found = {r.n: (r.a, r.b) for r in rows.select("n", normalize_uuid(F.col("id")).alias("a"), is_canonical_uuid(F.col("id")).alias("b")).collect()}
    assert found == {1: (ID, True), 2: (None, False), 3: (ID, False), 4: (None, False), 5: (None, False)}


def test_current_versions_read_only_the_columns_asked_for(spark, tmp_path):
    path = str(tmp_path / "films")
    rows = [("a", "old", "long text", 1), ("a", "new", "longer text", 2)]
    spark.createDataFrame(rows, "id string, title string, description string, modified int").write.parquet(path)
    found = documents.current_versions(spark.read.parquet(path), ["title"])
    assert [tuple(r) for r in found.collect()] == [("a", 2, "new")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "title" in plan and "description" not in plan
