"""Every stage of the corpus pipeline on rows made up for the tests: nulls, repeats, clashing names, no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("score", "lang_pred", "p_toxic", "topic", "n_tokens", "rate", "n", "id", "code", "component_id")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    words = {"aa": "kala mana tapa lano kipa sela", "bb": "strug drosk vrent zglo prusk blern"}
    rows = []
    for k in range(120):
        lang = "ab"[k % 2] * 2
        known = words[lang].split()
        text = " ".join(known[(k * j + j // 7) % 6] + "ae"[k * j % 2] for j in range(40))
        rows.append((k, text + (" nitwit" if k % 10 == 3 else ""), lang if k % 7 else None, ["s1", "s2", None][k % 3]))
    rows += [(200, None, None, None), (201, "", "aa", "s1"), (202, "12 34 !!", "aa", "s1"), (203, rows[0][1], "aa", "s2"), (203, rows[0][1], "aa", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, int(k % 10 == 3)) for k in range(110)] + [(110, None, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0, name
        assert after.select(*(F.min(column) for column in CLASHING)).first() == tuple(f"own {column}" for column in CLASHING), name
        left[name], docs = {row.doc_id for row in after.collect()}, after
    assert not left["language"] & {200, 201, 202} and {*range(120)} <= left["language"]
    assert left["language"] - left["toxicity"] == {*range(3, 120, 10)}
    assert 0 in left["near copies"] and 203 not in left["near copies"]
    assert docs.where("lang is null").count() == 0
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("n_pieces = 0").count() == 0
    assert corpus_pipeline.encode(spark, docs.limit(0), folder).count() == 0
