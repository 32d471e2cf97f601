import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.scalar import search_terms
from tests.catalog_fixture import small_catalog


@pytest.fixture(scope="module")
def fixture_catalog(spark):
    return small_catalog(spark)[1]


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.mark.parametrize(
    "text,terms",
    [
        ('FILM first', ["FILM", "first"]),
        ('"last film" x', ["last film", "x"]),
        ("  ", []),
        (None, []),
        ('""', []),
        ('%', ["%"]),
    ],
)
def test_search_terms(spark, text, terms):
    got = spark.range(1).select(search_terms(F.lit(text).cast("string")).alias("t")).first()["t"]
    assert got == terms
