"""Every query with reference SQL equals it on the small and the odd tables."""

import pytest

from reelhouse import jobs
from reelhouse.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, name, sql, folder):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql, path)
