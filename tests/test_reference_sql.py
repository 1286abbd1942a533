"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from driftwatch import jobs
from driftwatch.oracles import reference_sql
from tests.compare import assert_same_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql()[name])
