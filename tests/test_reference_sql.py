"""Each job with reference SQL returns exactly what the SQL returns."""

import pytest

from kilowatt.plans import panel, planning, pricing, reports, sessions
from kilowatt.plans.reference_sql import reference_queries
from tests.conftest import assert_frames_match, duckdb_views

JOBS = {}
for module in (sessions, panel, reports, pricing, planning):
    for name in reference_queries():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, data_dir, name):
    base = f"{data_dir}/sf0.01"
    expected = duckdb_views(base).execute(reference_queries()[name]).df()
    got = JOBS[name](spark, base).toPandas()
    keys = list(got.columns)
    assert_frames_match(got, expected, keys)
