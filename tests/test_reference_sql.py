"""Each read-only job against its DuckDB statement, on two scales and the odd tables."""

import os

import pytest

from tapeworks.plans import reports
from tapeworks.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows

# Float results that come out of windowed means and sums can differ in the last bits.
REL_TOL = 1e-9


# Loads and streams have their own test modules.
READ_ONLY = sorted(name for name in REFERENCE_SQL if hasattr(reports, name))


@pytest.mark.parametrize("name", READ_ONLY)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    got = getattr(reports, name)(spark, root)
    want = duckdb_rows(root, REFERENCE_SQL[name])
    assert_same_rows(got, want, rel=REL_TOL)
