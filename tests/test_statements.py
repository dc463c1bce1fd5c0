"""Every analysis with a DuckDB statement returns the same rows as that statement."""

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.duckdb_sql import DUCKDB_SQL
from tests.compare import assert_same_rows, data_dir

# The arrival-driven refresh needs its input cut into arrival files first; it is
# exercised in its own streaming test.
NAMES = sorted(n for n in DUCKDB_SQL if n != "mart_refresh_on_arrival")


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, DUCKDB_SQL[name])
