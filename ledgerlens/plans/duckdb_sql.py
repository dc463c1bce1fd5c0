"""All DuckDB statements, by analysis name.

Each statement states an analysis's result over the raw tables registered
as views under their own names.  Analyses without a fixed output, or whose
result needs a Student-t quantile or random draws, have none."""

from ledgerlens.plans import assortment_sql, cohorts_sql, experiments_sql, funnels_sql, listening_sql, marketplace_sql, retail_sql

DUCKDB_SQL: dict[str, str] = {}
for _module in (listening_sql, retail_sql, assortment_sql, cohorts_sql, experiments_sql, funnels_sql, marketplace_sql):
    DUCKDB_SQL.update(_module.SQL)
