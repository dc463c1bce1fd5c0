"""Reusable relational building blocks: ordered running totals, exact
quantiles, one-row-per-key reductions, grids, profiles and bracket matching."""
