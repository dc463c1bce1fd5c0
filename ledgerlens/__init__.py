"""Product and retail analytics on Spark.

Every analysis is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole job: listening marts with a quality gate and idempotent
publishing, data profiling, onboarding funnels, A/B test statistics, cohort
unit economics, cancellation matching and ABC/XYZ assortment decisions.

Sub-packages:

* ``sources``   - reading raw tables, landing partitioned logs, publishing marts.
* ``functions`` - column expressions (dates, codes, classes) and test statistics.
* ``operators`` - reusable relational building blocks (ordered running totals,
  exact distributed quantiles, densified grids, profiles, bracket matching).
* ``plans``     - the analyses themselves, one module per domain, plus
  ``jobs`` which binds each named analysis to a table folder.
* ``streaming`` - the arrival-driven refresh of the listening marts.
"""

__all__ = ["session"]
