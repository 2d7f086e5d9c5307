"""Translate SQL written for a cloud warehouse so that the files run unmodified on Spark.

Most of that dialect is already valid Spark SQL. This package rewrites the rest and leaves parsing
and planning to Spark. It supports:

- the type names `INT64`, `FLOAT64`, `NUMERIC`, `BOOL`, `BYTES` and `DATETIME`;
- `#` comments, triple-quoted and bytes literals, `1.5` as a double, 64-bit integer arithmetic,
  `` `project.dataset.table` `` and `@parameter`;
- array literals, `[OFFSET(i)]` and related subscripts, `UNNEST` in `FROM` and `IN`,
  `ARRAY(SELECT ...)` over a single `UNNEST`, `QUALIFY` and `SELECT * REPLACE`;
- NaN, which is unequal to everything, sorts first and propagates through `MIN` and `LEAST` (see
  `operators`);
- the functions in `functions` and `aggregates`, whose names or results differ in Spark;
- DDL for text tables (`TYPE text`, `OPTIONS (format = ...)`), regular, partitioned and temporary
  tables, and SQL functions;
- `DECLARE`, `SET`, `ASSERT`, `INSERT`, `MERGE`, `TRUNCATE`, and single-table `DELETE` and `UPDATE`.

Syntax that is known to differ and has no translation raises `ValueError`; anything else is passed
to Spark unchanged. `plans.scripts.SqlRunner` runs the result in UTC. These differences remain:

- NaN equals NaN in `IN`, `USING` and `CASE x WHEN`, and it sorts last when `ORDER BY` uses a
  column ordinal or precedes a `RANGE` frame;
- `ROUND` uses a double's printed decimal representation, so 1.005 rounds up to 1.01;
- `CONCAT` formats a double as `1.0` unless it is cast to a string first, and `REVERSE` converts
  bytes to a string.
"""

from quaywork.plans.dialect.ddl import translate_ddl
from quaywork.plans.dialect.dml import translate_dml
from quaywork.plans.dialect.queries import other_readings

__all__ = ["other_readings"]
