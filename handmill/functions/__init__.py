"""Row-level functions composed entirely of Spark's built-in expressions.

Each takes column names or SQL expressions and returns a SQL expression, so they can be nested and
used in `selectExpr`, `where`, `spark.sql` and `columns.named_exprs`.
"""
