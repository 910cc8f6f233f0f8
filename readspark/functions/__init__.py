"""SQL expression builders for sequences, qualities and SAM fields, using Spark's built-in functions.

Each function takes column names or SQL expressions and returns a SQL string, so the results can be
nested and passed to `selectExpr`, `where`, `F.expr` or `spark.sql`.
"""
