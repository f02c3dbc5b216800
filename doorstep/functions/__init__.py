"""Row-level transformations implemented as Spark SQL expression builders.

Each function takes SQL expressions (usually column names) and returns a SQL expression, so it can be
used in `selectExpr`, `where`, `expr` and `spark.sql`, and runs in the JVM. Arguments may be evaluated
more than once, so compute expensive expressions in a separate column first.
"""
