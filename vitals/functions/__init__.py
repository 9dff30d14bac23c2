"""Scalar functions implemented as Spark SQL expression builders.

Each function takes SQL expressions (including plain column names) and returns one, so they can be composed and used
in `selectExpr`, `where`, `expr` and `spark.sql`. All expressions run in the JVM, never raise on invalid data, and do
not depend on the session time zone.
"""
