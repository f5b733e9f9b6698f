"""Spark SQL expression builders.

These return SQL strings for `selectExpr`, `where` and `expr`, so a wide projection is parsed in a
single call. The Column API would need several JVM round trips per operator.
"""
