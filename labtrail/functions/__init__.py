"""Spark SQL expression builders.

Each takes and returns SQL strings for `selectExpr` and `expr`. Strings need no SparkSession, so
feature definitions can be plain constants, and a whole expression is sent to the JVM in one call.
"""
