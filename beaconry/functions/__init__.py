"""Scalar Spark SQL expression builders.

Every function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``,
``expr`` or ``spark.sql``. The expressions use only built-in functions, so they run inside the JVM.
"""
