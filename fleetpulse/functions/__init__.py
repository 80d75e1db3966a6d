"""Scalar expression helpers.

The expression builders take and return Spark SQL strings, so they can be nested and passed to
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. They use built-in functions only.
"""
