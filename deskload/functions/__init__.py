"""Column expression builders based on Spark's built-in functions.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or ``F.expr``.
This sends a whole expression to the JVM in one call, whereas the ``Column`` API needs several calls per operator.
"""
