"""Row-level functions.

``geometry.register`` registers the ``geo_*`` SQL functions with a session. The other modules build Spark SQL
expressions from built-ins: they take SQL strings, usually column names, and return SQL strings for ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``.
"""
