"""Row-level rules as Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string, for use in ``selectExpr``,
``where``, ``F.expr`` or ``spark.sql``. All expressions run inside the JVM, without Python UDFs.
"""
