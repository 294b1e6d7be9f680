"""SQL expression builders for scalar business rules, using only Spark built-in functions.

Each function takes its operands as SQL expression strings, usually column names, and returns a SQL expression
string that works in ``selectExpr``, ``filter``, ``expr`` and ``spark.sql``. Invalid input evaluates to null
instead of raising an error, whether or not ANSI mode is enabled.
"""
