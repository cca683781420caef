"""Row-level transformations built as Spark SQL expression strings.

Each function takes and returns SQL expression strings for use in ``selectExpr`` or ``expr``. This lets a single
call project a hundred cleaned columns, and keeps all evaluation inside the JVM.
"""
