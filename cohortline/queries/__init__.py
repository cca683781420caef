"""Predefined queries over a data directory of named Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write tables, models or reports
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Queries expressible in
SQL have a reference implementation in ``sql/<name>.sql``, and the tests compare the two results.
"""
