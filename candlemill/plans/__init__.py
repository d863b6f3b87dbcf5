"""Named queries: functions of ``(spark, data_dir)`` that run the library against a directory of input tables.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Queries that can be expressed in SQL have a DuckDB reference implementation alongside them. These favour readability
over performance, and the tests compare the Spark results against them.
"""
