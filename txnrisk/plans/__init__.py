"""Named queries over a directory of tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. ``tables`` is the directory containing
the Parquet tables in ``sources.tables.TABLE_SCHEMAS``. Queries that write also take an ``output``
directory, which defaults to one under ``spark.checkpoint.dir`` that lasts for the lifetime of the
application. The ``*_sql`` modules define equivalent DuckDB queries for the tests.
"""
