"""Named jobs over the project's tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs with a reference
SQL statement keep it beside them as a module constant; it runs in DuckDB over
the same tables registered as views.
"""
