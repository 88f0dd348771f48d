"""Built-in queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds the tables described in ``inputs``.
Queries that write output use a new namespace in the cluster's shared directory and never modify their input.

Where a module's results can be expressed in plain SQL, a sibling module with the ``_sql`` suffix provides the DuckDB
equivalent. The tests validate the Spark jobs against this reference SQL.
"""
