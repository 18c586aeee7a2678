"""Runnable jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the recommender's stored tables as
``<name>.parquet``. Jobs read them with declared schemas and compose the
operators in :mod:`cinefm.operators`; jobs that keep state write it below
the session's ``spark.checkpoint.dir``. Some modules also hold DuckDB SQL
that states the same result over the same tables, used to test the jobs.
"""
