"""Batch jobs that read from a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A job module's companion
``<module>_sql.py`` contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
