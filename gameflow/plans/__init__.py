"""Built-in jobs that run on a folder of raw tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables accept an ``output`` folder, which defaults to a new scratch folder. Each module has a
companion ``*_sql`` module with equivalent DuckDB queries that the tests use as a reference.
"""
