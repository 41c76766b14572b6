"""The queries.

Each module holds pure functions from DataFrames to a DataFrame, a ``*_job``
function of ``(spark, tables_dir)`` that reads the stored tables and runs
them, and, where SQL can state the answer, that SQL as a constant used by
the tests.
"""
