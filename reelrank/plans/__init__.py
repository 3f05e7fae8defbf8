"""End-to-end jobs: each ``job(spark, data_dir)`` reads the tables and returns a DataFrame.

Where a job's result can be stated in SQL, the module keeps that statement
next to the job as a ``*_SQL`` constant; the test-suite runs it in DuckDB
over the same tables and compares.
"""
