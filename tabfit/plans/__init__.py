"""Built-in jobs that run on a directory of Parquet tables.

Each job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. A job that
also writes files or tables takes a third argument, the ``output`` directory; without it, they go to
scratch space and last only as long as the application.

Where a job's result can be expressed in SQL, the ``.sql`` file of the same name beside it holds the
equivalent DuckDB query. The tests check that both give the same result.
"""
