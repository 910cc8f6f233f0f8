"""Entry points for running each job and operator on a lab's directory of Parquet tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
files use `output`, which defaults to a scratch directory that lasts for the lifetime of the
application. The `*_sql` modules compute the same results in plain SQL, as an independent check.
"""
