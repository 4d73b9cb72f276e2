"""Built-in jobs that run on the tables in a data directory.

A job is a function that takes (spark, data_dir) and returns its main result. Jobs that also write reports or tables
accept an `output_dir`, which defaults to a new directory per run under the cluster's shared directory. If a job can be
expressed in plain SQL, `sql/<job>.sql` holds the equivalent DuckDB query, and the tests check that the results match.
"""
