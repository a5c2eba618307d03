"""Batch jobs. Each is a function that takes `(spark, source, ...)` and returns a DataFrame.

Jobs that write output take a `target`, which defaults to a new folder in the shared work folder,
and return the output as read back. Most jobs have a companion `.sql` file of the same name with a
reference query (DuckDB, over an archive); the tests compare the job's result against it.
"""
