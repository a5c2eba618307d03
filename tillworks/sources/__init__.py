"""Readers for the shop's sources: export folders, log files, the SQL database and in-memory lists.

Each source can also be read from an *archive*: a folder of Parquet tables that stores text files
as one row per line (`order_files.parquet`, ...) and database tables as `db_<table>.parquet`.
Jobs accept either form as their `source` and produce identical results.
"""
