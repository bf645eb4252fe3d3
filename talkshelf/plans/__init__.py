"""The batch jobs.

A job takes a session and the folder of the input tables, and returns its result. One that saves a
table also takes the folder to save it in, which defaults to a fresh one in the shared folder.

Each ``*_sql`` module states the results of the jobs beside it in DuckDB's SQL, for the tests.
"""
