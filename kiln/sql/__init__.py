"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes a job's result from the raw tables,
registered as views under their own names. Tests run these files in DuckDB
and compare the results with the Spark jobs.
"""
