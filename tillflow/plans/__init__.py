"""Named queries: every job and report as a function of a SparkSession and an input directory.

Queries that write data use a new lake in the session's shared directory, leaving the input tables
and any deployed lake untouched. They read their output back and return it.

Where a query's result can be expressed in SQL, a ``.sql`` file of the same name is stored next to
it. That file is an independent DuckDB reference implementation that the query is tested against.
"""
