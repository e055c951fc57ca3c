"""Built-in queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that write tables use a temporary namespace in the session's shared directory. To persist
the tables, call :mod:`lanecast.jobs` or :mod:`lanecast.streaming` with your own namespace.

Each query module has a ``*_sql`` counterpart with reference implementations in plain DuckDB SQL,
not optimized for scale. The tests validate the queries against them.
"""
