"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables also take an ``output`` directory; without one, the tables last only for
the session. Each module has a ``_sql`` counterpart with a reference implementation in DuckDB SQL,
written for readability rather than scale. The tests compare the two.
"""
