"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables listed in :mod:`tabwright.schemas`. Queries that persist
output write to a new folder in the session's shared workspace. If a query can be expressed in
plain SQL, the corresponding ``*_sql`` module provides its DuckDB equivalent.
"""
