"""Predefined queries over a snapshot. Each takes a Spark session and the snapshot path.

Queries that write tables use a working copy under ``spark.checkpoint.dir`` and never modify the snapshot.
A module's ``_sql`` counterpart holds equivalent DuckDB SQL, which the tests use as a reference.
"""
