"""Predefined queries over a snapshot folder, each a function of (spark, folder).

Reports read the snapshot directly. Jobs that write run against a scratch lake and return the data
they wrote, so the snapshot is never modified. Each module has a matching ``*_sql`` module with an
independent DuckDB SQL implementation, and the tests compare the two.
"""
