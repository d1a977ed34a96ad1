"""Batch jobs, one module per subject area.

Each module provides DataFrame transformations and the jobs that read their inputs and write their
results. A companion ``*_sql`` module holds the reference implementation in plain DuckDB SQL, which
the tests compare against.
"""
