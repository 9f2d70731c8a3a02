"""Batch jobs and reports, grouped by domain.

In each package, `queries` binds the jobs to a directory of input tables, and `duckdb_sql` provides independent SQL
reference implementations for the tests to compare against.
"""
