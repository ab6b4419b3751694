"""Batch jobs.

Each module defines DataFrame transformations and ``run_*(spark, data_dir)`` entry points that apply
them to the tables in a directory. Jobs that write also take ``store``, the output directory.
A sibling ``*_sql`` module provides equivalent DuckDB SQL, which the tests use as a reference.
"""
