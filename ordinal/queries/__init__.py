"""Predefined queries over a dataset folder. Each takes `(spark, sf_dir)` and returns a DataFrame.

A `..._SQL` constant next to a query is its reference implementation in DuckDB SQL. The tests compare their results.
"""
