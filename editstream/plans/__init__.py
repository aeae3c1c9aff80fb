"""Predefined queries. Each takes `(spark, data_dir)` and runs one job or report on that directory.

Queries write any stored output to a new working directory. A constant named after a query holds
the equivalent DuckDB SQL, which the tests use as a reference to verify its result.
"""
