"""Predefined queries over a folder of table exports, each called as `query(spark, folder)`.

Queries that run a job first stage the exports as an isolated lake or stream under the
session's checkpoint directory, so they never modify real data.

A query's `*_SQL` constant is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare the results of the two.
"""
