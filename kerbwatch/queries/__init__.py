"""Predefined queries of the form ``query(spark, folder)`` over a folder of Parquet tables.

A query that runs a job publishes the job's outputs to a new workspace in the cluster's shared
folder. Each ``*_sql`` module holds the DuckDB SQL equivalents of its sibling module, for testing.
"""
