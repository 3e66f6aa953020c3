"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write
tables use a temporary warehouse on shared storage; the jobs in `flowsieve.plans` and
`flowsieve.streaming` do the same work in a persistent warehouse.
"""
