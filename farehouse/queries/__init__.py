"""Predefined queries over a directory of source tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Each query runs one job or report end to end from raw data, for exploration or ad hoc analysis. Queries that write
tables use a temporary warehouse under `spark.checkpoint.dir`. For a persistent warehouse, use `farehouse.plans`.
"""
