"""Predefined reports over a directory of stored tables, each a function of ``(spark, data_dir)``.

A plan for a streaming job replays the stored table through the actual job, in a new directory under
``spark.checkpoint.dir``, and returns the job's output.

Each group of plans has a matching ``*_sql`` module with unoptimized DuckDB reference queries.
The tests compare the results of the two.
"""
