"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job on a folder of input tables.

Inputs are read-only. A query that writes output does so in a new folder under
``spark.checkpoint.dir`` and returns the rows read back from there.

Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL, which are not
optimised for scale. The tests compare the results of the two.
"""
