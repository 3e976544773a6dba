"""Query entry points: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that write output take a ``target`` directory, defaulting to a new one under ``spark.checkpoint.dir``.
Extra keyword arguments are passed to the underlying job or operator.

Each module has a matching ``*_sql`` module with reference implementations in DuckDB SQL, which are not
optimized for scale. The tests compare the results of the two.
"""
