"""DataFrame-to-DataFrame transformations. Operators do not write output tables.

Most are lazy. Those that split windows, iterate or reuse an expensive step trigger Spark jobs when called, and
materialize intermediate results under ``spark.checkpoint.dir``.
"""
