"""Built-in queries over a market data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Streaming queries run their job over the
input table. The ``<query>.sql`` file next to the code is the equivalent query in plain SQL.
"""
