"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables use their
own database and directory under ``spark.checkpoint.dir``. Each module has a ``<module>_sql``
counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
