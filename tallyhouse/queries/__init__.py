"""Ready-to-run queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` is a ``Dataset`` folder and is treated as read-only; queries that write tables use a
new scratch folder. Amounts are computed as exact decimals and cast to doubles on output. Where a
query can be expressed in plain SQL, ``sql/NAME.sql`` holds the DuckDB equivalent.
"""
