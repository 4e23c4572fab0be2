"""The analyses: bank, emergency calls, blogs, candy, devices and call records.

Each module holds pure DataFrame-to-DataFrame functions, a ``*_SQL`` text per
query that states the same result in DuckDB's dialect over the stored tables
(used as an independent check), and functions of ``(spark, tables_dir)`` that
read the stored Parquet tables and run one analysis.
"""
