"""End-to-end jobs over a folder of landed tables.

Each public function takes ``(spark, folder)`` where ``folder`` holds one
Parquet file per table (``bean_scans.parquet`` and so on) and returns the job's
result as a DataFrame. Reference SQL for a job, where its result can be stated
in SQL, sits next to it as a ``*_SQL`` constant written for DuckDB over views
named like the tables.
"""
