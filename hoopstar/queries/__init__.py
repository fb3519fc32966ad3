"""Query entry points for all library outputs. Each takes a SparkSession and a Parquet directory.

The input directory is read-only. It contains ``<table>_raw.parquet`` for each raw table, plus
``summary_updates``, ``team_xref``, ``data_status`` and ``landing_files``. Queries that run a job
write its output to a new scratch directory that lasts for the lifetime of the application; call
the job directly to keep the output.
"""
