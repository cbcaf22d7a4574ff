"""Jobs: each reads the input tables from a folder, runs its operators and, where
the job stores tables, writes them under the shared storage root.

Every job function takes ``(spark, tables_dir)`` plus optional keyword
arguments, where ``tables_dir`` holds ``trips.parquet``, ``zones.parquet``
(or a zone CSV) and ``weather_docs.parquet``.
"""
