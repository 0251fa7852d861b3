"""The named jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``: series, viewers, list_entries, watch_events,
saved_recs and lookups.
"""
