"""Ready-to-run jobs.  Each takes ``(spark, root)``, where ``root`` is an export
folder holding ``feed_files`` and the per-feed line tables as Parquet, and
returns a DataFrame."""
