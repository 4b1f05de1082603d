"""Ready-to-run jobs over a feed stored as Parquet tables in one folder.

Every function takes ``(spark, feed_dir)`` plus keyword parameters with
defaults and returns a DataFrame; jobs that write files (the ``extract_*``
family) run when called and return their manifest.
"""
