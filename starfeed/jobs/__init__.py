"""Runnable jobs: every report and feed query as ``fn(spark, base_dir, **params)``.

``base_dir`` is a folder holding the extracts as ``<table>.parquet``. Each job
reads what it needs with declared schemas and returns a DataFrame; jobs that
keep state write it under a fresh folder in the session's shared checkpoint
folder (``spark.checkpoint.dir``) unless given a location.
"""
