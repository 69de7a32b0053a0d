"""starfeed: star-schema sales reports and a JSON post-feed ingest, written as Spark jobs.

Two halves share one package:

* ``starfeed.plans`` holds the warehouse reports (finance, call centre, surveys,
  inventory, internet sales, quotas) and the feed transforms (payload checks,
  record validation, change-detecting and overwriting upserts, audit log).
  Each report is a plain function from DataFrames to a DataFrame.
* ``starfeed.jobs`` wraps every report and feed query as ``fn(spark, base_dir)``
  that reads the Parquet tables under ``base_dir`` with declared schemas.

Everything runs as DataFrame plans; Catalyst chooses the physical strategy.
"""

__version__ = "0.1.0"
