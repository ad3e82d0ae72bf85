"""vantage: product analytics and experimentation on Spark DataFrames.

The package is organised by layer:

* ``vantage.sources``   - declared table schemas, file readers and ingest jobs;
* ``vantage.functions`` - column expressions (text, calendar, bands, statistics);
* ``vantage.operators`` - ``DataFrame -> DataFrame`` building blocks (profiling,
  cleaning, product metrics, billing, experiments, listing reports);
* ``vantage.plans``     - end-to-end reports that bind operators to stored tables;
* ``vantage.streaming`` - incremental versions of the usage and activity monitors.

Every operator is lazy: it only declares a plan, so Catalyst can push filters
into the Parquet scan, prune columns and pick join strategies at run time.
"""

__version__ = "0.1.0"
