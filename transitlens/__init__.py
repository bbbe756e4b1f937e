"""Transit reliability, equity and delay-forecasting analytics on Apache Spark.

Every operator takes DataFrames (plus keyword parameters) and returns a lazy
DataFrame; only the ingest jobs, model fitting and streaming sinks start jobs.
"""

__version__ = "0.1.0"
