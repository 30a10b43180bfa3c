"""genmix: hourly electricity generation analytics on Apache Spark.

The library turns landed XML generation reports into a typed hourly fact
table, checks its quality, publishes it as Parquet snapshots and answers
generation-mix questions on it (shares, low-carbon output, daily and hourly
series, peaks, revisions), in batch or as new files arrive.

Every operator takes and returns Spark DataFrames and is built from Spark's
own DataFrame, SQL, window and Structured Streaming operators, so the work
is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
