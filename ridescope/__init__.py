"""ridescope: rider analytics and churn modelling for ride-hailing data on Apache Spark.

The package is organised the way a Spark job reads:

* ``sources``    typed readers for the six ride tables and the ingest job that lands them;
* ``functions``  reusable column expressions (elapsed days, UTC text times, city cleaning, digamma);
* ``operators``  DataFrame -> DataFrame building blocks (dedup, features, profiling, joins, models);
* ``plans``      named jobs that read a data folder and return one result DataFrame each;
* ``streaming``  Structured Streaming jobs for trips and sessions as they land.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
