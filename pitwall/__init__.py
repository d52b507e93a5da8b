"""pitwall: race-history analytics on Spark.

The library turns raw motor-racing archives (races, results, drivers, pit
stops, lap times and team results) into labelled entries, point-in-time
features, reports and trained classifiers. Every job is a Spark DataFrame
plan, so the same code runs on a laptop session and on a large cluster.

Layout:

* ``sources``   declared table schemas, strict loading and stored tables
* ``functions`` Column-level helpers (text cleaning, date parsing, buckets)
* ``operators`` generic DataFrame operators (running sums, splits,
  encoders, metrics, validation, model fitting)
* ``plans``     the racing jobs built from those operators
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
