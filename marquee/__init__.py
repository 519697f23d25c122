"""marquee: batch analytics over film, ratings, weather, listing and box-office data on Spark.

The package is organised by layer:

* ``marquee.sources``   -- readers and writers for text lines, delimited files and tables.
* ``marquee.functions`` -- column expressions (lenient number parsing, field splitting,
  fixed-width extraction, guarded statistics) that stay inside Spark's JVM codegen.
* ``marquee.operators`` -- generic DataFrame operators: cleaning, joins, aggregates,
  ranking, profiling, features and models.
* ``marquee.plans``     -- the end-to-end jobs that compose operators over the data
  set's tables (title catalog, ratings-site catalog, merges, analyses).
* ``marquee.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
