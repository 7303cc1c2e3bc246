"""trendlens: find what is trending in event data with Spark.

The library ingests shopping clickstreams and web access logs, counts events
per key over sliding event-time windows and ranks the top N keys of every
window, in batch, in Spark SQL and in Structured Streaming.

Subpackages:

* ``sources``   -- table and text-file readers, line parsers with quarantine.
* ``functions`` -- column expressions: predicates, integer and time parsing,
  time formatting.
* ``operators`` -- DataFrame -> DataFrame building blocks: sliding-window
  counts, per-window top N, reports, deduplication, lateness, sketches.
* ``plans``     -- the named jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
