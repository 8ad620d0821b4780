"""hirelens: job-posting market analytics on Apache Spark.

The package turns paged search results for job postings into an archive of
JSON lines, loads that archive idempotently into a posting catalog and a daily
sighting history, groups postings that advertise one real job in many places,
tags skills from a dictionary and computes demand, trend, search and
data-quality reports. Every transformation is a function from DataFrames to a
DataFrame so that Catalyst plans whole pipelines at once.

Layout:

* ``functions`` - column expressions (hash ids, text fingerprints, rounding)
  and explicit schemas.
* ``sources`` - table access, the JSON-lines archive, search pages and the
  skill dictionary.
* ``operators`` - staging, grouping, skill tagging, facts, marts, reports,
  data-quality checks and the idempotent loader.
* ``plans`` - whole jobs: model builds, publishing, daily cycles, and one
  entry function per named query taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the loader and of the
  page unpacker, and a running count of sightings.
"""

__version__ = "0.1.0"
