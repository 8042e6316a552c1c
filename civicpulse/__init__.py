"""civicpulse: service-request analytics on Apache Spark.

The package turns a city's raw service-request feeds into one typed table of
request rows, computes and stores four count reports over it, answers the
lookups a reporting service needs (ranges, thresholds, exact matches, top-k),
and shapes results into chart-ready series and JSON or CSV exports.  Batch and
Structured Streaming forms share the same definitions.

Layout:

* ``schema``      canonical columns, the feed catalog and the report catalog
* ``functions``   column expressions (parsing raw text, day formats, labels)
* ``sources``     feed readers (Parquet, CSV, streams) and the report store
* ``operators``   reusable DataFrame steps (filters, counts, ordering, top-k)
* ``plans``       the reports, lookups, rankings, checks, sketches and series
* ``streaming``   continuous ingestion and continuously maintained reports
* ``jobs``        one entry point per job, each taking ``(spark, tables_dir)``
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming", "jobs"]
