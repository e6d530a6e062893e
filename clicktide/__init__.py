"""clicktide: link-click analytics on Apache Spark.

Raw click requests become an enriched, deduplicated click log; the log is
rolled up per link and hour and per owner and day, and feeds dashboards,
profiles, paged histories, retention, repair and account upkeep jobs.

Layout:
  sources/    typed table reads and partition-aware writes
  functions/  column expressions (client IP, device, browser, keys, slugs, ...)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named jobs over a table folder: ``job(spark, root) -> DataFrame``
  streaming/  Structured Streaming versions of ingestion, rollups and metrics
"""
