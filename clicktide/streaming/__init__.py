"""Structured Streaming jobs: click ingestion, rollups, link counters and metrics.

Every stream writes through ``foreachBatch`` into folders partitioned by
``batch_id`` with dynamic partition overwrite, so a micro-batch replayed after
a failure replaces exactly what its first attempt wrote, and the streaming
checkpoint makes a restarted query resume at the first uncommitted batch.
"""
