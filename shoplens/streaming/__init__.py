"""Structured Streaming jobs: ingest of export files and live counters over events.

Sinks are written per micro-batch into Parquet folders partitioned by ``batch_id``
with dynamic partition overwrite: a batch replayed after a restart replaces its own
earlier output, so with the query checkpoint every batch lands exactly once.
"""
