"""Structured Streaming versions of the crawl and ingestion stages.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off: file sinks commit each micro-batch exactly once,
and the upserting sinks apply merges that give the same table when a batch is
replayed.
"""
