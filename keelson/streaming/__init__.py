"""Structured Streaming jobs: topic ingest into keyed tables, table followers
and console printing."""
