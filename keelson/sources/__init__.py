"""Readers for topics, backfill files, table specs and named Parquet tables."""
