"""The table store: keyed, partitioned Parquet tables with a commit timeline,
copy-on-write and merge-on-read upserts, compaction, retention, catalog
publication and quarantine of undecodable input."""
