"""keelson: keyed, partitioned tables fed from delimited record streams, on Spark.

The package turns a topic of comma-separated person records into tables that
keep the newest record per key (copy-on-write or merge-on-read over Parquet),
maintains those tables (compaction, retention, catalog publication) and serves
snapshot, incremental, time-travel and streaming reads of them. Everything is
expressed with DataFrames, Spark SQL and Structured Streaming.

Sub-packages:

* ``functions`` - column expressions: strict decoders, encoders, generators.
* ``sources``   - readers for topics, backfill files, table specs and stored
                  table state.
* ``operators`` - DataFrame operators: newest-per-key, skew-safe ordered scans,
                  commit-timeline logic and table reads.
* ``lake``      - the table store: upserts, compaction, retention, catalog sync.
* ``streaming`` - Structured Streaming ingest jobs and table followers.
* ``plans``     - ready-made jobs of ``(spark, tables_dir)`` returning DataFrames.
"""

__version__ = "0.1.0"
