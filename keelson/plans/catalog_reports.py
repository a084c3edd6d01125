"""Catalog publication: serving tables there, and what that changes in a listing.

The listing to compare with comes from ``catalog_partitions`` (database,
table, partition name, location).  The desired partitions follow from the
tables' contents; a NULL partition is named ``__HIVE_DEFAULT_PARTITION__``
and each partition is expected at ``<table path>/pt=<name>``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.codecs import RECORD_COLUMNS
from keelson.functions.scalars import epoch_millis
from keelson.lake.catalog import desired_partitions, partition_plan, publish_changed, publish_rows
from keelson.plans.lake_reports import TABLE, stored_state
from keelson.plans.topic_reports import latest_records
from keelson.session import materialized, new_run_dir
from keelson.sources.specs import read_spec
from keelson.sources.tables import load

SYNC_DB = "lake_db"
LAST_PUBLICATION = "2026-03-31 23:00:00"


def _listed(catalog: DataFrame, db: str, table: str) -> DataFrame:
    return catalog.where((F.col("db_name") == db) & (F.col("table_name") == table)).select(
        "partition_value", "location"
    )


def _plan(desired: DataFrame, catalog: DataFrame, db: str, table: str) -> DataFrame:
    plan = partition_plan(desired, _listed(catalog, db, table))
    return plan.select(F.lit(table).alias("table_name"), "partition_value", "action", "location")


def _db_location(root: str, db: str) -> str:
    return f"{root}/warehouse/{db}.db"


def catalog_sync_mor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the merge-on-read table as ``_ro`` and ``_rt``.

    ``_ro`` serves the compacted rows and ``_rt`` the merged snapshot, both as
    partitioned tables of the session catalog.  Returns how the partitions
    differ from those that ``catalog_partitions`` lists.
    """
    spec = read_spec(load(spark, tables_dir, "table_specs"), TABLE)
    db, name = spec.sync_db or SYNC_DB, spec.sync_table or TABLE
    root = new_run_dir(spark, "catalog_sync_mor")
    st = stored_state(spark, tables_dir)
    catalog = load(spark, tables_dir, "catalog_partitions")
    plans = []
    for table, rows in ((f"{name}_ro", st.read_optimized()), (f"{name}_rt", st.snapshot())):
        written = publish_rows(
            spark, rows.select(*RECORD_COLUMNS), db, table, f"{root}/{table}", db_location=_db_location(root, db)
        )
        plans.append(_plan(desired_partitions(written, spec.path), catalog, db, table))
    return plans[0].unionByName(plans[1])


def _newest_text_rows(messages: DataFrame) -> DataFrame:
    """What the main ingest leaves in a table: the newest record per uuid by
    ``dt`` as text, ties to the later arrival, an empty partition as NULL."""
    newest = latest_records(messages, "text")
    rows = newest.select(*[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS])
    return rows.withColumn("pt", F.when(F.col("pt") != "", F.col("pt")))


def catalog_sync_cow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the copy-on-write table's current rows to the session catalog.

    The table's contents are those the main ingest leaves.  Returns how the
    partitions differ from those that ``catalog_partitions`` lists.
    """
    spec = read_spec(load(spark, tables_dir, "table_specs"), "persona_cow")
    db, table = spec.sync_db or SYNC_DB, spec.sync_table or spec.name
    root = new_run_dir(spark, "catalog_sync_cow")
    rows = _newest_text_rows(load(spark, tables_dir, "feed_messages"))
    written = publish_rows(spark, rows, db, table, f"{root}/{table}", db_location=_db_location(root, db))
    return _plan(desired_partitions(written, spec.path), load(spark, tables_dir, "catalog_partitions"), db, table)


def changed_partition_publish(spark: SparkSession, tables_dir: str, last: str = LAST_PUBLICATION) -> DataFrame:
    """Publish the copy-on-write table's rows as of ``last``, then again with all messages.

    ``last`` is a UTC time.  Returns the partitions that the second publication
    changed; the others keep their files.
    """
    spec = read_spec(load(spark, tables_dir, "table_specs"), "persona_cow")
    db, table = spec.sync_db or SYNC_DB, spec.sync_table or spec.name
    root = new_run_dir(spark, "changed_partition_publish")
    messages = load(spark, tables_dir, "feed_messages")
    moment = datetime.datetime.fromisoformat(last).replace(tzinfo=datetime.timezone.utc)
    sent = epoch_millis("timestamp", messages.schema["timestamp"].dataType)
    for part in (messages.where(sent < int(moment.timestamp() * 1000)), messages):
        rows = materialized(_newest_text_rows(part), "newest-rows")
        changes = publish_changed(spark, rows, db, table, f"{root}/{table}", db_location=_db_location(root, db))
    return changes


def catalog_publish_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both tables to the session catalog and read each back by name.

    Returns the rows that SQL users find in ``persona_mor_ro`` (compacted),
    ``persona_mor_rt`` (merged) and ``persona_cow``.
    """
    root = new_run_dir(spark, "catalog_publish_read")
    st = stored_state(spark, tables_dir)
    served = {
        f"{TABLE}_ro": st.read_optimized(),
        f"{TABLE}_rt": st.snapshot(),
        "persona_cow": _newest_text_rows(load(spark, tables_dir, "feed_messages")),
    }
    found = []
    for name, rows in served.items():
        publish_rows(
            spark, rows.select(*RECORD_COLUMNS), SYNC_DB, name, f"{root}/{name}", db_location=_db_location(root, SYNC_DB)
        )
        found.append(spark.table(f"{SYNC_DB}.{name}").select(F.lit(name).alias("table_name"), *RECORD_COLUMNS))
    return found[0].unionByName(found[1]).unionByName(found[2])
