"""The catalog serves the rows of the tables published to it."""

from conftest import collect

from keelson.functions.codecs import RECORD_COLUMNS
from keelson.plans import catalog_reports, lake_reports, topic_reports


def test_merge_on_read_table_is_served_twice(spark, tables):
    for _ in range(2):  # the second publication finds the tables and their partitions
        catalog_reports.catalog_sync_mor(spark, tables)
        for table, read in (("ro", lake_reports.read_optimized_read), ("rt", lake_reports.mor_snapshot_read)):
            want = collect(read(spark, tables), RECORD_COLUMNS)
            assert want and collect(spark.table(f"lake_db.persona_mor_{table}"), RECORD_COLUMNS) == want


def test_copy_on_write_table_is_served(spark, tables):
    catalog_reports.catalog_sync_cow(spark, tables)
    want = collect(topic_reports.latest_by_text_order(spark, tables).select("uuid"))
    assert want and collect(spark.table("lake_db.persona_cow").select("uuid")) == want
