"""Catalog entries of other owners survive a publication under their name."""

import pytest

from keelson.lake.catalog import drop_published, ensure_partitioned_table
from keelson.session import new_run_dir


def test_foreign_table_survives(spark):
    root = new_run_dir(spark, "ownership")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS owners LOCATION '{root}/owners.db'")
    spark.sql("CREATE TABLE owners.theirs USING parquet AS SELECT 1 AS a, 'x' AS pt")
    with pytest.raises(ValueError):
        ensure_partitioned_table(spark, "owners", "theirs", "a INT, pt STRING", "pt", f"{root}/ours")
    with pytest.raises(ValueError):
        drop_published(spark, "owners.theirs")
    assert spark.table("owners.theirs").count() == 1
    ensure_partitioned_table(spark, "owners", "ours", "a INT, pt STRING", "pt", f"{root}/ours")
    drop_published(spark, "owners.ours")
    assert not spark.catalog.tableExists("owners.ours")
