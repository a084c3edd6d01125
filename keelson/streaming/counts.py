"""Counts of a table's current rows, kept current while the table is upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.lake.table import LakeTable, newest_folder


class LiveCounts:
    """Rows of a copy-on-write table per partition and further columns.

    Each refresh counts only partitions that the table rewrote since the last
    one and takes the other counts over.  It writes a new copy of the counts,
    named after the commit it holds for, so readers see whole batches and a
    refresh that failed is simply repeated.
    """

    def __init__(self, table: LakeTable, folder: str, by: list[str], name: str = "persons"):
        self.table = table
        self.folder = folder
        self.columns = [table.part, *by]
        self.name = name

    def read(self) -> DataFrame:
        spark, newest = self.table.spark, newest_folder(self.table.spark, self.folder)
        if newest:
            return spark.read.parquet(f"{self.folder}/{newest}")
        return self.table.snapshot().limit(0).groupBy(*self.columns).agg(F.count("*").alias(self.name))

    def refresh(self) -> None:
        done, last = newest_folder(self.table.spark, self.folder), self.table.last_commit()
        if last == done:
            return
        touched = self.table.rewritten_since(done)
        stale = self.table._partition_filter(touched)
        anew = self.table.snapshot().where(stale).groupBy(*self.columns).agg(F.count("*").alias(self.name))
        kept = self.read().where(~F.coalesce(stale, F.lit(False)))
        kept.unionByName(anew).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{last}")
