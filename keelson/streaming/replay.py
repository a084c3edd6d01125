"""Late recovery of quarantined messages that another decoder can read.

An ingest quarantines what its decoder rejects.  Some of those messages are
sound under another one, such as quoted names that hold a comma.  They are
upserted into the table as records that arrived last.  Their positions are
then marked beside the quarantine, whose raw bytes stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from keelson.functions.codecs import RECORD_COLUMNS, csv_decode
from keelson.lake.table import LakeTable, path_exists
from keelson.operators.latest import latest_by, text_order
from keelson.sources.topic import ARRIVAL, POSITION
from keelson.streaming.ingest import Decoder, arrival_columns


def _marks(quarantine: str) -> str:
    return f"{quarantine}_replayed"


def waiting_messages(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined messages that weren't replayed yet, each position once."""
    rows = spark.read.parquet(quarantine).select(*ARRIVAL, "value").dropDuplicates(POSITION)
    if path_exists(spark, _marks(quarantine)):
        rows = rows.join(spark.read.parquet(_marks(quarantine)), POSITION, "left_anti")
    return rows


def replay_quarantine(table: LakeTable, quarantine: str, decoder: Decoder = csv_decode) -> LakeTable:
    """Upsert the waiting messages that ``decoder`` can read; returns the table.

    The table gets a column ``replayed``, true for rows that come from here.
    Messages without a key go on waiting.  After a stop between the commit and
    the marks, the next call finds the commit made and only sets the marks.
    """
    spark = table.spark
    if "replayed" not in table.columns:
        table = table.with_column("replayed", BooleanType())
    if not path_exists(spark, quarantine):
        return table
    # Kept before the filter, which Spark would otherwise answer by parsing each message again.
    decoded = decoder(waiting_messages(spark, quarantine)).drop("value").persist()
    readable = decoded.where(~F.col("is_bad") & (F.col(table.key) != ""))
    try:
        many, digest = readable.agg(F.count("*"), F.sum(F.xxhash64(*POSITION).cast("decimal(38,0)"))).first()
        if not many:
            return table
        arrival = ["_ts", "_part", "_off"]
        newest = latest_by(
            arrival_columns(readable), [table.key], [text_order("dt"), *arrival], [*RECORD_COLUMNS, *arrival]
        )
        last = table.snapshot(hidden=True).agg(F.coalesce(F.max("_ts"), F.lit(0))).first()[0]
        late = newest.withColumns({"_ts": F.lit(last + 1), "replayed": F.lit(True)})
        table.upsert(late, f"replay-{many}-{digest}", 0)
        readable.select(*POSITION).write.mode("append").parquet(_marks(quarantine))
    finally:
        decoded.unpersist()
    return table
