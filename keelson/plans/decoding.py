"""Decode jobs: topic messages and backfill lines to typed records.

``split_decode`` and ``csv_decode`` write their result through a real sink,
with undecodable messages quarantined beside it, and return what they read
back.  The other jobs are pure queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from keelson.functions.codecs import RECORD_COLUMNS, csv_decode as csv_decode_frame
from keelson.functions.codecs import split_decode as split_decode_frame
from keelson.lake.quarantine import read_decoded, write_decoded
from keelson.session import new_run_dir
from keelson.sources.backfill import scan_record_lines
from keelson.sources.tables import load
from keelson.sources.topic import POSITION, distinct_messages, good_records

DECODED_COLUMNS = [*POSITION, *RECORD_COLUMNS, "is_bad", "error"]
DECODED_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("uuid", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("dt", LongType()),
        StructField("pt", StringType()),
        StructField("error", StringType()),
        StructField("value", BinaryType()),
        StructField("is_bad", BooleanType()),
    ]
)


def _decode_job(spark: SparkSession, tables_dir: str, job: str, decoder) -> DataFrame:
    messages = load(spark, tables_dir, "feed_messages").select(*POSITION, "value")
    # Raw bytes are kept for the quarantine only, so good rows drop them
    # before the de-duplication shuffle.
    decoded = decoder(messages).withColumn("value", F.when(F.col("is_bad"), F.col("value")))
    decoded = distinct_messages(decoded)
    run = new_run_dir(spark, job)
    write_decoded(decoded.select(*POSITION, *RECORD_COLUMNS, "error", "value", "is_bad"), run)
    return read_decoded(spark, run, DECODED_SCHEMA, DECODED_COLUMNS)


def split_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic message decoded by the strict splitter.

    Bad messages are flagged and quarantined with their raw bytes.
    """
    return _decode_job(spark, tables_dir, "split_decode", split_decode_frame)


def csv_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic message parsed as a headerless CSV record.

    Bad messages are flagged and quarantined with their raw bytes.
    """
    return _decode_job(spark, tables_dir, "csv_decode", csv_decode_frame)


def csv_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill files as typed rows under the declared schema."""
    scanned = scan_record_lines(load(spark, tables_dir, "backfill_lines"))
    return scanned.select("path", "line_no", *RECORD_COLUMNS, "is_bad")


def bind_by_position(
    records: DataFrame,
    target: list[str],
    source: list[str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Bind source fields to ``target`` names by position, as text.

    The first ``len(target)`` source fields fill the target columns in order;
    the rest are dropped.  Numbers become their decimal text.  ``keep``
    columns pass through unchanged in front.
    """
    source = source or RECORD_COLUMNS
    return records.select(
        *keep, *[F.col(s).cast("string").alias(t) for s, t in zip(source, target)]
    )


def positional_bind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records bound by position to the three-column ``uuid, dt, pt`` target."""
    good = good_records(load(spark, tables_dir, "feed_messages"))
    return bind_by_position(good, ["uuid", "dt", "pt"], keep=tuple(POSITION))
