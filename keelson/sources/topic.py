"""Topic sources and sinks.

A topic is read with Kafka's record columns ``topic, partition, offset,
timestamp, timestampType, key, value``.  The same columns come from Spark's
``kafka`` source or, offline, from Parquet files holding those columns, so
everything downstream is independent of where the messages come from.

Arrival order of a message is ``(timestamp, partition, offset)``; a message
delivered twice verbatim has the same ``(partition, offset)`` and counts once.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keelson.functions.codecs import RECORD_COLUMNS, encode_line, split_decode, split_decode_good

MESSAGE_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, "
    "timestampType INT, key BINARY, value BINARY"
)
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestampType", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)
POSITION = ["partition", "offset"]
ARRIVAL = ["timestamp", "partition", "offset"]
# Most that one micro-batch takes from a backlog.
MOST_OFFSETS = 500_000_000
MOST_BYTES = 64 << 30


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a file-backed topic (Parquet with the message columns)."""
    return spark.read.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Batch read of a Kafka topic from the earliest to the latest offset.

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    schema: StructType = MESSAGE_SCHEMA,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic from its earliest position.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...)
    this is Spark's Kafka source starting at ``earliest``; the consumed
    position lives in the query's checkpoint, so a restart resumes where the
    last committed batch ended.  Otherwise ``path`` is a folder (or one file)
    of Parquet message files, read as a file stream.  A backlog is cut into
    batches of ``MOST_OFFSETS`` messages or ``MOST_BYTES``, unless the options
    or ``max_files_per_trigger`` say otherwise.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in {"maxOffsetsPerTrigger": str(MOST_OFFSETS), **kafka_options}.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("topic_stream needs a path or kafka_options")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MOST_BYTES)
    if not _is_dir(spark, path):
        # A single file: stream its folder, restricted to that file name.
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop verbatim redeliveries: one row per ``(partition, offset)``.

    Rows with text are first brought together by position.  Spark would
    otherwise sort them in each reading task as well, which takes memory for the
    whole of its input and finds hardly any copies.  The offset comes first, as
    it tells most rows apart, which makes the sort quicker.
    """
    if any(isinstance(f.dataType, (StringType, BinaryType)) for f in messages.schema.fields):
        messages = messages.repartition(*POSITION)
    return messages.dropDuplicates(POSITION[::-1])


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message decoded by the strict splitter, bad ones flagged."""
    return distinct_messages(split_decode(messages))


def good_records(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Decoded records of decodable messages with their arrival columns.

    With ``distinct`` a verbatim redelivery counts once.  Decoding happens
    before the de-duplication so that only the decoded columns a caller keeps
    are shuffled.  Callers that reduce to a maximum per key may pass
    ``distinct=False``: copies share their whole row, so they cannot change a
    maximum, and the de-duplication shuffle is saved.
    """
    decoded = split_decode_good(messages.select(*ARRIVAL, "value"))
    decoded = distinct_messages(decoded) if distinct else decoded
    return decoded.select(*ARRIVAL, *RECORD_COLUMNS)


def arrival_key() -> list[Column]:
    """Columns ordering messages by arrival."""
    return [F.col(c) for c in ARRIVAL]


def to_messages(records: DataFrame, topic: str, cols=RECORD_COLUMNS) -> DataFrame:
    """Records as keyless topic messages whose value is the encoded line."""
    return records.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_line(cols).cast("binary").alias("value"),
    )


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str, cols=RECORD_COLUMNS) -> None:
    """Publish records as keyless comma-separated messages to a Kafka topic."""
    (
        to_messages(records, topic, cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def append_to_file_topic(records: DataFrame, path: str, topic: str, cols=RECORD_COLUMNS) -> None:
    """Append records to a file-backed topic as keyless comma-separated messages.

    Each Spark partition of ``records`` becomes one topic partition; offsets
    continue after that partition's current end, numbered within the task by
    ``monotonically_increasing_id`` (whose low 33 bits count rows inside the
    partition).  The per-partition ends are one small aggregate (a row per
    topic partition).  Each append is a new set of files, which a file-stream
    reader picks up as new input.
    """
    spark = records.sparkSession
    ends: dict[int, int] = {}
    try:
        existing = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
        ends = {
            r["partition"]: r["next"]
            for r in existing.groupBy("partition")
            .agg((F.max("offset") + 1).alias("next"))
            .collect()
        }
    except AnalysisException:
        ends = {}  # a missing topic starts at offset 0
    msgs = to_messages(records, topic, cols).withColumn("partition", F.spark_partition_id())
    if ends:
        base_map = F.create_map(*[F.lit(x) for kv in ends.items() for x in kv])
        base = F.coalesce(F.element_at(base_map, F.col("partition")), F.lit(0).cast("bigint"))
    else:
        base = F.lit(0).cast("bigint")
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out = msgs.select(
        "topic",
        "partition",
        (base + row_in_task).alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "key",
        "value",
    )
    out.write.mode("append").parquet(path)
