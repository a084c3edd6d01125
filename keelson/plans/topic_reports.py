"""Jobs over the record topic: decoding, profiles, per-key reductions.

Each public function takes ``(spark, tables_dir)``, reads the topic table
``feed_messages`` (and others where stated) from ``tables_dir`` and returns a
DataFrame.  The DataFrame-level building blocks live next to them so that a
caller can point them at a live stream or another table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.codecs import RECORD_COLUMNS, split_decode
from keelson.functions.scalars import (
    epoch_day_of_millis,
    epoch_millis,
    field_count,
    utc_day,
    utf8_text,
)
from keelson.operators.latest import latest_by, text_order
from keelson.operators.scan import previous_value, prior_max, with_adaptive_blocks
from keelson.sources.backfill import scan_record_lines
from keelson.sources.tables import load
from keelson.sources.topic import ARRIVAL, POSITION, distinct_messages, good_records

# Cut a key's arrivals into one-minute blocks for skew-safe ordered scans.
LATE_BLOCK_MS = 60_000
# Rows a block of one hot key should hold in an ordered scan.
ROWS_PER_BLOCK = 1_000_000
# Offsets per block when scanning a topic partition in offset order.
OFFSET_BLOCK = 1 << 20
# Messages that one task joins with their headers.
JOINED_PER_TASK = 500_000
# Relative standard deviation asked of the distinct-count sketch.
APPROX_RSD = 0.01
# Rank accuracy of the quantile sketch (error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "feed_messages")


# --------------------------------------------------------------------------
# Newest record per key


def latest_records(messages: DataFrame, order: str = "numeric") -> DataFrame:
    """Newest decoded record per uuid.

    ``order='numeric'`` ranks by ``dt`` as a number, ``'text'`` by its decimal
    text, ``'arrival'`` by arrival alone; ties always go to the later arrival
    ``(timestamp, partition, offset)``.
    """
    good = good_records(messages, distinct=False)
    lead = {"numeric": [F.col("dt")], "text": [text_order("dt")], "arrival": []}[order]
    return latest_by(good, ["uuid"], [*lead, *ARRIVAL], RECORD_COLUMNS).select(*RECORD_COLUMNS)


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record per uuid by numeric event time, ties to the later arrival."""
    return latest_records(_messages(spark, tables_dir), "numeric")


def latest_by_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record per uuid with ``dt`` compared as text ('999' beats '1000')."""
    return latest_records(_messages(spark, tables_dir), "text")


def latest_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last arrival per uuid, as a table without an ordering field keeps."""
    return latest_records(_messages(spark, tables_dir), "arrival")


def late_records(
    messages: DataFrame, block_ms: int = LATE_BLOCK_MS, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Records that arrive after a newer record of the same key.

    ``newer_dt`` is the greatest ``dt`` among the key's earlier arrivals.  The
    running maximum is computed per block of arrival time (one minute, or
    narrower for keys that send a large share of all records) and carried
    across blocks, so a hot key is spread over many tasks.
    """
    good = good_records(messages)
    ms = epoch_millis("timestamp", good.schema["timestamp"].dataType)
    # Per-key counts for the block widths skip the de-duplication, and the
    # total is the topic's row count, read from file footers.
    blocked = with_adaptive_blocks(
        good,
        "uuid",
        ms,
        block_ms,
        rows_per_block,
        sample=good_records(messages, distinct=False),
        total=messages.count(),
    )
    scanned = prior_max(
        blocked, ["uuid"], ARRIVAL, "dt", F.col("__block"), out="newer_dt"
    )
    return scanned.where(F.col("newer_dt") > F.col("dt")).select(
        "partition", "offset", "uuid", "dt", "newer_dt"
    )


def late_update_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records that an upsert must not let replace a newer one."""
    return late_records(_messages(spark, tables_dir))


def bootstrap_latest(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Newest record per uuid over backfill files followed by the topic.

    Every file record arrives before every topic record; files in
    ``(path, line_no)`` order, the topic in ``(timestamp, partition, offset)``
    order.  A NULL ``dt`` ranks lowest.
    """
    files = scan_record_lines(lines).where(~F.col("is_bad") & F.col("uuid").isNotNull())
    files = files.select(
        *RECORD_COLUMNS,
        F.lit(0).alias("__src"),
        F.col("path").alias("__path"),
        F.col("line_no").cast("bigint").alias("__line"),
        F.lit(None).cast("timestamp_ntz").alias("__ts"),
        F.lit(None).cast("int").alias("__part"),
        F.lit(None).cast("bigint").alias("__off"),
    )
    topic = good_records(messages, distinct=False).select(
        *RECORD_COLUMNS,
        F.lit(1).alias("__src"),
        F.lit(None).cast("string").alias("__path"),
        F.lit(None).cast("bigint").alias("__line"),
        F.col("timestamp").alias("__ts"),
        F.col("partition").alias("__part"),
        F.col("offset").alias("__off"),
    )
    order = ["dt", "__src", "__path", "__line", "__ts", "__part", "__off"]
    winners = latest_by(files.unionByName(topic), ["uuid"], order, [*RECORD_COLUMNS, "__src"])
    return winners.select(
        *RECORD_COLUMNS,
        F.when(F.col("__src") == 0, "file").otherwise("topic").alias("source"),
    )


def backfill_then_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key table bootstrapped from backfill files, then the topic."""
    return bootstrap_latest(
        load(spark, tables_dir, "backfill_lines"), _messages(spark, tables_dir)
    )


# --------------------------------------------------------------------------
# Profiles of the topic


def field_counts(messages: DataFrame) -> DataFrame:
    """Messages per number of comma-separated fields (UTF-8 values only)."""
    text = utf8_text(F.col("value"))
    staged = messages.select(*POSITION, field_count(text).alias("fields")).where(
        F.col("fields").isNotNull()
    )
    return distinct_messages(staged).groupBy(F.col("fields").cast("int").alias("fields")).agg(
        F.count("*").alias("messages")
    )


def field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many fields producers send, to spot widened or short records."""
    return field_counts(_messages(spark, tables_dir))


def label_audit(messages: DataFrame) -> DataFrame:
    """Per day label of good records: count, real-date check, disagreeing times."""
    good = good_records(messages)
    pt = F.col("pt")
    shaped = pt.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    as_date = F.call_function("try_to_date", pt, F.lit("yyyy-MM-dd"))
    valid = shaped & as_date.isNotNull()
    same_day = valid & (epoch_day_of_millis(F.col("dt")) == F.unix_date(as_date))
    return good.groupBy("pt").agg(
        F.count("*").alias("records"),
        F.sum(F.when(same_day, 0).otherwise(1)).cast("bigint").alias("other_day"),
    ).select(
        "pt",
        "records",
        F.coalesce(valid, F.lit(False)).alias("valid_date"),
        "other_day",
    )


def partition_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which day labels are real dates and how many disagree with the record time."""
    return label_audit(_messages(spark, tables_dir))


def key_counts_top(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most good records, with their share of all."""
    counts = good_records(messages).select("uuid").groupBy("uuid").agg(
        F.count("*").alias("records")
    )
    # The total is summed from the per-key counts, so the scalar subquery
    # reuses their exchange instead of decoding the topic a second time.
    total = counts.agg(F.sum("records")).scalar()
    top = counts.orderBy(F.col("records").desc(), F.col("uuid").asc()).limit(n)
    # At most n rows remain, so ranking them in one window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("uuid").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "uuid",
        "records",
        (F.col("records") / total).cast("double").alias("share"),
    )


def hot_keys_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 keys with the most topic records, to size writers and spot skew."""
    return key_counts_top(_messages(spark, tables_dir), 20)


def lateness(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per topic partition: records and approximate 50/90/99th lateness (ms)."""
    good = good_records(messages)
    broker_ms = epoch_millis("timestamp", good.schema["timestamp"].dataType)
    late = broker_ms.cast("double") - F.col("dt").cast("double")
    q = F.percentile_approx(late, [0.5, 0.9, 0.99], accuracy)
    return good.groupBy("partition").agg(F.count("*").alias("records"), q.alias("__q")).select(
        "partition",
        "records",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
        F.col("__q")[2].cast("double").alias("p99"),
    )


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records arrive per topic partition (broker time minus event time)."""
    return lateness(_messages(spark, tables_dir))


def partition_health(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: offset span, gaps, redeliveries, time regressions, tombstones.

    The previous offset's timestamp comes from a blocked scan in offset order,
    so a partition is never held by one task.
    """
    raw = messages.groupBy("partition").agg(F.count("*").alias("__rows"))
    distinct = distinct_messages(
        messages.select(*POSITION, "timestamp", F.col("value").isNull().alias("__tomb"))
    )
    scanned = previous_value(distinct, ["partition"], "offset", "timestamp", block, "__prev")
    stats = scanned.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("*").alias("messages"),
        F.sum((F.col("timestamp") < F.col("__prev")).cast("int")).cast("bigint").alias("time_regressions"),
        F.sum(F.col("__tomb").cast("int")).cast("bigint").alias("tombstones"),
    )
    return stats.join(raw, "partition").select(
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("__rows") - F.col("messages")).alias("repeated_rows"),
        F.coalesce("time_regressions", F.lit(0).cast("bigint")).alias("time_regressions"),
        "tombstones",
    )


def topic_partition_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset gaps, verbatim redeliveries and backwards broker times per partition."""
    return partition_health(_messages(spark, tables_dir))


def resends(messages: DataFrame) -> DataFrame:
    """Identical message bytes stored at two or more positions."""
    distinct = distinct_messages(
        messages.select(*POSITION, "timestamp", "value").where(
            F.col("value").isNotNull() & (F.length("value") > 0)
        )
    )
    grouped = distinct.groupBy("value").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ARRIVAL)).alias("__first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "value",
        "copies",
        F.col("__first.partition").alias("first_partition"),
        F.col("__first.offset").alias("first_offset"),
    )


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer resends: identical bytes at more than one offset."""
    return resends(_messages(spark, tables_dir))


def decode_errors(messages: DataFrame) -> DataFrame:
    """Messages and undecodable messages per topic partition and UTC day."""
    day = utc_day(F.col("timestamp"), messages.schema["timestamp"].dataType)
    decoded = split_decode(messages).select(*POSITION, day.alias("day"), "is_bad")
    return distinct_messages(decoded).groupBy("partition", "day").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("is_bad").cast("int")).cast("bigint").alias("bad"),
    )


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer quality: decode failures per partition and day."""
    return decode_errors(_messages(spark, tables_dir))


def label_activity(messages: DataFrame) -> DataFrame:
    """Records and distinct keys per day label."""
    good = good_records(messages).select("pt", "uuid")
    return good.groupBy("pt").agg(
        F.count("*").alias("records"), F.countDistinct("uuid").alias("keys")
    )


def partition_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and keys per day label, to size partitions before writing."""
    return label_activity(_messages(spark, tables_dir))


def approx_label_keys(messages: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct keys per day label in one pass, no de-duplication.

    The sketch is insensitive to repeated values, so redeliveries need no
    shuffle; the estimate's relative standard deviation is ``rsd``.
    """
    good = good_records(messages, distinct=False)
    return good.groupBy("pt").agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("approx_keys")
    )


def approx_keys_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap distinct-key estimate per day label, within a few percent."""
    return approx_label_keys(_messages(spark, tables_dir))


def last_header(headers: Column, key: str) -> Column:
    """Text of the last header named ``key``; NULL if there is none or it isn't UTF-8."""
    named = F.filter(headers, lambda h: h["key"] == key)
    return utf8_text(F.get(named, F.size(named) - 1)["value"])


def producer_formats(messages: DataFrame, headers: DataFrame) -> DataFrame:
    """Messages and undecodable ones per producer, schema version and number of fields.

    The number of tasks follows from that of the messages, as positions take far
    less room when shuffled than when sorted.  Redeliveries are dropped after the
    join, which leaves the rows in the order that this needs.
    """
    tasks = messages.count() // JOINED_PER_TASK + 1
    day = utc_day(F.col("timestamp"), messages.schema["timestamp"].dataType)
    decoded = split_decode(messages.select(*POSITION, "timestamp", "value"))
    fields = field_count(utf8_text(F.col("value"))).cast("int")
    sent = decoded.select(*POSITION, day.alias("day"), fields.alias("fields"), "is_bad")
    named = headers.select(*POSITION, *[last_header(F.col("headers"), k).alias(k) for k in ("producer", "schema_version")])
    both = sent.repartition(tasks, *POSITION).join(named, POSITION, "left").dropDuplicates(POSITION)
    return both.groupBy("producer", "schema_version", "fields").agg(
        F.count("*").alias("messages"), F.count_if("is_bad").alias("bad"), F.min("day").alias("first_day")
    )


def producer_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which producers send widened, short or undecodable records, and since when."""
    return producer_formats(_messages(spark, tables_dir), load(spark, tables_dir, "feed_headers"))


def error_reasons(messages: DataFrame) -> DataFrame:
    """Undecodable messages per topic partition and reason, with their offset span."""
    decoded = split_decode(messages.select(*POSITION, "value")).where(F.col("is_bad"))
    return distinct_messages(decoded.select(*POSITION, "error")).groupBy("partition", "error").agg(
        F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def decode_error_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why messages fail to decode, per topic partition: the quarantine's breakdown."""
    return error_reasons(_messages(spark, tables_dir))
