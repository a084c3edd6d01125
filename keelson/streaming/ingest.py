"""Structured Streaming ingest: topic -> decode -> one or more keyed tables.

One streaming query reads the topic and hands every micro-batch to
:class:`IngestSink` through ``foreachBatch``.  Per batch the sink

1. decodes the messages once, drops verbatim redeliveries inside the batch
   (copies across batches are harmless: the per-key merge is idempotent),
2. caches the records, with the raw bytes of undecodable messages only,
3. writes undecodable messages, with their position and raw bytes, to the
   quarantine (one folder per stream and batch, overwritten on replay),
4. optionally prints every decoded record from the tasks that hold it,
5. upserts each target table with its own projection, finding the newest row
   per key once for targets that store the same; each target skips a
   batch it already committed, so a replayed batch after a restart changes
   nothing, and a failure between two targets is repaired by the replay,
6. publishes each target to the catalog,
7. with ``together``, records which commits of the targets belong together, so
   that readers of :func:`read_together` find a batch in all of them or none, and
8. records the consumed positions of the consumer group.

The source position lives in the query's checkpoint, so the stream resumes
after the last committed batch with neither loss nor duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, TimestampNTZType

from keelson.functions.codecs import RECORD_COLUMNS
from keelson.lake.catalog import CatalogSync
from keelson.lake.table import LakeTable, newest_folder
from keelson.streaming.console import print_rows
from keelson.sources.topic import POSITION, distinct_messages

Decoder = Callable[[DataFrame], DataFrame]


@dataclass
class Target:
    """One table fed by the stream: its projection and catalog publication.

    ``optional`` is a column that the table gets, for good, once a record
    brings a value for it.
    """

    table: LakeTable
    conform: Callable[[DataFrame], DataFrame]
    catalog: CatalogSync | None = None
    optional: StructField | None = None

    @property
    def form(self) -> tuple:
        """Targets of one form store the same rows of a batch."""
        return id(self.conform), self.table.rule, self.table._row_schema().json()

    def widen_for(self, rows: DataFrame) -> None:
        """Add the optional column if the table lacks it and ``rows`` need it."""
        added = self.optional
        if added is None or added.name in self.table.columns:
            return
        if rows.where(F.col(added.name).isNotNull()).limit(1).count():
            self.table = self.table.with_column(added.name, added.dataType)
            if self.catalog is not None:
                self.catalog.table = self.table


def checkpoint_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The streaming query's id, as stored in its checkpoint.

    It stays the same across restarts from the checkpoint and changes with a
    new checkpoint, whose batch numbers start again at 0.
    """
    line = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return json.loads(line)["id"]


def _micros(df: DataFrame) -> Column:
    """Arrival as microseconds since 1970, which clock changes can't reorder."""
    if isinstance(df.schema["timestamp"].dataType, TimestampNTZType):
        return F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', timestamp)")
    return F.unix_micros("timestamp")


def arrival_columns(df: DataFrame) -> DataFrame:
    """Hidden arrival columns stored with each row: time, partition, offset."""
    return df.withColumn("_ts", _micros(df)).withColumn(
        "_part", F.col("partition")
    ).withColumn("_off", F.col("offset"))


def as_text_record(columns: Sequence[str] = ("uuid", "name", "age", "dt", "pt")) -> Callable[[DataFrame], DataFrame]:
    """Projection to text columns (numbers as their decimal text) plus arrival."""

    def conform(good: DataFrame) -> DataFrame:
        staged = arrival_columns(good)
        return staged.select(
            *[F.col(c).cast("string").alias(c) for c in columns], "_ts", "_part", "_off"
        )

    return conform


def as_typed_record(columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Projection keeping decoded types, plus arrival."""

    def conform(good: DataFrame) -> DataFrame:
        return arrival_columns(good).select(*columns, "_ts", "_part", "_off")

    return conform


def as_query(query: str) -> Callable[[DataFrame], DataFrame]:
    """The rows that a SQL query makes of each batch of decoded records.

    The query reads ``{records}``: the decoded columns, the message's position
    and the arrival columns ``_ts, _part, _off``.  It returns the target's
    columns and the arrival columns, which order rows of equal time, e.g.
    ``SELECT uuid AS id, age, _ts, _part, _off FROM {records} WHERE age > 17``.
    """

    def conform(good: DataFrame) -> DataFrame:
        return good.sparkSession.sql(query, records=arrival_columns(good))

    return conform


def as_select(query: str) -> Callable[[DataFrame], DataFrame]:
    """The rows that a caller's own ``SELECT`` over the view ``source`` makes.

    ``source`` has the record columns and ``arrival``, the record's place in
    the order of arrival.  The ``SELECT`` may rename, convert and filter, and
    returns ``arrival`` too, which decides between rows of equal time.
    """

    def conform(good: DataFrame) -> DataFrame:
        arrival = F.struct("_ts", "_part", "_off").alias("arrival")
        # Each batch has a session of its own, so the view doesn't meet a caller's.
        arrival_columns(good).select(*RECORD_COLUMNS, arrival).createOrReplaceTempView("source")
        rows = good.sparkSession.sql(query)
        if "arrival" not in rows.columns:
            raise ValueError("the SELECT must return arrival, or rows of equal time have no order")
        return rows.select("*", "arrival.*")

    return conform


def record_together(tables: Sequence[LakeTable], folder: str) -> None:
    """Note the commits at which ``tables`` hold the same batches.

    Records are numbered by the first table's commits, which always rise.
    """
    commits = [(t.name, t.last_commit()) for t in tables]
    record = tables[0].spark.createDataFrame(commits, "table_name string, commit_id long")
    record.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{commits[0][1]}")


def read_together(tables: Sequence[LakeTable], folder: str) -> list[DataFrame]:
    """Snapshots of ``tables`` that hold the same batches.

    A table may be one batch ahead while the others are written or after a
    stop; it is then read as it stood before, which needs one retained version.
    """
    newest = newest_folder(tables[0].spark, folder)
    if not newest:
        return [t.snapshot().limit(0) for t in tables]
    commits = {r["table_name"]: r["commit_id"] for r in tables[0].spark.read.parquet(f"{folder}/{newest}").collect()}
    return [t.snapshot(upto=commits[t.name]) for t in tables]


@dataclass
class IngestSink:
    """The ``foreachBatch`` function of an ingest stream.

    With ``check_keys``, records whose row has a NULL key are quarantined
    instead of failing the commit.
    """

    decoder: Decoder
    targets: list[Target]
    checkpoint: str
    quarantine: str | None = None
    print_records: Sequence[str] | None = None
    positions: str | None = None
    group_id: str | None = None
    check_keys: bool = False
    together: str | None = None
    _stream_id: str | None = field(default=None, repr=False)

    def stream_id(self, spark: SparkSession) -> str:
        if self._stream_id is None:
            self._stream_id = checkpoint_stream_id(spark, self.checkpoint)
        return self._stream_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sid = self.stream_id(spark)
        decoded = self.decoder(batch)
        if not self.check_keys:  # which may still quarantine a decoded record
            decoded = decoded.withColumn("value", F.when(F.col("is_bad"), F.col("value")))
        decoded = distinct_messages(decoded).persist()
        newest: dict[tuple, DataFrame] = {}
        try:
            if self.quarantine:
                bad = decoded.where(F.col("is_bad")).select(
                    *POSITION, "timestamp", "value", "error"
                )
                bad.write.mode("overwrite").parquet(self._quarantined(sid, batch_id))
            good = decoded.where(~F.col("is_bad"))
            if self.print_records:
                print_rows(good.select(*self.print_records))
            for target in self.targets:
                rows = target.conform(good)
                if self.check_keys:
                    rows = self._with_keys(rows, target.table.key, good, self._quarantined(sid, batch_id))
                target.widen_for(rows)
                form = target.form
                shared = [t.form for t in self.targets].count(form) > 1
                if shared:
                    if form not in newest:
                        newest[form] = target.table.newest(rows).persist()
                    rows = newest[form]
                target.table.upsert(rows, sid, batch_id, merged=shared)
                # Also after a replayed batch: a stop may have come between its commit and this.
                if target.catalog is not None:
                    target.catalog.sync()
            if self.together:
                record_together([t.table for t in self.targets], self.together)
            if self.positions:
                self._commit_positions(decoded, f"{sid}-{batch_id}")
        finally:
            for kept in (decoded, *newest.values()):
                kept.unpersist()

    def _quarantined(self, sid: str, batch_id: int) -> str:
        return f"{self.quarantine}/stream={sid}/batch={batch_id}"

    def _with_keys(self, rows: DataFrame, key: str, good: DataFrame, folder: str) -> DataFrame:
        """Rows with a key; the messages of the others join the batch's quarantine.

        A replayed batch writes that folder anew first, so they stand there once.
        """
        keyless = rows.where(F.col(key).isNull()).select(F.col("_part").alias("partition"), F.col("_off").alias("offset"))
        messages = good.join(keyless, POSITION, "left_semi")
        messages = messages.select(*POSITION, "timestamp", "value", F.lit(f"NULL {key}").alias("error"))
        messages.write.mode("append").parquet(folder)
        return rows.where(F.col(key).isNotNull())

    def _commit_positions(self, batch: DataFrame, batch_id: str) -> None:
        """Record the next offset to read per topic partition for the group."""
        positions = batch.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("offset")
        ).select(
            F.lit(self.group_id).alias("group_id"),
            "topic",
            "partition",
            "offset",
            F.localtimestamp().alias("committed_at"),
            F.lit(f"batch-{batch_id}").alias("metadata"),
        )
        positions.write.mode("overwrite").parquet(f"{self.positions}/batch={batch_id}")


def start_ingest(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    interval: str | None = "60 seconds",
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest query: a checkpointed ``foreachBatch`` stream.

    ``interval`` is the trigger (and so the commit and checkpoint) period;
    ``available_now`` instead processes what the source holds and stops.
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
