"""The ingest and follow jobs, wired from the declared table specs.

Each public function takes ``(spark, tables_dir)``: it streams the topic
table ``feed_messages`` of ``tables_dir`` through the job's targets, declared
in ``table_specs``, into a fresh folder under the session's shared folder,
runs until the topic's current end (``availableNow``), and returns what the
targets then hold.  In production the same wiring runs with the Kafka source
and the spec's trigger interval instead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keelson.functions.codecs import RECORD_COLUMNS, TEXT_DDL, csv_decode, split_decode
from keelson.functions.scalars import split_fields, utf8_text
from keelson.lake.catalog import CatalogSync
from keelson.lake.table import LakeTable, text_table
from keelson.operators.snapshot import MergeRule
from keelson.session import new_run_dir
from keelson.sources.specs import TableSpec, read_spec
from keelson.sources.tables import load, table_path
from keelson.sources.topic import POSITION, topic_stream
from keelson.streaming.changelog import ChangeLog
from keelson.streaming.console import print_rows
from keelson.streaming.counts import LiveCounts
from keelson.streaming.replay import replay_quarantine
from keelson.streaming.ingest import (
    IngestSink,
    Target,
    as_query,
    as_select,
    as_text_record,
    as_typed_record,
    read_together,
    start_ingest,
)

# Seconds between commits of the stream-API jobs and of the SQL jobs.
STREAM_INTERVAL = "60 seconds"
SQL_INTERVAL = "2 seconds"
INGEST_GROUP = "persona-ingest"
# How long a printed message is remembered, so that a copy isn't printed again.
REPEAT_LIMIT = "7 days"
LOCATED_INSERT = "SELECT id, name, age, ts, loc, _ts, _part, _off FROM {records}"
TYPED_INSERT = "SELECT uuid, name, age, dt, pt, _ts, _part, _off FROM {records}"

OWN_INSERT = "select uuid as id, name, age, dt as ts, pt as loc, arrival from source where age is not null"
EXTRA = StructField("extra", StringType())
FOLLOW_START = "20260315000000"


def spec_table(spark: SparkSession, spec: TableSpec, root: str) -> LakeTable:
    """The table a spec declares, stored under ``root`` + the spec's path.

    Without a declared ordering field, a ``ts`` column orders the rows, or
    else the last arrival wins.
    """
    spec.check()
    schema = spec.schema
    names = [f.name for f in schema.fields]
    ordering = spec.ordering_field or ("ts" if "ts" in names else None)
    return text_table(
        spark,
        f"{root}{spec.path}",
        spec.name,
        schema,
        key=spec.record_key,
        partition=spec.partition_field,
        ordering=ordering,
        merge_on_read=spec.is_mor,
        compact_every=(spec.compact_every or 1) if spec.is_mor and spec.compact_inline else None,
        retain_commits=spec.retain_commits,
    )


def spec_catalog(spark: SparkSession, spec: TableSpec, table: LakeTable, root: str) -> CatalogSync | None:
    if not spec.sync_enabled or not spec.sync_db:
        return None
    return CatalogSync(
        spark, table, spec.sync_db, spec.sync_table or spec.name, f"{root}/warehouse/{spec.sync_db}.db"
    )


def _specs(spark: SparkSession, tables_dir: str, names: list[str]) -> list[TableSpec]:
    specs = load(spark, tables_dir, "table_specs")
    return [read_spec(specs, n) for n in names]


def start_spec_ingest(
    spark: SparkSession,
    specs: list[TableSpec],
    stream: DataFrame,
    root: str,
    job: str,
    decoder,
    conforms: list,
    *,
    print_records=None,
    interval: str | None = STREAM_INTERVAL,
    available_now: bool = False,
    group_id: str | None = None,
    retain_default: int | None = None,
    optional: StructField | None = None,
    check_keys: bool = False,
    together: bool = False,
) -> tuple[list[LakeTable], StreamingQuery]:
    """Start an ingest stream into the tables ``specs`` declare, under ``root``.

    ``stream`` is the topic (Kafka or files, see
    :func:`keelson.sources.topic.topic_stream`); ``conforms`` gives each
    target's projection.  Each target keeps its own replay guard, catalog
    publication, compaction and retention from its spec.  Runs every
    ``interval`` (the commit and checkpoint period) until stopped, or until
    the source is drained with ``available_now``.  The checkpoint lives in
    ``root``, so starting again with the same root resumes where the last
    committed batch ended.  ``optional`` is a column that the tables get once
    a record brings it; ``check_keys`` quarantines rows without a key.
    """
    tables = [spec_table(spark, s, root).reopened() for s in specs]
    for t in tables:
        if t.retain_commits is None:
            t.retain_commits = retain_default
    targets = [
        Target(t, conform, spec_catalog(spark, s, t, root), optional)
        for s, t, conform in zip(specs, tables, conforms)
    ]
    checkpoint = f"{root}/_checkpoints/{job}"
    sink = IngestSink(
        decoder,
        targets,
        checkpoint,
        quarantine=f"{root}/quarantine",
        print_records=print_records,
        positions=f"{root}/consumer_offsets" if group_id else None,
        group_id=group_id,
        check_keys=check_keys,
        together=f"{root}/together" if together else None,
    )
    query = start_ingest(
        stream, sink, checkpoint, interval=interval, available_now=available_now, query_name=job
    )
    return tables, query


def _run(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    decoder,
    conforms: list,
    names: list[str],
    print_records=None,
    interval: str = STREAM_INTERVAL,
    group_id: str | None = None,
    max_files_per_trigger: int | None = None,
    columns: str | None = None,
    root: str | None = None,
    **options,
):
    """Drain the topic table of ``tables_dir`` through the job into a new folder.

    ``columns`` replaces the declared column lists.
    """
    root = root or new_run_dir(spark, job)
    specs = [replace(s, columns=columns or s.columns) for s in _specs(spark, tables_dir, names)]
    stream = topic_stream(
        spark, table_path(tables_dir, "feed_messages"), max_files_per_trigger=max_files_per_trigger
    )
    tables, query = start_spec_ingest(
        spark,
        specs,
        stream,
        root,
        job,
        decoder,
        conforms,
        print_records=print_records,
        interval=interval,
        available_now=True,
        group_id=group_id,
        **options,
    )
    query.awaitTermination()
    return tables


def _text_targets(n: int, columns=RECORD_COLUMNS):
    return [as_text_record(columns)] * n


def fanout_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Main job: one stream into a merge-on-read and a copy-on-write table.

    Both targets keep the newest record per uuid by ``dt`` as text, ties to
    the later arrival, keep one past commit, are published to the catalog,
    print each decoded record, and commit the group's positions.
    """
    mor, cow = _run(
        spark,
        tables_dir,
        "fanout_stream_ingest",
        split_decode,
        _text_targets(2),
        ["persona_mor", "persona_cow"],
        print_records=[*POSITION, *RECORD_COLUMNS],
        group_id=INGEST_GROUP,
        max_files_per_trigger=max_files_per_trigger,
        retain_default=1,
    )
    return mor.snapshot().select(F.lit("persona_mor").alias("target"), *RECORD_COLUMNS).unionByName(
        cow.snapshot().select(F.lit("persona_cow").alias("target"), *RECORD_COLUMNS)
    )


def atomic_fanout_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream into two tables of different structure that readers may join.

    ``persona_mor`` keeps each person's newest record and ``persona_typed_cow``
    the last to arrive.  Both are read at commits that hold the same batches.
    """
    root = new_run_dir(spark, "atomic_fanout_ingest")
    tables = _run(
        spark,
        tables_dir,
        "atomic_fanout_ingest",
        split_decode,
        [as_text_record(), as_typed_record(RECORD_COLUMNS)],
        ["persona_mor", "persona_typed_cow"],
        max_files_per_trigger=max_files_per_trigger,
        root=root,
        together=True,
    )
    newest, last = read_together(tables, f"{root}/together")
    return newest.join(last.select("uuid", *[F.col(c).alias(f"last_{c}") for c in RECORD_COLUMNS[1:]]), "uuid")


def upsert_changelog_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change log of the topic: what each record did to its person's row.

    Late records are printed with the batch that brings them.
    """
    root = new_run_dir(spark, "upsert_changelog_stream")
    stream = topic_stream(spark, table_path(tables_dir, "feed_messages"), max_files_per_trigger=max_files_per_trigger)
    log = ChangeLog(spark, f"{root}/changes", f"{root}/_checkpoints/changes")
    start_ingest(stream, log, log.checkpoint, interval=STREAM_INTERVAL, available_now=True).awaitTermination()
    return log.read().select(*POSITION, "change", *RECORD_COLUMNS, *[f"old_{c}" for c in RECORD_COLUMNS[1:]])


def live_person_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Persons per day label and age, counted anew after every batch where rows changed."""
    root = new_run_dir(spark, "live_person_counts")
    (spec,) = _specs(spark, tables_dir, ["persona_cow"])
    table = spec_table(spark, spec, root).reopened()
    counts = LiveCounts(table, f"{root}/person_counts", ["age"])
    checkpoint = f"{root}/_checkpoints/counts"
    ingest = IngestSink(split_decode, [Target(table, as_text_record())], checkpoint, quarantine=f"{root}/quarantine")

    def ingest_and_count(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        counts.refresh()

    stream = topic_stream(spark, table_path(tables_dir, "feed_messages"), max_files_per_trigger=max_files_per_trigger)
    start_ingest(stream, ingest_and_count, checkpoint, interval=STREAM_INTERVAL, available_now=True).awaitTermination()
    return counts.read().select("pt", F.col("age").cast("int").alias("age"), "persons")


def text_mor_stream_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic into one five-column text merge-on-read table."""
    (table,) = _run(
        spark,
        tables_dir,
        "text_mor_stream_ingest",
        split_decode,
        _text_targets(1),
        ["persona_mor_alt"],
        print_records=[*POSITION, *RECORD_COLUMNS],
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.snapshot()


def narrow_mor_stream_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Five-field records into the three-column table, bound by name."""
    (table,) = _run(
        spark,
        tables_dir,
        "narrow_mor_stream_ingest",
        split_decode,
        _text_targets(1, ["uuid", "dt", "pt"]),
        ["persona_narrow"],
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.snapshot()


def _located_decoder(df: DataFrame) -> DataFrame:
    """CSV decoding bound by position to ``id, name, age, ts, loc``."""
    decoded = csv_decode(df, "id STRING, name STRING, age INT, ts STRING, loc STRING")
    no_key = F.col("id").isNull() & ~F.col("is_bad")
    return decoded.withColumn("error", F.when(no_key, F.lit("NULL id")).otherwise(F.col("error"))).withColumn(
        "is_bad", F.col("is_bad") | no_key
    )


def _typed_decoder(df: DataFrame) -> DataFrame:
    decoded = csv_decode(df)
    no_key = F.col("uuid").isNull() & ~F.col("is_bad")
    return decoded.withColumn("error", F.when(no_key, F.lit("NULL uuid")).otherwise(F.col("error"))).withColumn(
        "is_bad", F.col("is_bad") | no_key
    )


def located_cow_sql_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, query: str = LOCATED_INSERT
) -> DataFrame:
    """SQL job: the topic as located CSV, upserted into a copy-on-write table.

    ``query`` makes the rows to insert (see :func:`keelson.streaming.ingest.as_query`).
    """
    (table,) = _run(
        spark,
        tables_dir,
        "located_cow_sql_ingest",
        _located_decoder,
        [as_query(query)],
        ["persona_located"],
        interval=SQL_INTERVAL,
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.snapshot()


def typed_cow_sql_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, query: str = TYPED_INSERT
) -> DataFrame:
    """SQL job: typed CSV records, last arrival wins, two past commits kept.

    ``query`` makes the rows to insert (see :func:`keelson.streaming.ingest.as_query`).
    """
    (table,) = _run(
        spark,
        tables_dir,
        "typed_cow_sql_ingest",
        _typed_decoder,
        [as_query(query)],
        ["persona_typed_cow"],
        interval=SQL_INTERVAL,
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.snapshot()


def caller_sql_stream_insert(
    spark: SparkSession,
    tables_dir: str,
    query: str = OWN_INSERT,
    target: str = "persona_located",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """SQL job: a declared table fed by the caller's own SELECT over the topic.

    See :func:`keelson.streaming.ingest.as_select` for what ``query`` reads.
    It returns all columns of the target, in any order.
    """
    (table,) = _run(
        spark,
        tables_dir,
        "caller_sql_stream_insert",
        csv_decode,
        [as_select(query)],
        [target],
        interval=SQL_INTERVAL,
        max_files_per_trigger=max_files_per_trigger,
        check_keys=True,
    )
    return table.snapshot()


def _widened_decoder(df: DataFrame) -> DataFrame:
    """Strict decoding that keeps a sixth field as ``extra``; an empty one is NULL."""
    sixth = F.get(split_fields(utf8_text(F.col("value"))), 5)
    return split_decode(df).withColumn(EXTRA.name, F.when(sixth != "", sixth))


def widened_stream_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic while producers begin to send a sixth field.

    The table starts with five columns and gets ``extra``, there and in the
    catalog, with the first record that brings it.
    """
    (table,) = _run(
        spark,
        tables_dir,
        "widened_stream_ingest",
        _widened_decoder,
        _text_targets(1, [*RECORD_COLUMNS, EXTRA.name]),
        ["persona_mor_v2"],
        max_files_per_trigger=max_files_per_trigger,
        columns=TEXT_DDL,
        optional=EXTRA,
    )
    table.refresh()
    rows = table.reopened().snapshot()
    return rows if EXTRA.name in rows.columns else rows.withColumn(EXTRA.name, F.lit(None).cast("string"))


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, then upsert the quarantined messages that CSV parsing can read.

    They count as arriving last, so they never replace a newer row.
    """
    root = new_run_dir(spark, "quarantine_replay")
    (table,) = _run(
        spark, tables_dir, "quarantine_replay", split_decode, _text_targets(1), ["persona_cow"], root=root, retain_default=1
    )
    table = replay_quarantine(table, f"{root}/quarantine")
    (spec,) = _specs(spark, tables_dir, ["persona_cow"])
    catalog = spec_catalog(spark, spec, table, root)
    if catalog is not None:
        catalog.sync()
    return table.snapshot().withColumn("replayed", F.coalesce("replayed", F.lit(False)))


class _PrintSink:
    """Prints each decoded record of a batch and keeps what it printed."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        good = split_decode(batch).where(~F.col("is_bad"))
        rows = good.select(*POSITION, *RECORD_COLUMNS)
        print_rows(rows)
        rows.write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")


def once_within(stream: DataFrame, limit: str = REPEAT_LIMIT) -> DataFrame:
    """The stream's messages without copies delivered again in a later batch.

    Positions are remembered for ``limit`` of broker time.  A message that comes
    more than that behind the newest one is taken for a copy and left out.
    """
    timed = stream.withColumn("__sent", F.col("timestamp").cast("timestamp")).withWatermark("__sent", limit)
    return timed.dropDuplicatesWithinWatermark(POSITION).drop("__sent")


def console_stream_print(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Print the topic's decoded records once as they pass; no table is written.

    Returns the records printed, one per message position.
    """
    root = new_run_dir(spark, "console_stream_print")
    out = f"{root}/printed"
    stream = once_within(topic_stream(spark, table_path(tables_dir, "feed_messages"), max_files_per_trigger=max_files_per_trigger))
    query = start_ingest(
        stream, _PrintSink(out), f"{root}/_checkpoints/console", interval=STREAM_INTERVAL, available_now=True
    )
    query.awaitTermination()
    schema = "partition INT, offset BIGINT, uuid STRING, name STRING, age INT, dt BIGINT, pt STRING, batch INT"
    return spark.read.schema(schema).parquet(out).drop("batch")


def streaming_table_read(spark: SparkSession, tables_dir: str, start: int | str = 0) -> DataFrame:
    """Follow the stored merge-on-read table, emitting each commit's records.

    The stored state is taken over into a fresh folder, followed from commit
    or instant ``start`` until its current end, and the emitted rows are
    returned with their ``_commit`` and ``_seq``.
    """
    from keelson.plans.lake_jobs import stored_table
    from keelson.streaming.follow import follow_table, read_emitted

    table = stored_table(spark, tables_dir, "streaming_table_read")
    out = f"{table.path}_emitted"
    query = follow_table(
        spark, table, out, f"{table.path}_follow_checkpoint", start=start, available_now=True
    )
    query.awaitTermination()
    return read_emitted(spark, table, out).select(*RECORD_COLUMNS, "_commit", "_seq")


def table_follow_upsert(spark: SparkSession, tables_dir: str, start: str = FOLLOW_START) -> DataFrame:
    """Keep a second table current from the commits that the first one gets.

    Follows the stored merge-on-read table from instant ``start`` on, at the
    interval its spec declares, and upserts what each commit wrote.  ``_commit``
    is the commit of the followed table that wrote the row.
    """
    from keelson.plans.lake_jobs import TEXT_SCHEMA, stored_table
    from keelson.streaming.follow import follow_commits, upsert_commits

    (spec,) = _specs(spark, tables_dir, ["persona_mor"])
    if not spec.read_streaming:
        raise ValueError(f"table {spec.name} isn't declared for streaming reads")
    source = stored_table(spark, tables_dir, "table_follow_upsert")
    schema = StructType([*TEXT_SCHEMA, StructField("written_by", LongType())])
    rule = MergeRule(columns=tuple(schema.fieldNames()), order=("dt", "written_by", "_seq"))
    target = LakeTable(spark, f"{source.path}_follow", "persona_follow", schema, rule)
    checkpoint = f"{source.path}_follow_checkpoint"
    query = follow_commits(
        source,
        upsert_commits(source, target, checkpoint),
        checkpoint,
        start,
        interval=f"{spec.check_interval_s or 4} seconds",
        available_now=True,
    )
    query.awaitTermination()
    return target.snapshot().withColumnRenamed("written_by", "_commit")
