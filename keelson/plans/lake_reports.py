"""Reads and reports over the stored state of the merge-on-read table.

The stored state of table ``persona_mor`` is three tables: ``lake_base``
(compacted file versions), ``lake_changes`` (log records of delta commits)
and ``lake_commits`` (the commit timeline).  Every function here takes
``(spark, tables_dir)`` and returns a DataFrame; the reading logic itself is
in :mod:`keelson.operators.snapshot` and :mod:`keelson.operators.timeline`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.codecs import RECORD_COLUMNS, encode_line as encode_line_col
from keelson.functions.scalars import epoch_millis, strict_int
from keelson.operators import snapshot as snap
from keelson.operators import timeline as tl
from keelson.sources.specs import spec_option, validate_specs
from keelson.sources.tables import load
from keelson.streaming.console import print_rows

TABLE = "persona_mor"
SNAPSHOT_COLUMNS = [*RECORD_COLUMNS, "_commit"]

# Defaults of the parameterised reads.
INCREMENTAL_START = "20260325000000"
AS_OF_COMMIT = 216
DIFF_FROM, DIFF_TO = 200, 240
PT_FROM, PT_TO = "2026-03-10", "2026-03-16"


@dataclass
class StoredState:
    """Base versions, log records and timeline of one stored table."""

    base: DataFrame
    changes: DataFrame
    commits: DataFrame

    def snapshot(self, upto: int | None = None) -> DataFrame:
        return snap.snapshot(self.base, self.changes, self.commits, upto=upto)

    def read_optimized(self) -> DataFrame:
        return snap.read_optimized(self.base)


def stored_state(spark: SparkSession, tables_dir: str, table: str = TABLE) -> StoredState:
    """The stored state of ``table`` from the lake tables of ``tables_dir``."""
    commits = load(spark, tables_dir, "lake_commits").where(F.col("table_name") == table)
    return StoredState(
        load(spark, tables_dir, "lake_base"), load(spark, tables_dir, "lake_changes"), commits
    )


def mor_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per key: base merged with log records not yet compacted."""
    return stored_state(spark, tables_dir).snapshot().select(*SNAPSHOT_COLUMNS)


def read_optimized_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only compacted base data; log records are ignored."""
    return stored_state(spark, tables_dir).read_optimized().select(*RECORD_COLUMNS, "_version")


def incremental_read(
    spark: SparkSession, tables_dir: str, start: str | int = INCREMENTAL_START
) -> DataFrame:
    """Current rows of keys last changed at or after ``start`` (commit or instant)."""
    st = stored_state(spark, tables_dir)
    return snap.incremental(st.base, st.changes, st.commits, start).select(*SNAPSHOT_COLUMNS)


def declared_schema_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot under a reader's typed columns: age INT, dt BIGINT.

    The merge runs on the stored text; numbers that do not parse strictly
    become NULL.
    """
    rows = stored_state(spark, tables_dir).snapshot()
    return rows.select(
        "uuid",
        "name",
        strict_int(F.col("age"), "int").alias("age"),
        strict_int(F.col("dt"), "bigint").alias("dt"),
        "pt",
    )


def snapshot_as_of(spark: SparkSession, tables_dir: str, commit: int = AS_OF_COMMIT) -> DataFrame:
    """Time travel: the row per key as the table stood at ``commit``."""
    return stored_state(spark, tables_dir).snapshot(upto=commit).select(*SNAPSHOT_COLUMNS)


def snapshot_diff(
    spark: SparkSession, tables_dir: str, old: int = DIFF_FROM, new: int = DIFF_TO
) -> DataFrame:
    """Keys inserted, updated or deleted between commits ``old`` and ``new``."""
    st = stored_state(spark, tables_dir)
    diff = snap.snapshot_diff(st.snapshot(upto=old), st.snapshot(upto=new))
    return diff.select(
        "uuid",
        "change",
        "old_dt",
        "new_dt",
        "old_pt",
        "new_pt",
        "old_name",
        "new_name",
        "old_age",
        "new_age",
    )


def partition_filtered_snapshot_read(
    spark: SparkSession, tables_dir: str, low: str = PT_FROM, high: str = PT_TO
) -> DataFrame:
    """Snapshot rows of a range of day partitions, filtered after the merge."""
    rows = stored_state(spark, tables_dir).snapshot()
    return snap.partition_range(rows, low, high).select(*SNAPSHOT_COLUMNS)


def partition_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose newest record sits in another partition than their base row."""
    st = stored_state(spark, tables_dir)
    return snap.partition_moves(st.snapshot(), st.read_optimized())


def snapshot_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows and keys per partition."""
    return snap.partition_counts(stored_state(spark, tables_dir).snapshot())


def encode_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table exported as comma-separated record lines."""
    rows = stored_state(spark, tables_dir).snapshot()
    return rows.select("uuid", encode_line_col(RECORD_COLUMNS).alias("line"))


def mor_table_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the table under five text columns, merge, and print every row."""
    rows = stored_state(spark, tables_dir).snapshot().select(*RECORD_COLUMNS)
    print_rows(rows)
    return rows


def commit_recovery_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits to roll back and replayed batches to skip before ingest resumes."""
    return tl.recovery_plan(stored_state(spark, tables_dir).commits)


def commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records, keys and partitions of each counted delta commit."""
    st = stored_state(spark, tables_dir)
    return tl.commit_stats(st.commits, st.changes)


def pending_changes(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Log records per partition still waiting for compaction.

    Pending rows are the distinct log rows of counted delta commits above the
    newest completed compaction.
    """
    last = (
        commits.where((F.col("action") == tl.COMPACTION) & (F.col("state") == tl.COMPLETED))
        .agg(F.coalesce(F.max("commit_id"), F.lit(-1)).alias("m"))
        .scalar()
    )
    ids = tl.counted_delta_commits(commits).where(F.col("commit_id") > last)
    rows = changes.join(
        ids.select(F.col("commit_id").alias("_commit")), "_commit", "left_semi"
    ).dropDuplicates()
    return rows.groupBy("pt").agg(
        F.count("*").alias("rows"),
        F.countDistinct("uuid").alias("keys"),
        F.min("_commit").alias("first_commit"),
        F.max("_commit").alias("last_commit"),
    )


def pending_changes_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where compaction pays: pending log records per partition."""
    st = stored_state(spark, tables_dir)
    return pending_changes(st.commits, st.changes)


def compact_every_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inline compactions of the table, one per ``compact_every`` counted commits."""
    st = stored_state(spark, tables_dir)
    every = spec_option(load(spark, tables_dir, "table_specs"), TABLE, "compact_every", 1)
    return tl.compaction_schedule(st.commits, st.changes, int(every))


def expired_versions(base: DataFrame, retain: int) -> DataFrame:
    """Base file versions beyond the newest ``retain + 1`` of each partition.

    Ranking runs over the distinct (partition, version) pairs, a table the
    size of the version history, not of the data.
    """
    versions = base.select("pt", "_version").distinct()
    w = Window.partitionBy("pt").orderBy(F.col("_version").desc())
    expired = versions.withColumn("__r", F.dense_rank().over(w)).where(
        F.col("__r") > retain + 1
    )
    files = base.groupBy("pt", "_version", "_file").agg(F.count("*").alias("rows"))
    ex = expired.select(F.col("pt").alias("__pt"), F.col("_version").alias("__v"))
    cond = files["pt"].eqNullSafe(ex["__pt"]) & (files["_version"] == ex["__v"])
    return files.join(ex, cond, "left_semi")


def retain_versions_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expired base versions under the table's retention setting."""
    retain = spec_option(load(spark, tables_dir, "table_specs"), TABLE, "retain_commits", 1)
    return expired_versions(load(spark, tables_dir, "lake_base"), int(retain))


def uncounted_log(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Log files of commits that no read counts, with the reason and their rows.

    ``replayed`` commits finished but repeat an earlier batch, ``rolled_back``
    ones never finished, and ``unknown`` ones aren't in the timeline.
    """
    counted = tl.counted_commits(commits).select(F.col("commit_id").alias("_commit"))
    rows = changes.join(counted, "_commit", "left_anti").dropDuplicates()
    files = rows.groupBy("pt", F.col("_commit").alias("commit_id"), F.col("_file").alias("file")).agg(F.count("*").alias("rows"))
    state = F.col("state")
    reason = F.when(state.isNull(), "unknown").when(state == tl.COMPLETED, "replayed").otherwise("rolled_back")
    return files.join(commits.select("commit_id", "state"), "commit_id", "left").withColumn("reason", reason)


def removal_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored data that no current read needs, for an operator to remove.

    Expired base versions under the table's retention, and log records of
    commits that don't count.  Compacted log records are kept for time travel.
    """
    st = stored_state(spark, tables_dir)
    expired = retain_versions_plan(spark, tables_dir).select(
        F.lit("expired").alias("reason"), "pt", F.col("_version").alias("commit_id"), F.col("_file").alias("file"), "rows"
    )
    return expired.unionByName(uncounted_log(st.changes, st.commits).select(*expired.columns))


def table_define_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every declared table spec before any write."""
    return validate_specs(load(spark, tables_dir, "table_specs"))


def commit_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each counted commit took and how long after the previous one of
    its kind it started, to size trigger and compaction intervals.

    The timeline holds one row per commit, so ordering it per action is
    bounded by the number of commits, not by the data.
    """
    counted = tl.counted_commits(stored_state(spark, tables_dir).commits)
    types = {f.name: f.dataType for f in counted.schema.fields}
    requested = epoch_millis("requested_at", types["requested_at"])
    completed = epoch_millis("completed_at", types["completed_at"])
    w = Window.partitionBy("action").orderBy("commit_id")
    return counted.select(
        "commit_id",
        "instant",
        "action",
        ((completed - requested) / 1000).cast("double").alias("seconds"),
        ((requested - F.lag(requested).over(w)) / 1000).cast("double").alias("seconds_since_previous"),
    )


def commit_latency_by_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit durations per ingest stream and per run between its restarts.

    A batch number that doesn't rise shows that the stream started again from
    its checkpoint.  Bounded by the number of commits, as above.
    """
    named = F.col("stream_id").isNotNull() & F.col("batch_id").isNotNull()
    commits = load(spark, tables_dir, "lake_commits").where((F.col("action") == tl.DELTA) & named)
    w = Window.partitionBy("stream_id").orderBy("commit_id")
    again = (F.col("batch_id") <= F.lag("batch_id").over(w)).cast("int")
    runs = commits.withColumn("again", F.coalesce(again, F.lit(0))).withColumn("restart", F.sum("again").over(w).cast("int"))
    seconds = F.expr("cast(cast(completed_at - requested_at as interval second) as decimal(18, 6))").cast("double")
    timed = runs.where((F.col("state") == tl.COMPLETED) & F.col("completed_at").isNotNull()).withColumn("seconds", seconds)
    return timed.groupBy("stream_id", "restart").agg(
        F.min("commit_id").alias("first_commit"),
        F.count("*").alias("commits"),
        F.min_by("seconds", "commit_id").alias("first_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def base_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the compacted base: retained versions, the current one,
    and its rows and files, to watch retention and file counts."""
    base = load(spark, tables_dir, "lake_base")
    per_version = base.groupBy("pt", "_version").agg(
        F.count("*").alias("rows"), F.countDistinct("_file").alias("files")
    )
    return per_version.groupBy("pt").agg(
        F.count("*").alias("versions"),
        F.max("_version").alias("current_version"),
        F.max_by("rows", "_version").alias("current_rows"),
        F.max_by("files", "_version").alias("current_files"),
    )
