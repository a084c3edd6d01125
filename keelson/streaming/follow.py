"""Following a table as a stream: emit the rows each new commit wrote.

Spark's file source watches the table's timeline folder, so each poll starts
when a commit has appeared.  The poll then takes the counted delta commits since
the one before, in order, and notes how far it went before it acts.  A replayed
poll therefore takes the same commits, and none is lost if records were folded
into a summary while the follower was down.  Compactions and cleans emit nothing;
rows are not merged by key, so a stale record appears as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keelson.lake.table import TIMELINE_SCHEMA, LakeTable, path_exists
from keelson.streaming.ingest import checkpoint_stream_id, start_ingest

# Seconds between polls for new commits.
POLL_INTERVAL = "4 seconds"


class CommitFollower:
    """``foreachBatch`` function that hands each poll's new commits to ``apply(commits, batch_id)``."""

    def __init__(self, table: LakeTable, apply: Callable[[list[int], int], None], checkpoint: str, start: int | str = 0):
        self.table = table
        self.apply = apply
        self.positions = f"{checkpoint}_positions"
        self.start = start

    def _position(self, batch_id: int) -> int | None:
        folder = f"{self.positions}/{batch_id}"
        return self.table.spark.read.parquet(folder).first()[0] if path_exists(self.table.spark, f"{folder}/_SUCCESS") else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.refresh()  # another process may have committed since the last poll
        commits = self.table.delta_commits(self.start, after=self._position(batch_id - 1) or 0)
        upto = self._position(batch_id)
        if upto is None:
            upto = max(commits, default=self._position(batch_id - 1) or 0)
            position = self.table.spark.createDataFrame([(upto,)], "upto long")
            position.coalesce(1).write.mode("overwrite").parquet(f"{self.positions}/{batch_id}")
        commits = [c for c in commits if c <= upto]
        if commits:
            self.apply(commits, batch_id)


def emit_commits(table: LakeTable, out: str) -> Callable[[list[int], int], None]:
    """Write the rows of each commit to its own folder below ``out``."""

    def apply(commits: list[int], batch_id: int) -> None:
        # One write per poll; replacing only the emitted commits' folders keeps
        # a replayed poll from emitting a commit twice.
        rows = table._log_rows(commits).dropDuplicates()
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_commit").parquet(out)

    return apply


def upsert_commits(source: LakeTable, target: LakeTable, checkpoint: str) -> Callable[[list[int], int], None]:
    """Apply each commit's rows to another table.

    The target's ``written_by`` column takes the commit's number.  A replayed
    poll is one that the target has committed already, so it is skipped.
    """

    def apply(commits: list[int], batch_id: int) -> None:
        rows = source._log_rows(commits).withColumnRenamed("_commit", "written_by")
        target.upsert(rows, checkpoint_stream_id(source.spark, checkpoint), batch_id)

    return apply


def follow_commits(
    table: LakeTable,
    apply: Callable[[list[int], int], None],
    checkpoint: str,
    start: int | str = 0,
    interval: str = POLL_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Hand the commits that appear in ``table`` from ``start`` on to ``apply``, poll by poll."""
    records = table.spark.readStream.schema(TIMELINE_SCHEMA).parquet(f"{table.timeline_dir}/*")
    sink = CommitFollower(table, apply, checkpoint, start)
    return start_ingest(records, sink, checkpoint, interval=interval, available_now=available_now)


def follow_table(
    spark: SparkSession,
    table: LakeTable,
    out: str,
    checkpoint: str,
    *,
    start: int | str = 0,
    interval: str = POLL_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Start following ``table``; emitted rows land under ``out/_commit=<n>``."""
    return follow_commits(table, emit_commits(table, out), checkpoint, start, interval, available_now)


def read_emitted(spark: SparkSession, table: LakeTable, out: str) -> DataFrame:
    """Everything a follower emitted so far, with ``_commit``."""
    schema = table._changes_schema()
    try:
        return spark.read.schema(schema).option("basePath", out).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], schema)
