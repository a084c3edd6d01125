"""Commit-timeline logic of a merge-on-read table.

The timeline has one row per commit: ``commit_id`` (rising with time),
``instant`` (``yyyyMMddHHmmss``), ``action`` (``deltacommit``, ``compaction``,
``clean``), ``state`` (``COMPLETED``, ``INFLIGHT``, ``REQUESTED``) and, for
ingest commits, the ``stream_id`` and ``batch_id`` that wrote them.

A commit *counts* when it is COMPLETED, except a replayed delta commit: a
streaming sink is at-least-once, so a batch committed again after a restart
(same ``stream_id`` and ``batch_id`` as an earlier counted delta commit) is
skipped and the earlier one stays.  Only counted commits are ever read.

The timeline grows with the number of commits, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELTA = "deltacommit"
COMPACTION = "compaction"
CLEAN = "clean"
COMPLETED = "COMPLETED"


def with_counting(commits: DataFrame) -> DataFrame:
    """Add ``counted`` and ``replay`` flags to every timeline row."""
    completed_delta = commits.where(
        (F.col("state") == COMPLETED)
        & (F.col("action") == DELTA)
        & F.col("stream_id").isNotNull()
        & F.col("batch_id").isNotNull()
    )
    first = completed_delta.groupBy("stream_id", "batch_id").agg(
        F.min("commit_id").alias("__first")
    )
    replays = (
        completed_delta.join(first, ["stream_id", "batch_id"])
        .where(F.col("commit_id") > F.col("__first"))
        .select("commit_id", F.lit(True).alias("replay"))
    )
    flagged = commits.join(replays, "commit_id", "left").withColumn(
        "replay", F.coalesce(F.col("replay"), F.lit(False))
    )
    return flagged.withColumn(
        "counted", (F.col("state") == COMPLETED) & ~F.col("replay")
    )


def counted_commits(commits: DataFrame) -> DataFrame:
    """Timeline rows that count."""
    return with_counting(commits).where("counted").drop("counted", "replay")


def counted_delta_commits(commits: DataFrame) -> DataFrame:
    """Counted ingest commits (the ones that wrote log records)."""
    return counted_commits(commits).where(F.col("action") == DELTA)


def recovery_plan(commits: DataFrame) -> DataFrame:
    """What to do with each commit that does not count before ingest resumes.

    Unfinished commits (INFLIGHT, REQUESTED) are to be rolled back, replayed
    delta commits to be skipped.  Readers ignore both; this removes no files.
    """
    flagged = with_counting(commits)
    return flagged.where(~F.col("counted")).select(
        "commit_id",
        "instant",
        F.col("action").alias("commit_action"),
        F.when(F.col("state") != COMPLETED, F.lit("rollback"))
        .otherwise(F.lit("skip"))
        .alias("action"),
    )


def foldable_commits(commits: DataFrame, keep: int) -> DataFrame:
    """Completed commits except the ``keep`` newest; unfinished ones are never folded."""
    done = commits.where(F.col("state") == COMPLETED)
    kept = done.select(F.col("commit_id").alias("__id")).orderBy(F.desc("__id")).limit(keep)
    return done.join(kept, F.col("commit_id") == F.col("__id"), "left_anti")


def committed_batches(commits: DataFrame, actions: tuple[str, ...] = (DELTA,)) -> DataFrame:
    """Which batches of each ingest stream were committed, as unbroken runs.

    One row per ``stream_id`` and run of ``batch_id`` values without a gap, with
    its least and greatest commit.  A stream's runs number no more than its
    lost batches, so this stays small however many commits it stands for.
    """
    named = F.col("stream_id").isNotNull() & F.col("batch_id").isNotNull()
    counted = counted_commits(commits).where(F.col("action").isin(*actions) & named)
    in_order = Window.partitionBy("stream_id").orderBy("batch_id")
    runs = counted.withColumn("__run", F.col("batch_id") - F.row_number().over(in_order))
    return runs.groupBy("stream_id", "__run").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("commit_id").alias("first_commit"),
        F.max("commit_id").alias("last_commit"),
    ).drop("__run")


def compaction_schedule(commits: DataFrame, changes: DataFrame, every: int) -> DataFrame:
    """Inline compactions that ingest runs after every ``every`` counted delta commits.

    Counted delta commits are numbered in commit order; each full group of
    ``every`` commits is folded by one compaction.  ``log_rows`` counts the
    distinct log records of the group's commits.  A trailing partial group
    gives no row.
    """
    deltas = counted_delta_commits(commits).select("commit_id")
    # The timeline is one row per commit, so ordering it in one window is
    # bounded by the commit count, not the data.
    numbered = deltas.withColumn(
        "__n", F.row_number().over(Window.orderBy("commit_id")) - 1
    ).withColumn("seq_no", (F.floor(F.col("__n") / every) + 1).cast("int"))
    groups = numbered.groupBy("seq_no").agg(
        F.min("commit_id").alias("first_commit"),
        F.max("commit_id").alias("last_commit"),
        F.count("*").cast("int").alias("commits"),
    ).where(F.col("commits") == every)
    commit_group = numbered.select(F.col("commit_id").alias("_commit"), "seq_no")
    log_rows = (
        changes.dropDuplicates()
        .join(commit_group, "_commit")
        .groupBy("seq_no")
        .agg(F.count("*").alias("log_rows"))
    )
    return groups.join(log_rows, "seq_no", "left").select(
        "seq_no",
        "first_commit",
        "last_commit",
        "commits",
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint").alias("log_rows"),
    )


def commit_stats(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Size of every counted delta commit: log rows, distinct keys and partitions.

    Rows are counted once when the log holds exact copies; a NULL partition
    counts as one partition.  Commits without log rows report zeros.
    """
    deltas = counted_delta_commits(commits).select("commit_id", "instant")
    stats = (
        changes.dropDuplicates()
        .groupBy(F.col("_commit").alias("commit_id"))
        .agg(
            F.count("*").alias("rows"),
            F.countDistinct("uuid").alias("keys"),
            (
                F.countDistinct("pt") + F.max(F.col("pt").isNull().cast("int"))
            ).alias("partitions"),
        )
    )
    return deltas.join(stats, "commit_id", "left").select(
        "commit_id",
        "instant",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "keys", "partitions")
        ],
    )
