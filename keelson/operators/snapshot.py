"""Reads of a merge-on-read table from its stored state.

A table's state is three DataFrames:

* ``base``    - compacted rows: record columns plus ``_commit``, ``_seq`` (the
                delta commit and arrival sequence that wrote the row) and
                ``_version`` (the compaction that wrote the file version).  Each
                partition's greatest ``_version`` is its current base.
* ``changes`` - log rows written by delta commits, with ``_commit``/``_seq``.
* ``commits`` - the commit timeline (see :mod:`keelson.operators.timeline`).

A snapshot merges the current base with the log rows of counted commits and
keeps, per key, the row with the greatest ordering tuple.  Filters on the
result are applied after the merge, never before: filtering a partition first
could revive a key whose newer row moved elsewhere.  Exact duplicate rows need
no de-duplication because the max-per-key reduction is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.latest import OrderItem, latest_by
from keelson.operators.timeline import DELTA, counted_commits
from keelson.session import materialized

STORED_COLUMNS = ["uuid", "name", "age", "dt", "pt"]


@dataclass(frozen=True)
class MergeRule:
    """How rows of one table are merged: key, partition column and ordering.

    ``order`` columns are compared left to right, those in ``as_text`` by
    their text; the default orders by ``dt`` as text, then the commit, then
    the arrival sequence.
    """

    key: str = "uuid"
    partition: str = "pt"
    columns: tuple[str, ...] = tuple(STORED_COLUMNS)
    order: tuple[str, ...] = ("dt", "_commit", "_seq")
    as_text: tuple[str, ...] = ("dt",)
    hidden: tuple[str, ...] = ("_commit", "_seq")

    def order_columns(self) -> list[OrderItem]:
        return [F.col(c).cast("string") if c in self.as_text else c for c in self.order]

    def merge(self, rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """Newest row per key, with the record, hidden and ``extra`` columns."""
        keep = [c for c in (*self.columns, *self.hidden, *extra) if c != self.key]
        return latest_by(rows, [self.key], self.order_columns(), keep).select(
            *self.columns, *self.hidden, *extra
        )


DEFAULT_RULE = MergeRule()
MOST_LISTED = 20_000


def current_base(base: DataFrame, rule: MergeRule = DEFAULT_RULE, upto: int | None = None) -> DataFrame:
    """Rows of each partition's greatest ``_version`` (at or below ``upto``).

    The current versions, one row per partition, are listed first, so that
    Spark knows how small the list is and filters the base where it lies.  A
    table of more than ``MOST_LISTED`` partitions is joined with it instead.
    """
    if upto is not None:
        base = base.where(F.col("_version") <= upto)
    part = rule.partition
    cur = base.groupBy(part).agg(F.max("_version").alias("__cur")).withColumnRenamed(
        part, "__part"
    )
    listed = cur.limit(MOST_LISTED + 1).collect()
    if len(listed) <= MOST_LISTED:
        cur = base.sparkSession.createDataFrame(listed, cur.schema)
    cond = base[part].eqNullSafe(cur["__part"]) & (base["_version"] == cur["__cur"])
    return base.join(cur, cond, "left_semi")


def log_rows(
    changes: DataFrame,
    commits: DataFrame,
    upto: int | None = None,
    start: int | None = None,
    delta_only: bool = False,
) -> DataFrame:
    """Log rows whose commit counts (optionally within ``[start, upto]``)."""
    counted = counted_commits(commits)
    if delta_only:
        counted = counted.where(F.col("action") == DELTA)
    if upto is not None:
        counted = counted.where(F.col("commit_id") <= upto)
    if start is not None:
        counted = counted.where(F.col("commit_id") >= start)
    ids = counted.select(F.col("commit_id").alias("_commit"))
    return changes.join(ids, "_commit", "left_semi")


def merged_rows(
    base: DataFrame,
    changes: DataFrame,
    commits: DataFrame,
    rule: MergeRule = DEFAULT_RULE,
    upto: int | None = None,
    delta_only: bool = False,
) -> DataFrame:
    """Current base and counted log rows together, before the per-key merge."""
    cols = [*rule.columns, *rule.hidden]
    return current_base(base, rule, upto).select(*cols).unionByName(
        log_rows(changes, commits, upto, delta_only=delta_only).select(*cols)
    )


def snapshot(
    base: DataFrame,
    changes: DataFrame,
    commits: DataFrame,
    rule: MergeRule = DEFAULT_RULE,
    upto: int | None = None,
) -> DataFrame:
    """Current row per key: base merged with pending log rows (snapshot read).

    With ``upto`` this is time travel: the table as it stood at that commit,
    from the versions and log records retained.
    """
    rows = merged_rows(base, changes, commits, rule, upto, delta_only=upto is not None)
    return rule.merge(rows)


def read_optimized(base: DataFrame, rule: MergeRule = DEFAULT_RULE) -> DataFrame:
    """Only compacted data: each partition's current base, no log records.

    A key found in the current base of two partitions keeps one row, chosen
    by the table's ordering.  Also the snapshot read of a copy-on-write table.
    """
    cur = current_base(base, rule).select(*rule.columns, *rule.hidden, "_version")
    return rule.merge(cur, extra=("_version",))


def start_commit(commits: DataFrame, start: str | int) -> Column:
    """The first commit an incremental read starts at, as a scalar column.

    A number is used as is.  An instant ``yyyyMMddHHmmss`` resolves to the
    counted commit with the smallest instant at or after it (text order);
    NULL when there is none.
    """
    if isinstance(start, int) or (isinstance(start, str) and len(start) != 14):
        return F.lit(int(start)).cast("bigint")
    found = (
        counted_commits(commits)
        .where(F.col("instant") >= F.lit(start))
        .agg(F.min_by("commit_id", "instant").alias("start"))
    )
    return found.scalar()


def incremental(
    base: DataFrame,
    changes: DataFrame,
    commits: DataFrame,
    start: str | int,
    rule: MergeRule = DEFAULT_RULE,
) -> DataFrame:
    """Current rows of keys whose winning row was written at or after ``start``.

    Keys whose winner is older are left out, even when a later stale record
    of them exists.
    """
    return changed_since(merged_rows(base, changes, commits, rule), start_commit(commits, start), rule)


def changed_since(rows: DataFrame, since: Column, rule: MergeRule = DEFAULT_RULE) -> DataFrame:
    """Current rows of keys whose winner was written at or after commit ``since``.

    ``rows`` are a table's rows before the merge.  Only keys with a row since
    then can have such a winner, so the others are left out before the merge.
    Their list is written first: Spark then knows its size, and unless it is
    too long to broadcast, no row of another key is shuffled.
    """
    changed = rows.where(F.col("_commit") >= since).select(rule.key).distinct()
    touched = rows.join(materialized(changed, "changed-keys"), rule.key, "left_semi")
    return rule.merge(touched).where(F.col("_commit") >= since)


def inactive_keys(base: DataFrame, changes: DataFrame, commits: DataFrame, start: str | int, rule: MergeRule = DEFAULT_RULE) -> DataFrame:
    """Keys that no commit has written since ``start``, with what is stored of them.

    ``base`` and ``changes`` hold the rows of all versions and commits.  Returns
    the key, ``last_commit`` (the last counted one that wrote the key, even if
    its row lost the merge), ``base_rows`` and ``log_rows`` (redelivered copies
    count once).  A key found only in uncounted commits has no last commit and
    isn't returned; nor is any key if no commit is at or after ``start``.
    """
    counted = counted_commits(commits).select(F.col("commit_id").alias("_commit"), F.lit(True).alias("counts"))
    log = changes.select(rule.key, *rule.hidden).distinct().join(counted, "_commit", "left")
    rows = base.select(rule.key, F.col("_commit").alias("written"), F.lit(1).alias("in_base"))
    rows = rows.unionByName(log.select(rule.key, F.when(F.col("counts"), F.col("_commit")).alias("written"), F.lit(0).alias("in_base")))
    stored = rows.groupBy(rule.key).agg(
        F.max("written").alias("last_commit"), F.sum("in_base").alias("base_rows"), F.sum(1 - F.col("in_base")).alias("log_rows")
    )
    return stored.where(F.col("last_commit") < start_commit(commits, start))


def partition_range(
    snap: DataFrame, low: str, high: str, rule: MergeRule = DEFAULT_RULE
) -> DataFrame:
    """Snapshot rows whose (winning) partition lies in ``[low, high]`` as text."""
    part = F.col(rule.partition)
    return snap.where(part.between(F.lit(low), F.lit(high)))


def snapshot_diff(old: DataFrame, new: DataFrame, rule: MergeRule = DEFAULT_RULE) -> DataFrame:
    """Keys inserted, updated or deleted between two snapshots.

    Both inputs have one row per key, so the full outer join on the key
    pairs each key at most once.  Values compare NULL-safely.
    """
    key = rule.key
    values = [c for c in rule.columns if c != key]
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in values])
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in values])
    j = o.withColumn("__old", F.lit(True)).join(
        n.withColumn("__new", F.lit(True)), key, "full_outer"
    )
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("__old").isNull(), F.lit("insert"))
        .when(F.col("__new").isNull(), F.lit("delete"))
        .when(changed, F.lit("update"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull())


def partition_moves(snap: DataFrame, ro: DataFrame, rule: MergeRule = DEFAULT_RULE) -> DataFrame:
    """Keys whose current partition differs from their compacted base partition."""
    key, part = rule.key, rule.partition
    s = snap.select(key, F.col(part).alias("to_pt"))
    r = ro.select(key, F.col(part).alias("from_pt"))
    return (
        r.join(s, key)
        .where(~F.col("from_pt").eqNullSafe(F.col("to_pt")))
        .select(key, "from_pt", "to_pt")
    )


def partition_counts(snap: DataFrame, rule: MergeRule = DEFAULT_RULE) -> DataFrame:
    """Rows and keys per partition of a snapshot (equal: keys are unique)."""
    return snap.groupBy(rule.partition).agg(
        F.count("*").alias("rows"), F.count(rule.key).alias("keys")
    )
