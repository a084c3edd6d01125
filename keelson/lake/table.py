"""Keyed, partitioned Parquet tables with a commit timeline.

A table lives in one folder with three parts, all plain Parquet written by
Spark:

``base/_version=<n>/<part>=<v>/``
    Compacted rows.  Commit ``n`` (a copy-on-write commit or a compaction)
    rewrote partition ``v``; a partition's greatest completed version is its
    current base.  Rows keep the hidden columns of the commit that wrote them
    (``_commit`` and the table's tie-breakers).
``changes/_commit=<n>/``
    Merge-on-read only: the per-key winners of delta commit ``n``.  Pending
    while no compaction has folded them.
``timeline/c<n>-<state>/``
    One record per commit and state (INFLIGHT, then COMPLETED), written after
    the data it describes, with the partitions the commit wrote and their row
    counts.  A crash between the data and the record leaves files that no reader
    looks at; the retry takes the next number, and :meth:`LakeTable.removable`
    lists what was left.
``adopted/<n>/``
    Names files that stand in for the table's own up to some commit: those of
    a taken-over table, or the copy in ``purged/<n>/`` without purged keys.
``summary/<n>/``
    Stands in for the records of commits up to ``n``: which batches were
    committed (``batches``), what reads and writes still need (``state``) and,
    for time travel and reports, every commit (``history``).  A table has two
    summaries at most and the records since, however long it is written.

The driver only handles commit numbers and partition names; rows stay on the
executors.  One writer at a time per table is assumed.

Merges keep, per key, the row with the greatest ordering tuple
(:class:`~keelson.operators.snapshot.MergeRule`).  Because the winner decides
the partition, a copy-on-write commit rewrites the batch's partitions plus
the partitions its keys live in now, and records a zero count for any of
them that becomes empty, so a moved key never survives twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keelson.operators import snapshot as snap
from keelson.operators.snapshot import MergeRule
from keelson.operators.timeline import CLEAN, COMPACTION, COMPLETED, DELTA, committed_batches, counted_commits
from keelson.session import materialized

COMMIT = "commit"  # a copy-on-write commit
INFLIGHT = "INFLIGHT"

PARTITION_ENTRY = StructType(
    [
        StructField("pt", StringType()),
        StructField("is_null", BooleanType()),
        StructField("rows", LongType()),
        StructField("version", LongType()),
    ]
)
TIMELINE_SCHEMA = StructType(
    [
        StructField("commit_id", LongType()),
        StructField("instant", StringType()),
        StructField("table_name", StringType()),
        StructField("action", StringType()),
        StructField("state", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("completed_at", TimestampNTZType()),
        StructField("stream_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("partitions", ArrayType(PARTITION_ENTRY)),
        StructField("folds_log", BooleanType()),
    ]
)

# Folders written by this process; nothing else is ever deleted.
_WRITTEN_THIS_RUN: set[str] = set()


# Longest list of keys that is looked up by a filter instead of a join.
NAMED_KEYS = 256


def any_of(column: str, values: list) -> Column:
    """``column`` equals one of ``values``, put so that Parquet tests each value by itself."""
    tests = [F.col(column) == F.lit(v) for v in values] or [F.lit(False)]
    while len(tests) > 1:  # pairwise, as a long chain would nest too deeply
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) // 2 * 2 :]
    return tests[0]


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, p = _hadoop_fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def newest_folder(spark: SparkSession, path: str) -> int:
    """The greatest number that names a completely written folder in ``path``; 0 if none."""
    found = sorted(map(int, _folders(spark, path)), reverse=True)
    return next((n for n in found if path_exists(spark, f"{path}/{n}/_SUCCESS")), 0)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


@dataclass
class LakeTable:
    """A keyed, partitioned table at ``path``.

    ``schema`` holds the record columns; ``rule`` names the key, the
    partition column and the merge ordering, whose ``hidden`` columns
    (``_commit`` first) are stored with every row.  ``hidden_types`` gives
    the types of hidden columns other than ``_commit``.
    """

    spark: SparkSession
    path: str
    name: str
    schema: StructType
    rule: MergeRule
    merge_on_read: bool = False
    hidden_types: dict[str, DataType] = field(default_factory=lambda: {"_seq": LongType()})
    write_tasks: int | None = None
    compact_every: int | None = None
    retain_commits: int | None = None
    # Newest commits that keep a record of their own; older ones are folded
    # into a summary whenever twice as many records have piled up.
    keep_records: int = 20
    _timeline_cache: list[Row] | None = field(default=None, repr=False, compare=False)
    _folded_cache: tuple[int, list[Row]] | None = field(default=None, repr=False, compare=False)
    # Files of a taken-over table, read in place: base rows (with
    # ``_version``), log rows (with ``_commit``) and the last commit number
    # they cover.  Everything after it lives in this table's folder.
    inherited_base: DataFrame | None = field(default=None, repr=False, compare=False)
    inherited_changes: DataFrame | None = field(default=None, repr=False, compare=False)
    inherited_upto: int = 0
    # Whether each key lies in one current partition of those files.
    inherited_unique: bool = False

    def __post_init__(self) -> None:
        if self.inherited_base is None:
            self._read_inherited()

    def _read_inherited(self) -> None:
        """Read the files that the newest takeover or purge names, if there was one."""
        number = newest_folder(self.spark, f"{self.path}/adopted")
        if number:
            files = self.spark.read.parquet(f"{self.path}/adopted/{number}").first()
            self.inherited_base = self.spark.read.parquet(files["base"])
            self.inherited_changes = self.spark.read.parquet(files["changes"])
            self.inherited_upto, self.inherited_unique = files["upto"], files["unique"]

    def _inherit(self, base_path: str, changes_path: str, upto: int, unique: bool) -> None:
        """From now on, read everything up to commit ``upto`` from the given files."""
        number = newest_folder(self.spark, f"{self.path}/adopted") + 1
        files = self.spark.createDataFrame([(base_path, changes_path, upto, unique)], "base string, changes string, upto long, unique boolean")
        files.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/adopted/{number}")
        self._read_inherited()
        self.refresh()

    # ------------------------------------------------------------------ paths

    @property
    def base_dir(self) -> str:
        return f"{self.path}/base"

    @property
    def changes_dir(self) -> str:
        return f"{self.path}/changes"

    @property
    def timeline_dir(self) -> str:
        return f"{self.path}/timeline"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key(self) -> str:
        return self.rule.key

    @property
    def part(self) -> str:
        return self.rule.partition

    def _hidden_fields(self) -> list[StructField]:
        fields = [StructField("_commit", LongType())]
        for c in self.rule.hidden:
            if c != "_commit":
                fields.append(StructField(c, self.hidden_types[c]))
        return fields

    def _row_schema(self) -> StructType:
        return StructType([*self.schema.fields, *self._hidden_fields()])

    def _base_schema(self) -> StructType:
        data = [f for f in self._row_schema().fields if f.name != self.part]
        part_field = self.schema[self.part]
        return StructType([*data, StructField("_version", LongType()), part_field])

    def _changes_schema(self) -> StructType:
        data = [f for f in self._row_schema().fields if f.name != "_commit"]
        return StructType([*data, StructField("_commit", LongType())])

    # --------------------------------------------------------------- timeline

    def _folded(self) -> tuple[int, list[Row]]:
        """The last commit that the newest summary stands for (0: none), and its runs of batches."""
        if self._folded_cache is None:
            folder = f"{self.path}/summary"
            found = sorted(map(int, _folders(self.spark, folder)), reverse=True)
            upto = next((n for n in found if path_exists(self.spark, f"{folder}/{n}/batches/_SUCCESS")), 0)
            # As many rows as streams and gaps in their batches.
            runs = self.spark.read.parquet(f"{folder}/{upto}/batches").collect() if upto else []
            self._folded_cache = (upto, runs)
        return self._folded_cache

    def _records(self, upto: int) -> DataFrame:
        """One row per commit after ``upto`` at its latest state, from the commits' own records."""
        names = _folders(self.spark, self.timeline_dir)
        names = [n for n in names if (int(n[1:].split("-")[0]) > upto if n[1:2].isdigit() else self.inherited_upto > upto)]
        if not names:
            return self.spark.createDataFrame([], TIMELINE_SCHEMA)
        raw = self.spark.read.schema(TIMELINE_SCHEMA).parquet(*[f"{self.timeline_dir}/{n}" for n in names]).where(F.col("commit_id") > upto)
        rank = F.when(F.col("state") == COMPLETED, 2).when(F.col("state") == INFLIGHT, 1).otherwise(0)
        latest = raw.groupBy("commit_id").agg(
            F.max_by(F.struct(*[F.col(c) for c in TIMELINE_SCHEMA.fieldNames()]), rank).alias("r")
        )
        return latest.select("r.*")

    def _summary(self, part: str) -> DataFrame:
        return self.spark.read.schema(TIMELINE_SCHEMA).parquet(f"{self.path}/summary/{self._folded()[0]}/{part}")

    def timeline(self) -> DataFrame:
        """One row per commit at its latest state, folded ones included."""
        upto, _ = self._folded()
        recent = self._records(upto)
        return self._summary("history").unionByName(recent) if upto else recent

    def committed_batches(self) -> DataFrame:
        """Runs of committed batches that the newest summary stands for."""
        upto, runs = self._folded()
        schema = "stream_id string, first_batch long, last_batch long, first_commit long, last_commit long"
        return self.spark.createDataFrame([tuple(r) for r in runs], schema)

    def commits(self) -> DataFrame:
        """The timeline without the per-commit partition lists."""
        return self.timeline().drop("partitions")

    def _timeline_rows(self) -> list[Row]:
        """What current reads and writes need of the timeline.

        That is the newest summary's state and the records since, whose number
        doesn't grow with the table's age.  The table is its own only writer, so
        the rows are read once and then kept current by every record this object
        writes.
        """
        if self._timeline_cache is None:
            upto, _ = self._folded()
            recent = self._records(upto)
            self._timeline_cache = (self._summary("state").unionByName(recent) if upto else recent).collect()
        return list(self._timeline_cache)

    def _rows_at(self, commit: int | None) -> list[Row]:
        """The timeline's rows for a read as of ``commit``; old ones come from the history."""
        if commit is not None and commit <= self._folded()[0]:
            return self.timeline().where(F.col("commit_id") <= commit).collect()
        return self._timeline_rows()

    def refresh(self) -> None:
        """Forget the cached timeline, e.g. after another process committed."""
        self._timeline_cache = None
        self._folded_cache = None

    def fold_timeline(self, keep: int | None = None) -> int | None:
        """Replace the records of all but the ``keep`` newest completed commits by a summary.

        Commits that never finished go along with the ones around them, as no
        writer takes them up again.  Returns the last commit folded, or None if
        there is nothing new to fold.  Records that this process wrote are
        deleted, those of earlier ones are no longer read.
        """
        keep = self.keep_records if keep is None else keep
        rows, (before, _) = self._timeline_rows(), self._folded()
        done = sorted(r["commit_id"] for r in rows if r["state"] == COMPLETED)
        if len(done) <= keep or done[-keep - 1] <= before:
            return None
        upto = done[-keep - 1]
        folder = f"{self.path}/summary/{upto}"
        old = self.timeline().where(F.col("commit_id") <= upto)
        old.coalesce(1).write.mode("overwrite").parquet(f"{folder}/history")
        state = self.spark.createDataFrame(self._state(rows, upto), TIMELINE_SCHEMA)
        state.coalesce(1).write.mode("overwrite").parquet(f"{folder}/state")
        # Written last: a summary counts once this is complete.
        history = self.spark.read.schema(TIMELINE_SCHEMA).parquet(f"{folder}/history")
        committed_batches(history, (DELTA, COMMIT)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batches")
        _WRITTEN_THIS_RUN.add(folder)
        self.refresh()
        # The summary before stays for readers that have begun with it.
        outdated = [f"{self.path}/summary/{n}" for n in _folders(self.spark, f"{self.path}/summary") if int(n) < before]
        outdated += [f"{self.timeline_dir}/{n}" for n in _folders(self.spark, self.timeline_dir) if n[1:2].isdigit() and int(n[1:].split("-")[0]) <= upto]
        for path in _WRITTEN_THIS_RUN.intersection(outdated):
            _delete_path(self.spark, path)
            _WRITTEN_THIS_RUN.discard(path)
        return upto

    def _state(self, rows: list[Row], upto: int) -> list[Row]:
        """Rows up to ``upto`` that later reads and writes need: the log that waits
        for compaction, the last compaction of the log, and versions not removed."""
        counted = self._counted_ids(rows)
        removed = {(bool(e["is_null"]), e["pt"], e["version"]) for r in counted if r["action"] == CLEAN and r["commit_id"] <= upto for e in r["partitions"] or []}
        pending = set(self._pending_ids(rows, upto))
        folding = max((r["commit_id"] for r in counted if r["folds_log"] and r["commit_id"] <= upto), default=0)
        out = []
        for r in counted:
            held = []
            if r["action"] in (COMMIT, COMPACTION):
                held = [e for e in r["partitions"] or [] if (bool(e["is_null"]), e["pt"], e["version"]) not in removed]
            if r["commit_id"] <= upto and (held or r["commit_id"] in pending or r["commit_id"] == folding):
                out.append(Row(**{**r.asDict(), "partitions": held}))
        return out

    def _fold_when_long(self) -> None:
        own = max(self._folded()[0], self.inherited_upto)
        if sum(r["commit_id"] > own for r in self._timeline_rows()) >= 2 * self.keep_records:
            self.fold_timeline()

    def _write_record(self, record: dict) -> None:
        full = {f: record.get(f) for f in TIMELINE_SCHEMA.fieldNames()}
        row = Row(**full)
        df = self.spark.createDataFrame([row], TIMELINE_SCHEMA)
        target = f"{self.timeline_dir}/c{record['commit_id']}-{record['state']}"
        df.coalesce(1).write.mode("overwrite").parquet(target)
        _WRITTEN_THIS_RUN.add(target)
        if self._timeline_cache is not None:
            rank = {COMPLETED: 2, INFLIGHT: 1}
            kept = [r for r in self._timeline_cache if r["commit_id"] != record["commit_id"]]
            old = [r for r in self._timeline_cache if r["commit_id"] == record["commit_id"]]
            best = max(old + [row], key=lambda r: rank.get(r["state"], 0))
            self._timeline_cache = kept + [best]

    def _next_commit(self, rows: list[Row]) -> tuple[int, str]:
        last_id = max((r["commit_id"] for r in rows), default=0)
        last_instant = max((r["instant"] for r in rows), default="")
        instant = _now().strftime("%Y%m%d%H%M%S")
        if instant <= last_instant:
            later = _dt.datetime.strptime(last_instant, "%Y%m%d%H%M%S") + _dt.timedelta(seconds=1)
            instant = later.strftime("%Y%m%d%H%M%S")
        # Numbers rise past unfinished commits too; readers never look at an
        # unfinished commit's files.
        return last_id + 1, instant

    def _is_folded(self, stream_id: str | None, batch_id: int | None) -> bool:
        if stream_id is None or batch_id is None:
            return False
        return any(r["stream_id"] == stream_id and r["first_batch"] <= batch_id <= r["last_batch"] for r in self._folded()[1])

    def _counted_ids(self, rows: list[Row]) -> list[Row]:
        upto = self._folded()[0]
        seen: set[tuple[str, int]] = set()
        out = []
        for r in sorted(rows, key=lambda r: r["commit_id"]):
            if r["state"] != COMPLETED:
                continue
            if r["action"] == DELTA and r["stream_id"] is not None and r["batch_id"] is not None:
                k = (r["stream_id"], r["batch_id"])
                if k in seen or (r["commit_id"] > upto and self._is_folded(*k)):
                    continue
                seen.add(k)
            out.append(r)
        return out

    def last_commit(self) -> int:
        """Number of the newest commit, maintenance included."""
        return max((r["commit_id"] for r in self._timeline_rows()), default=0)

    def rewritten_since(self, commit: int) -> set[tuple[bool, str | None]]:
        """Partitions that got a new base version after ``commit``."""
        counted = [r for r in self._counted_ids(self._timeline_rows()) if r["action"] in (COMMIT, COMPACTION)]
        return {(bool(e["is_null"]), e["pt"]) for r in counted for e in r["partitions"] or [] if e["version"] > commit}

    def already_committed(self, stream_id: str, batch_id: int, rows: list[Row] | None = None) -> bool:
        """True when this stream's batch is already a completed commit."""
        rows = self._timeline_rows() if rows is None else rows
        return self._is_folded(stream_id, batch_id) or any(
            r["state"] == COMPLETED and r["stream_id"] == stream_id and r["batch_id"] == batch_id
            for r in rows
        )

    # ------------------------------------------------------------------ reads

    def _versions(self, rows: list[Row], upto: int | None = None) -> dict[tuple[bool, str | None], int]:
        """Current base version per partition (at or below ``upto``)."""
        cleaned: set[tuple[bool, str | None, int]] = set()
        written: dict[tuple[bool, str | None], list[tuple[int, int]]] = {}
        for r in self._counted_ids(rows):
            for e in r["partitions"] or []:
                k = (bool(e["is_null"]), e["pt"])
                if r["action"] == CLEAN:
                    cleaned.add((*k, e["version"]))
                elif r["action"] in (COMMIT, COMPACTION):
                    written.setdefault(k, []).append((e["version"], e["rows"]))
        current = {}
        for k, vs in written.items():
            eligible = [v for v in vs if upto is None or v[0] <= upto]
            if not eligible:
                continue
            version, count = max(eligible)
            if (*k, version) in cleaned:
                raise RuntimeError(
                    f"table {self.name}: base version {version} of partition {k[1]!r} was removed by retention"
                )
            if count > 0:
                current[k] = version
        return current

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _version_filter(self, versions: dict[tuple[bool, str | None], int]) -> Column:
        """Rows of the given (partition, version) pairs: a map from partition
        name to version, plus the NULL partition."""
        named = {k[1]: v for k, v in versions.items() if not k[0]}
        null_version = next((v for k, v in versions.items() if k[0]), None)
        pred = F.lit(False)
        if named:
            version_of = F.create_map(*[F.lit(x) for kv in named.items() for x in kv])
            pred = pred | (F.element_at(version_of, F.col(self.part)) == F.col("_version"))
        if null_version is not None:
            pred = pred | (F.col(self.part).isNull() & (F.col("_version") == null_version))
        return pred

    def current_base(self, rows: list[Row] | None = None, upto: int | None = None) -> DataFrame:
        """Rows of every partition's current base version.

        The (partition, version) pairs come from the timeline and become a
        filter on partition columns only, so Spark lists only the folders of
        current versions and prunes replaced partitions before reading a file.  Versions of a taken-over table are read from
        its own files in place.
        """
        rows = self._timeline_rows() if rows is None else rows
        current = self._versions(rows, upto)
        schema = self._base_schema()
        own = {k: v for k, v in current.items() if v > self.inherited_upto}
        inherited = {k: v for k, v in current.items() if v <= self.inherited_upto}
        parts = []
        if own:
            folders = [f"{self.base_dir}/_version={v}" for v in sorted(set(own.values()))]
            df = self.spark.read.schema(schema).option("basePath", self.base_dir).parquet(*folders)
            parts.append(df.where(self._version_filter(own)))
        if inherited and self.inherited_base is not None:
            df = _conform(self.inherited_base, schema)
            parts.append(df.where(self._version_filter(inherited)))
        if not parts:
            return self._empty(schema)
        out = parts[0]
        for more in parts[1:]:
            out = out.unionByName(more)
        return out

    def _log_rows(self, ids: list[int]) -> DataFrame:
        """Log rows of the given commits, from this folder or the taken-over files."""
        schema = self._changes_schema()
        own = [i for i in ids if i > self.inherited_upto]
        inherited = [i for i in ids if i <= self.inherited_upto]
        parts = []
        if own:
            folders = [f"{self.changes_dir}/_commit={i}" for i in own]
            parts.append(self.spark.read.schema(schema).option("basePath", self.changes_dir).parquet(*folders))
        if inherited and self.inherited_changes is not None:
            df = _conform(self.inherited_changes, schema)
            parts.append(df.where(F.col("_commit").isin(inherited)))
        if not parts:
            return self._empty(schema)
        out = parts[0]
        for more in parts[1:]:
            out = out.unionByName(more)
        return out

    def _pending_ids(self, rows: list[Row], upto: int | None = None) -> list[int]:
        """Counted delta commits after the last compaction that folded the log.

        Compactions of a taken-over table are not known to have folded every
        earlier log record, so their log stays pending until a compaction of
        this table folds it.
        """
        counted = self._counted_ids(rows)
        last_compaction = max(
            (
                r["commit_id"]
                for r in counted
                if r["action"] == COMPACTION
                and r["folds_log"]
                and (upto is None or r["commit_id"] <= upto)
            ),
            default=0,
        )
        return [
            r["commit_id"]
            for r in counted
            if r["action"] == DELTA and r["commit_id"] > last_compaction and (upto is None or r["commit_id"] <= upto)
        ]

    def pending_changes(self, rows: list[Row] | None = None, upto: int | None = None) -> DataFrame:
        """Log rows of counted delta commits not yet folded into the base."""
        rows = self._timeline_rows() if rows is None else rows
        return self._log_rows(self._pending_ids(rows, upto))

    def _columns_all(self) -> list[str]:
        return [*self.columns, *[f.name for f in self._hidden_fields()]]

    def _base_is_unique(self, rows: list[Row], upto: int | None = None) -> bool:
        """True when this table wrote its base from the start.

        Its commits rewrite every partition that holds a key they write, so
        a key then sits in exactly one current partition.  A taken-over base
        may list a moved key in two partitions, and rewriting each of them on
        its own keeps both rows.
        """
        return self.inherited_upto == 0 or self.inherited_unique

    def snapshot(self, upto: int | None = None, hidden: bool = False) -> DataFrame:
        """Current row per key (merge-on-read: base merged with pending changes).

        When the base holds each key once, only base rows whose key has
        pending changes take part in the merge; the rest pass straight
        through, so a read shuffles the pending keys' rows instead of the
        whole base.  Spark broadcasts the pending key list when it measures
        it small.
        """
        rows = self._rows_at(upto)
        cols = self._columns_all()
        base = self.current_base(rows, upto).select(*cols)
        if not self.merge_on_read or not self._pending_ids(rows, upto):
            out = base if self._base_is_unique(rows, upto) else self.rule.merge(base)
            return out if hidden else out.select(*self.columns)
        pending = self.pending_changes(rows, upto).select(*cols)
        if self._base_is_unique(rows, upto):
            keys = pending.select(self.key).distinct()
            untouched = base.join(keys, self.key, "left_anti")
            touched = base.join(keys, self.key, "left_semi")
            out = untouched.unionByName(self.rule.merge(touched.unionByName(pending)))
        else:
            out = self.rule.merge(base.unionByName(pending))
        return out if hidden else out.select(*self.columns)

    def read_optimized(self, hidden: bool = False) -> DataFrame:
        """Only compacted base data (the snapshot of a copy-on-write table)."""
        rows = self._timeline_rows()
        cur = self.current_base(rows).select(*self._columns_all(), "_version")
        out = cur if self._base_is_unique(rows) else self.rule.merge(cur, extra=("_version",))
        return out if hidden else out.select(*self.columns)

    def incremental(self, start: str | int, hidden: bool = False) -> DataFrame:
        """Current rows of keys whose winner was written at or after ``start``."""
        since, rows = snap.start_commit(self.commits(), start), self._timeline_rows()
        if self.merge_on_read:
            cols = self._columns_all()
            stored = self.current_base(rows).select(*cols).unionByName(self.pending_changes(rows).select(*cols))
            out = snap.changed_since(stored, since, self.rule)
        else:
            out = self.snapshot(hidden=True).where(F.col("_commit") >= since)
        return out if hidden else out.select(*self.columns)

    def commit_rows(self, start: int = 0) -> DataFrame:
        """Rows each counted delta commit wrote, from commit ``start`` on, unmerged."""
        return self._log_rows(self.delta_commits(start))

    def delta_commits(self, start: int | str = 0, after: int = 0) -> list[int]:
        """Counted delta commits after number ``after`` and from ``start`` on, in order.

        ``start`` is a commit number, or an instant ``yyyyMMddHHmmss``, which
        compares as text.
        """
        by, since = ("instant" if isinstance(start, str) else "commit_id"), max(after + 1, start if isinstance(start, int) else 0)
        rows = self._timeline_rows() if since > self._folded()[0] else self.timeline().collect()
        return [r["commit_id"] for r in self._counted_ids(rows) if r["action"] == DELTA and r["commit_id"] > after and r[by] >= start]

    # ----------------------------------------------------------------- writes

    def _key_guard(self, df: DataFrame) -> DataFrame:
        """Fail the commit on a NULL key instead of storing it.

        Ingest jobs quarantine such records before they reach a table, so a
        NULL key here is a caller's error.
        """
        k = F.col(self.key)
        return df.withColumn(
            self.key,
            F.when(k.isNull(), F.raise_error(F.lit(f"NULL key in table {self.name}"))).otherwise(k),
        )

    def _prepare(self, batch: DataFrame, commit_id: int) -> DataFrame:
        cols = [F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.columns]
        extra = [
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in self._hidden_fields()
            if f.name != "_commit"
        ]
        rows = batch.select(*cols, F.lit(commit_id).cast("bigint").alias("_commit"), *extra)
        if self.part in self.columns:
            p = F.col(self.part)
            rows = rows.withColumn(self.part, F.when(p.cast("string") != "", p))
        return self.rule.merge(self._key_guard(rows))

    def _writer_input(self, df: DataFrame, by: str | None) -> DataFrame:
        """Rows grouped for writing: each writer task gets whole partitions.

        With ``write_tasks`` the rows are hashed into that many tasks by the
        partition column.  Otherwise adaptive execution sizes the tasks
        (``rebalance``): small partitions are packed together, and a large one
        is split across tasks instead of loading one writer.
        """
        if self.write_tasks:
            return df.repartition(self.write_tasks, *([by] if by else []))
        return df.hint("rebalance", *([by] if by else []))

    def _partition_filter(self, names: Iterable[tuple[bool, str | None]]) -> Column:
        names = list(names)
        plain = [n for is_null, n in names if not is_null]
        pred = F.col(self.part).isin(plain) if plain else F.lit(False)
        if any(is_null for is_null, _ in names):
            pred = pred | F.col(self.part).isNull()
        return pred

    def _distinct_partitions(self, df: DataFrame) -> set[tuple[bool, str | None]]:
        # One row per partition name: metadata-sized.
        return {
            (r[0] is None, r[0]) for r in df.select(self.part).distinct().collect()
        }

    def _partitions_of(self, stored: DataFrame, keys: DataFrame) -> set[tuple[bool, str | None]]:
        """Partitions that hold any of ``keys`` now.

        A short list of keys becomes a filter that Parquet answers from the
        Bloom filters of its row groups, most of which are then never read.
        """
        few = [r[0] for r in keys.limit(NAMED_KEYS + 1).collect()]
        if len(few) > NAMED_KEYS:
            return self._distinct_partitions(stored.join(keys, self.key, "left_semi"))
        return self._distinct_partitions(stored.where(any_of(self.key, few)))

    def _written_counts(self, folder: str) -> dict[tuple[bool, str | None], int]:
        """Rows per partition of a folder just written (one row per partition)."""
        try:
            df = (
                self.spark.read.schema(StructType([self.schema[self.part]]))
                .option("basePath", folder)
                .parquet(folder)
            )
        except AnalysisException:
            return {}
        return _partition_counts(df, self.part)

    def _rewrite(
        self,
        incoming: DataFrame,
        commit_id: int,
        rows: list[Row],
        full: bool,
        unique: bool = False,
        cached: bool = False,
    ) -> list[dict]:
        """Merge ``incoming`` into the base and write version ``commit_id``.

        Rewrites the incoming rows' partitions and those that hold their keys
        now (all current partitions when ``full``).  The incoming rows are kept
        while that is found out, so they are computed once, unless the caller has
        ``cached`` them.  ``unique`` tells that they hold each key once.  Returns
        the partition entries of the new version, zero counts included.
        """
        if not cached:
            incoming = incoming.persist()
        try:
            if unique and not self._versions(rows):
                return self._write_first(incoming, commit_id)
            return self._rewrite_kept(incoming, commit_id, rows, full)
        finally:
            if not cached:
                incoming.unpersist()

    def _rewrite_kept(self, incoming: DataFrame, commit_id: int, rows: list[Row], full: bool) -> list[dict]:
        stored = self.current_base(rows).select(*self._columns_all())
        touched = self._distinct_partitions(incoming)
        if full:
            touched |= set(self._versions(rows))
        else:
            keys = incoming.select(self.key).distinct()
            touched |= self._partitions_of(stored, keys)
        if not touched:
            return []
        old = stored.where(self._partition_filter(touched))
        merged = self.rule.merge(old.unionByName(incoming.select(*self._columns_all())))
        counts = self._written_counts(self._write_version(merged, commit_id))
        return _version_entries({k: counts.get(k, 0) for k in touched}, commit_id)

    def _write_first(self, incoming: DataFrame, commit_id: int) -> list[dict]:
        """Write version ``commit_id`` of a table without stored rows.

        There is nothing to look up or to merge with, and the rows are counted
        where they are kept instead of in the files.
        """
        counts = _partition_counts(incoming, self.part)
        if counts:
            self._write_version(incoming.select(*self._columns_all()), commit_id)
        return _version_entries(counts, commit_id)

    def _write_version(self, rows: DataFrame, commit_id: int) -> str:
        out_dir = f"{self.base_dir}/_version={commit_id}"
        writer = self._writer_input(rows, self.part).write.mode("overwrite").partitionBy(self.part)
        writer = writer.option(f"parquet.bloom.filter.enabled#{self.key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
        writer.parquet(out_dir)
        _WRITTEN_THIS_RUN.add(out_dir)
        return out_dir

    def _record(
        self,
        commit_id,
        instant,
        action,
        started,
        entries,
        stream_id=None,
        batch_id=None,
        state=COMPLETED,
        folds_log=None,
    ):
        self._write_record(
            {
                "commit_id": commit_id,
                "instant": instant,
                "table_name": self.name,
                "action": action,
                "state": state,
                "requested_at": started,
                "completed_at": _now() if state == COMPLETED else None,
                "stream_id": stream_id,
                "batch_id": batch_id,
                "partitions": [Row(**e) for e in entries],
                "folds_log": folds_log,
            }
        )

    def newest(self, batch: DataFrame) -> DataFrame:
        """The rows that :meth:`upsert` stores of ``batch``: the newest per key, in the table's types."""
        return self._prepare(batch, 0)

    def upsert(self, batch: DataFrame, stream_id: str | None = None, batch_id: int | None = None, merged: bool = False) -> int | None:
        """Write one batch as one commit; returns its number, or None if skipped.

        A batch of a stream that is already committed (same ``stream_id`` and
        ``batch_id``) is skipped, which makes a replayed micro-batch harmless.
        Copy-on-write rewrites the touched partitions as a new base version;
        merge-on-read appends the batch's per-key winners as a delta commit
        and then compacts and cleans as configured.  ``merged`` tells that the
        batch comes from :meth:`newest` and is cached, so that neither is done again.
        """
        rows = self._timeline_rows()
        if stream_id is not None and self.already_committed(stream_id, batch_id, rows):
            return None
        commit_id, instant = self._next_commit(rows)
        started = _now()
        prepared = batch.withColumn("_commit", F.lit(commit_id).cast("bigint")) if merged else self._prepare(batch, commit_id)
        if self.merge_on_read:
            self._record(commit_id, instant, DELTA, started, [], stream_id, batch_id, INFLIGHT)
            out_dir = f"{self.changes_dir}/_commit={commit_id}"
            data = self._writer_input(prepared.drop("_commit"), None)
            data.write.mode("overwrite").parquet(out_dir)
            _WRITTEN_THIS_RUN.add(out_dir)
            counts = self._written_counts(out_dir)
            entries = [
                {"pt": n, "is_null": is_null, "rows": c, "version": None}
                for (is_null, n), c in sorted(counts.items(), key=lambda t: (t[0][0], t[0][1] or ""))
            ]
            self._record(commit_id, instant, DELTA, started, entries, stream_id, batch_id)
            self._after_delta()
        else:
            self._record(commit_id, instant, COMMIT, started, [], stream_id, batch_id, INFLIGHT)
            entries = self._rewrite(prepared, commit_id, rows, full=False, unique=True, cached=merged)
            self._record(commit_id, instant, COMMIT, started, entries, stream_id, batch_id)
            if self.retain_commits is not None:
                self.clean(self.retain_commits)
        self._fold_when_long()
        return commit_id

    def _after_delta(self) -> None:
        if self.compact_every:
            rows = self._timeline_rows()
            if len(self._pending_ids(rows)) >= self.compact_every:
                self.compact()
        if self.retain_commits is not None:
            self.clean(self.retain_commits)

    def compact(self, full: bool = False) -> int | None:
        """Fold pending changes into a new base version; the snapshot is unchanged.

        Only partitions that the pending keys touch are rewritten, unless
        ``full`` asks for every partition.  Returns the compaction's number.
        """
        rows = self._timeline_rows()
        pending = self.pending_changes(rows)
        if not self._pending_ids(rows) and not full:
            return None
        commit_id, instant = self._next_commit(rows)
        started = _now()
        self._record(commit_id, instant, COMPACTION, started, [], state=INFLIGHT)
        # A delta commit of this table holds each key once.
        unique = self.inherited_upto == 0 and len(self._pending_ids(rows)) == 1
        entries = self._rewrite(pending.select(*self._columns_all()), commit_id, rows, full, unique)
        self._record(commit_id, instant, COMPACTION, started, entries, folds_log=True)
        return commit_id

    def expired_versions(self, retain: int, rows: list[Row] | None = None) -> list[tuple[bool, str | None, int]]:
        """(partition, version) pairs beyond the newest ``retain + 1`` of each partition."""
        rows = self._timeline_rows() if rows is None else rows
        cleaned: set[tuple[bool, str | None, int]] = set()
        versions: dict[tuple[bool, str | None], set[int]] = {}
        for r in self._counted_ids(rows):
            for e in r["partitions"] or []:
                k = (bool(e["is_null"]), e["pt"])
                if r["action"] == CLEAN:
                    cleaned.add((*k, e["version"]))
                elif r["action"] in (COMMIT, COMPACTION):
                    versions.setdefault(k, set()).add(e["version"])
        out = []
        for k, vs in versions.items():
            for v in sorted(vs, reverse=True)[retain + 1 :]:
                if (*k, v) not in cleaned:
                    out.append((*k, v))
        return out

    def removable(self) -> DataFrame:
        """Files in this table's folder that no read needs: ``reason, pt, commit_id, file, rows``.

        ``expired`` versions are those that retention gave up but another process
        wrote; ``rolled_back`` and ``unknown`` data belongs to commits that never
        finished or have no record, ``replayed`` data to batches committed
        twice.  ``purged`` files were replaced when persons were purged, whose
        rows they still hold.  Nothing is removed; that is left to an operator.
        """
        commits = self.timeline()
        entries = commits.select("commit_id", "action", "state", F.inline("partitions"))
        removed = entries.where(F.col("action") == CLEAN).select(F.coalesce("pt", F.lit("")).alias("__pt"), F.col("version").alias("commit_id"), F.lit(True).alias("__removed"))
        counted = counted_commits(commits).select("commit_id", F.lit(True).alias("__counted"))
        found = self.spark.createDataFrame([], f"pt {self.schema[self.part].dataType.simpleString()}, commit_id long, file string")
        for folder, column, schema in ((self.base_dir, "_version", self._base_schema()), (self.changes_dir, "_commit", self._changes_schema())):
            if path_exists(self.spark, folder):
                rows = self.spark.read.schema(schema).parquet(folder)
                found = found.unionByName(rows.select(F.col(self.part).alias("pt"), F.col(column).alias("commit_id"), F.input_file_name().alias("file")))
        files = found.groupBy("pt", "commit_id", "file").agg(F.count("*").alias("rows")).withColumn("__pt", F.coalesce(F.col("pt").cast("string"), F.lit("")))
        known = files.join(commits.select("commit_id", "state"), "commit_id", "left").join(counted, "commit_id", "left").join(removed.distinct(), ["__pt", "commit_id"], "left")
        reason = (
            F.when(F.col("commit_id") <= self.inherited_upto, "purged")
            .when(F.col("__removed") & F.col("file").contains("/_version="), "expired")
            .when(F.col("__counted"), None)
            .when(F.col("state").isNull(), "unknown")
            .when(F.col("state") == COMPLETED, "replayed")
            .otherwise("rolled_back")
        )
        return known.select(reason.alias("reason"), F.col("pt").cast("string").alias("pt"), "commit_id", "file", "rows").where("reason is not null")

    def clean(self, retain: int) -> int | None:
        """Expire base versions beyond the newest ``retain + 1`` per partition.

        First records a clean commit listing them, so that readers that need one
        get an error even if this stops halfway, and then deletes the folders of
        expired versions that this process wrote.  Log records and each partition's current version are kept.
        """
        rows = self._timeline_rows()
        expired = self.expired_versions(retain, rows)
        if not expired:
            return None
        commit_id, instant = self._next_commit(rows)
        started = _now()
        entries = [{"pt": n, "is_null": is_null, "rows": None, "version": v} for is_null, n, v in expired]
        self._record(commit_id, instant, CLEAN, started, entries)
        for is_null, name, version in expired:
            folder = f"{self.base_dir}/_version={version}"
            if folder in _WRITTEN_THIS_RUN:
                value = "__HIVE_DEFAULT_PARTITION__" if is_null else _escape_path_name(name)
                _delete_path(self.spark, f"{folder}/{self.part}={value}")
        return commit_id

    def _stored_rows(self, log: bool) -> DataFrame:
        """All base or log rows, of every version and commit, also those that no read counts."""
        folder, number, schema, inherited = (
            (self.changes_dir, "_commit", self._changes_schema(), self.inherited_changes)
            if log
            else (self.base_dir, "_version", self._base_schema(), self.inherited_base)
        )
        rows = self._empty(schema)
        if path_exists(self.spark, folder):
            rows = self.spark.read.schema(schema).parquet(folder).where(F.col(number) > self.inherited_upto)
        if inherited is None:
            return rows
        types = {f.name: f.dataType for f in schema}
        old = inherited.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in inherited.columns])
        return old.unionByName(rows, allowMissingColumns=True)

    def purge_inactive(self, start: str | int) -> DataFrame:
        """Remove for good every key that no commit has written since ``start``.

        ``start`` is a commit number or an instant, as for :meth:`incremental`.
        Returns the purged keys with ``last_commit, base_rows, log_rows``.

        All versions and log records are copied without these keys' rows, and
        the table reads the copy from then on, time travel included.  Until the
        copy is complete, it reads the old files.  Those written by this process
        are then deleted; :meth:`removable` lists the others, and files of a
        taken-over table stay with their owner.  A catalog that serves the table
        still holds the old rows until the table is fully compacted and synced.
        """
        wide = self.reopened()
        base, log = wide._stored_rows(log=False), wide._stored_rows(log=True)
        # Written first: the list decides what is removed, so it must not change while rows are copied.
        gone = materialized(snap.inactive_keys(base, log, self.commits(), start, self.rule), "inactive-keys")
        if gone.isEmpty():
            return gone
        copy = f"{self.path}/purged/{newest_folder(self.spark, f'{self.path}/adopted') + 1}"
        for name, number, rows in (("base", "_version", base), ("changes", "_commit", log)):
            kept = rows.join(gone.select(self.key), self.key, "left_anti")
            # In order of commits, so that reads skip the row groups of others.
            kept.sortWithinPartitions(number).write.mode("overwrite").parquet(f"{copy}/{name}")
        self._inherit(f"{copy}/base", f"{copy}/changes", self.last_commit(), self._base_is_unique(self._timeline_rows()))
        outdated = [p for p in _WRITTEN_THIS_RUN if p.startswith((f"{self.base_dir}/", f"{self.changes_dir}/", f"{self.path}/purged/"))]
        for path in outdated:
            _delete_path(self.spark, path)
            _WRITTEN_THIS_RUN.discard(path)
        _WRITTEN_THIS_RUN.add(copy)
        return gone

    def with_column(self, name: str, data_type: DataType) -> "LakeTable":
        """The table widened by one column; rows written before read it as NULL.

        Parquet files without the column yield NULL under the wider read
        schema, so no existing file is rewritten.  The wider schema is stored
        with the table, for :meth:`reopened`.
        """
        wide = self._widened([StructField(name, data_type)])
        folder = f"{self.path}/schema/{len(wide.schema)}-columns"
        self.spark.createDataFrame([], wide.schema).write.mode("overwrite").parquet(folder)
        return wide

    def reopened(self) -> "LakeTable":
        """The table with every column that was added to it, by any process."""
        folder = f"{self.path}/schema"
        if not path_exists(self.spark, folder):
            return self
        stored = self.spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(folder).schema
        return self._widened([f for f in stored if f.name not in self.columns])

    def _widened(self, added: list[StructField]) -> "LakeTable":
        rule = replace(self.rule, columns=(*self.rule.columns, *[f.name for f in added]))
        return replace(self, schema=StructType([*self.schema.fields, *added]), rule=rule)

    # ------------------------------------------------------------------ adopt

    def adopt(self, base_path: str, changes_path: str, commits: DataFrame) -> None:
        """Take over an existing table: its base versions, log and timeline.

        The paths name Parquet tables.  Base rows carry ``_version`` (the compaction that wrote them) and
        ``changes`` rows ``_commit``; ``commits`` is the timeline.  Their files
        are read in place and never written or removed; only the timeline,
        with the per-version partition counts (one aggregate over ``base``),
        and where the files lie is recorded in this table's folder, and new
        commits are numbered after the taken-over ones.
        """
        base, changes = self.spark.read.parquet(base_path), self.spark.read.parquet(changes_path)
        counts = base.groupBy("_version", self.part).count().collect()
        per_version: dict[int, list[dict]] = {}
        for r in counts:
            per_version.setdefault(r["_version"], []).append(
                {"pt": r[self.part], "is_null": r[self.part] is None, "rows": r["count"], "version": r["_version"]}
            )
        change_counts = changes.groupBy("_commit", self.part).count().collect()
        per_commit: dict[int, list[dict]] = {}
        for r in change_counts:
            per_commit.setdefault(r["_commit"], []).append(
                {"pt": r[self.part], "is_null": r[self.part] is None, "rows": r["count"], "version": None}
            )
        records = []
        for c in commits.collect():
            d = {f: c[f] if f in c.__fields__ else None for f in TIMELINE_SCHEMA.fieldNames()}
            d["table_name"] = self.name
            entries = per_version.get(c["commit_id"], []) if c["action"] == COMPACTION else per_commit.get(c["commit_id"], [])
            d["partitions"] = [Row(**e) for e in entries]
            records.append(Row(**d))
        self.spark.createDataFrame(records, TIMELINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.timeline_dir}/adopted"
        )
        upto = max([r["commit_id"] for r in records] + list(per_version) + list(per_commit) + [0])
        self._inherit(base_path, changes_path, upto, unique=False)


def _partition_counts(df: DataFrame, part: str) -> dict[tuple[bool, str | None], int]:
    return {(r[0] is None, r[0]): r[1] for r in df.groupBy(part).count().collect()}


def _version_entries(counts: dict[tuple[bool, str | None], int], version: int) -> list[dict]:
    return [
        {"pt": name, "is_null": is_null, "rows": counts[is_null, name], "version": version}
        for is_null, name in sorted(counts, key=lambda t: (t[0], t[1] or ""))
    ]


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` under ``schema``: columns by name, missing ones (added later) NULL."""
    have = set(df.columns)
    return df.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            if f.name in have
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _escape_path_name(value: str) -> str:
    """Spark's escaping of a partition value in a folder name."""
    out = []
    for ch in value:
        if ord(ch) < 0x20 or ch in '"#%\'*/:=?\\\x7f{[]^':
            out.append("%{:02X}".format(ord(ch)))
        else:
            out.append(ch)
    return "".join(out)


def text_table(
    spark: SparkSession,
    path: str,
    name: str,
    schema: StructType,
    *,
    key: str = "uuid",
    partition: str = "pt",
    ordering: str | None = "dt",
    merge_on_read: bool = False,
    arrival: Sequence[str] = ("_ts", "_part", "_off"),
    **options,
) -> LakeTable:
    """A table fed from a topic: ties between equal ordering values go to the
    later arrival ``(timestamp, partition, offset)``, stored as hidden
    ``_ts, _part, _off``; without an ordering field the last arrival wins.
    The ordering column compares as text when it is a string column."""
    from pyspark.sql.types import IntegerType

    order = tuple(([ordering] if ordering else []) + list(arrival))
    as_text = (ordering,) if ordering and isinstance(schema[ordering].dataType, StringType) else ()
    rule = MergeRule(
        key=key,
        partition=partition,
        columns=tuple(f.name for f in schema.fields),
        order=order,
        as_text=as_text,
        hidden=("_commit", *arrival),
    )
    types = {"_ts": LongType(), "_part": IntegerType(), "_off": LongType()}
    return LakeTable(
        spark,
        path,
        name,
        schema,
        rule,
        merge_on_read=merge_on_read,
        hidden_types={a: types[a] for a in arrival},
        **options,
    )
