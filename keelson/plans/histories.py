"""Histories: what a newest-only table can't answer.

A person's versions over time from the topic, every stored row of a key across
the table's versions and log, and where topic and table disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.codecs import RECORD_COLUMNS
from keelson.operators import timeline as tl
from keelson.operators.latest import latest_by
from keelson.operators.scan import WHOLE_KEY_ROWS, busy_blocks, numbered, previous_value
from keelson.plans.lake_reports import stored_state
from keelson.plans.topic_reports import LATE_BLOCK_MS, latest_records
from keelson.session import new_run_dir
from keelson.sources.tables import load
from keelson.sources.topic import ARRIVAL, good_records

HISTORY_DDL = "uuid STRING, name STRING, age INT, pt STRING, valid_from BIGINT, valid_to BIGINT"


def record_versions(records: DataFrame, most: int = WHOLE_KEY_ROWS) -> DataFrame:
    """The versions of each ``uuid`` with the time each was valid.

    ``records`` are decoded records with their arrival.  Of records with equal
    ``uuid`` and ``dt`` the last arrival counts.  Neighbours in time with equal
    name, age and partition are one version.  A key with more than ``most``
    records is looked at in blocks of time, so that it is spread over tasks.
    """
    values = ["name", "age", "pt"]
    block = busy_blocks(records, ["uuid"], F.call_function("div", F.col("dt"), F.lit(LATE_BLOCK_MS)), most)
    place = ["uuid"] if block is None else ["uuid", "block"]
    # Dealt once by key and block, which every step below can use.
    dealt = (records if block is None else records.withColumn("block", block)).repartition(*place)
    block = None if block is None else "block"
    at_time = latest_by(dealt.withColumn("is", F.struct(*values)), [*place, "dt"], ARRIVAL, ["is"])
    seen = previous_value(at_time, ["uuid"], "dt", "is", block, out="was")
    begins = seen.where(~F.col("was").eqNullSafe(F.col("is"))).select(*place, "is", "dt")
    ended = previous_value(begins, ["uuid"], "dt", "dt", block, out="valid_to", backwards=True)
    return ended.select("uuid", "is.*", F.col("dt").alias("valid_from"), "valid_to")


def record_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each person's versions and their periods as a table, and return it."""
    folder = f"{new_run_dir(spark, 'record_history_build')}/persona_history"
    good = good_records(load(spark, tables_dir, "feed_messages"), distinct=False)
    record_versions(good).write.parquet(folder)
    return spark.read.schema(HISTORY_DDL).parquet(folder)


def key_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of each key in commit order, with its moves between partitions.

    A row counts if it is compacted or if its commit does.  The steps of a key
    are numbered commit by commit, so none is ordered whole in one task.
    """
    st = stored_state(spark, tables_dir)
    stored = [*RECORD_COLUMNS, "_commit", "_seq"]
    base = st.base.select(*stored, "_version", F.lit("base").alias("source"), F.lit(True).alias("counted"))
    counted = tl.counted_commits(st.commits).select(F.col("commit_id").alias("_commit"), F.lit(True).alias("counted"))
    log = st.changes.select(*stored).distinct().join(counted, "_commit", "left")
    log = log.withColumns(
        {"counted": F.coalesce("counted", F.lit(False)), "source": F.lit("log"), "_version": F.lit(None).cast("bigint")}
    )
    place = F.struct("_commit", "_seq", (F.col("source") == "base").alias("compacted"), "_version", "pt")
    rows = base.unionByName(log).withColumn("place", place)
    steps = numbered(rows, ["uuid"], ["_commit"], "place", F.col("counted"))
    moved = F.col("counted") & F.col("previous").isNotNull() & ~F.col("previous.pt").eqNullSafe(F.col("pt"))
    return steps.select(
        "uuid", "step", "source", "_commit", "_seq", "_version", "name", "age", "dt", "pt", "counted", moved.alias("moved")
    )


def topic_table_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose stored row isn't the newest record that the topic holds, and why.

    Both sides have one row per key, so the join pairs each key at most once.
    """
    newest = latest_records(load(spark, tables_dir, "feed_messages"), "text")
    topic = newest.select(*[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS])
    topic = topic.withColumn("pt", F.when(F.col("pt") != "", F.col("pt")))
    table = stored_state(spark, tables_dir).snapshot()
    side = lambda rows, name: rows.select("uuid", F.struct(*RECORD_COLUMNS[1:]).alias(name))
    both = side(topic, "topic").join(side(table, "table"), "uuid", "full_outer")
    topic_dt, table_dt = F.col("topic.dt"), F.col("table.dt")
    status = (
        F.when(F.col("table").isNull(), "missing")
        .when(F.col("topic").isNull(), "untraced")
        .when(table_dt.isNull() | (table_dt < topic_dt), "stale")
        .when(table_dt > topic_dt, "ahead")
        .when(~F.col("topic").eqNullSafe(F.col("table")), "differs")
    )
    return both.select(
        "uuid",
        status.alias("status"),
        topic_dt.alias("topic_dt"),
        table_dt.alias("table_dt"),
        F.col("topic.pt").alias("topic_pt"),
        F.col("table.pt").alias("table_pt"),
    ).where("status is not null")
